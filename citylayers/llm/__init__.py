"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general DataFrame interface, and a thin
job ``name(spark, root)`` that applies it to the tables of a store.  Nothing
outside this package imports it.
"""
