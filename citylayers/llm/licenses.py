"""License notices in texts, by MinHash over windows and exact containment.

Everything runs as Spark SQL expressions.  A text is read in overlapping
windows of words; each window's MinHash keys retrieve notices, and a notice
counts as found when the window holds at least 80% of its three-word shingles.
Licenses borrow wording from each other, so a notice does not count where
all that was found of it belongs to others that fit better.

Windows come in sizes of 6, 12, 24 ... words and start every half size, so a
notice of up to half a size lies whole in one of them.  Such a window shares a
fifth of its shingles with a notice at least; 32 keys of one hash each then
retrieve it with a chance above 99.9%.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import read_table

SHINGLE = 3
CONTAINED = 0.8
KEYS = 32
SMALLEST = 6

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = (
    f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_BSD_3 = (
    f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)

#: Wording of common license notices, by SPDX name where there is one.  The
#: first sentence of the BSD licenses does not tell which of them it is.
NOTICES = [
    ("All rights reserved", "All rights reserved"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_3),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-3.0", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("AGPL-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """Distinct three-word shingles; fewer words make one shingle."""
    many = F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), many), lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def _keys(shingles: Column) -> Column:
    """One MinHash key for each of the hash functions."""
    hashes = F.transform(shingles, lambda s: F.xxhash64(s))
    return F.array(*[F.xxhash64(F.lit(k), F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(k))))) for k in range(KEYS)])


def _rare_words(notices: DataFrame) -> list[str]:
    """Words of which every sufficient part of every notice holds at least one.

    For each notice the words with the most shingles are taken until less than
    the required share of its shingles is free of them.
    """
    chosen: set[str] = set()
    for (shingles,) in notices.select("shingles").collect():
        parts = [s.split(" ") for s in shingles]
        free = lambda: [p for p in parts if not chosen & set(p)]
        while len(rest := free()) >= CONTAINED * len(parts):
            chosen.add(max({w for p in rest for w in p}, key=lambda w: (len(w), sum(w in p for p in rest), w)))
    return sorted(chosen)


def _with_rivals(known: DataFrame) -> DataFrame:
    """``known`` with ``rivals``: the notices of other licenses that share wording with a notice."""
    every = known.agg(F.collect_list(F.struct("license", "notice", "shingles")).alias("every"))
    rivals = F.filter("every", lambda r: (r.license != F.col("license")) & F.arrays_overlap(r.shingles, "shingles"))
    return known.crossJoin(every).withColumn("rivals", F.transform(rivals, lambda r: r.notice)).drop("every")


def _borrowed(a: Column) -> Column:
    """Whether all that was found of ``a`` belongs to other notices in ``found`` that fit the same place better."""

    def better(b: Column) -> Column:
        near = (b.first_word < a.first_word + a["size"]) & (a.first_word < b.first_word + b["size"])
        holds = (F.size(b.hit) > F.size(a.hit)) & (F.size(F.array_except(a.hit, b.shingles)) == 0)
        return F.array_contains(a.rivals, b.notice) & near & ((b.contained > a.contained) | holds)

    others = F.flatten(F.transform(F.filter("found", better), lambda b: b.shingles))
    return (F.size(a.rivals) > 0) & (F.size(F.array_except(a.hit, others)) == 0)


def find_licenses(docs: DataFrame, notices: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licenses named in texts: ``doc_id``, ``license``, ``first_word``, ``contained``.

    ``notices`` has ``license`` and ``wording`` and is small enough to be held
    by every task (a list of wordings, not a corpus).  One row per document
    and license, with the first word of the earliest window that holds it and
    the largest share of a notice's shingles found.  NULL and empty texts name
    none.  Rows with equal ids count as one document.
    """
    known = notices.select("license", words_of(F.col("wording")).alias("w")).where(F.size("w") > 0)
    fitting = F.greatest(F.lit(float(SMALLEST)), F.pow(F.lit(2.0), F.ceil(F.log2(F.size("w") * 2 / SMALLEST))) * SMALLEST).cast("int")
    known = known.select("license", fitting.alias("fit"), _shingles(F.col("w")).alias("shingles")).withColumn("notice", F.xxhash64("license", "shingles"))
    known = _with_rivals(known).cache()
    rare = _rare_words(known)
    sizes = sorted(r.fit for r in known.select("fit").distinct().collect()) or [SMALLEST]

    # a text that holds enough of a notice holds one of these words, so no notice is lost here
    lower = F.lower(F.col(text))
    rows = docs.where(reduce(lambda a, b: a | b, [lower.contains(w) for w in rare], F.lit(False)))
    rows = rows.select(F.col(doc_id).alias("id"), words_of(F.col(text)).alias("w"))
    windows = None
    for size in sizes:
        starts = F.sequence(F.lit(0), F.greatest(F.size("w") - 1, F.lit(0)), F.lit(size // 2))
        part = rows.select("id", "w", F.explode(starts).alias("first_word"))
        part = part.select("id", "first_word", F.slice("w", F.col("first_word") + 1, size).alias("w"), F.lit(size).alias("size"))
        windows = part if windows is None else windows.union(part)
    windows = windows.where(F.arrays_overlap("w", F.array(*[F.lit(w) for w in rare]))).select("id", "first_word", "size", _shingles(F.col("w")).alias("s"))
    keyed = windows.select("id", "first_word", "size", "s", F.explode(_keys(F.col("s"))).alias("key"))
    wanted = known.select("license", "notice", "shingles", "rivals", "fit", F.explode(_keys(F.col("shingles"))).alias("key"))
    met = keyed.join(F.broadcast(wanted), "key").where("size = fit").withColumn("hit", F.array_intersect("s", "shingles"))
    met = met.withColumn("contained", F.size("hit") / F.size("shingles")).where(F.col("contained") >= CONTAINED)
    found = met.groupBy("id").agg(F.collect_set(F.struct("license", "notice", "first_word", "size", "contained", "hit", "shingles", "rivals")).alias("found"))
    found = found.select("id", F.inline(F.filter("found", lambda a: ~_borrowed(a))))
    return found.groupBy(F.col("id").alias(doc_id), "license").agg(F.min("first_word").alias("first_word"), F.max("contained").alias("contained"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that documents name in a notice."""
    notices = spark.createDataFrame(NOTICES, "license string, wording string")
    return find_licenses(read_table(spark, root, "documents"), notices)
