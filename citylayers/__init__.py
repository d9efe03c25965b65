"""citylayers: vector-geospatial and urban analytics as Spark DataFrame jobs.

Layers are ordinary DataFrames whose ``geom`` column is a plain Spark struct
(kind, bounding box and a part > ring > vertex array), so every operator runs
inside Spark's own engine: spatial joins are grid-cell equi-joins followed by
exact tests written as built-in higher-order expressions, and only polygon
overlay (dissolve, difference, repair) runs numpy per grid tile.

Subpackages:

* ``functions``  column expressions: geometry, coordinate systems, scalars
* ``operators``  DataFrame -> DataFrame operators: tables, spatial, overlay,
  allocation
* ``sources``    readers and writers for tables and layers
* ``plans``      end-to-end analyses built from the operators
* ``streaming``  Structured Streaming jobs over the trip feed
"""

__version__ = "0.1.0"
