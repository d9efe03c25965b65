"""GeoJSON features in and out, as Spark JSON expressions.

Export writes one Feature object per line (line-delimited GeoJSON), which
splits across tasks on read.  Each feature names its coordinate system in a
``crs`` member, as the 2008 GeoJSON specification allowed, so projected
layers keep their units.  Ingest reads folders of FeatureCollection files
(one document per file) or line-delimited features, reads ``coordinates`` as
raw JSON text and parses it per geometry type with ``from_json``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import crs as C
from ..functions import geom as G
from .layers import write_layer


#: Geometry kinds by GeoJSON type, each with how its coordinates nest: p for parts, r for rings, v for vertices.
#: A point of a multipoint is a part with one ring of one vertex; a line is a part with one ring.
KINDS = {
    "Point": ("point", "v"),
    "MultiPoint": ("multipoint", "pv"),
    "LineString": ("linestring", "rv"),
    "MultiLineString": ("multilinestring", "prv"),
    "Polygon": ("polygon", "Rrv"),
    "MultiPolygon": ("multipolygon", "pRrv"),
}


def _coordinates(parts: Column, nesting: str) -> Column:
    """GeoJSON coordinates of ``parts``; without ``p`` those of the only part, without ``R`` of its only ring."""
    vertex = lambda v: F.array(v["x"], v["y"])
    ring = (lambda r: F.transform(r, vertex)) if "r" in nesting else (lambda r: vertex(r[0]))
    part = (lambda p: F.transform(p, ring)) if "R" in nesting else (lambda p: ring(p[0]))
    return F.transform(parts, part) if "p" in nesting else part(parts[0])


def geometry_json(geom) -> Column:
    """GeoJSON geometry text for a geometry struct."""
    g = F.col(geom) if isinstance(geom, str) else geom
    text = F.when(g.isNull(), F.lit("null"))
    for name, (kind, nesting) in KINDS.items():
        value = F.struct(F.lit(name).alias("type"), _coordinates(g["parts"], nesting).alias("coordinates"))
        text = text.when(g["kind"] == kind, F.to_json(value))
    return text


def crs_urn(crs: str) -> str:
    code = crs.split(":", 1)[1]
    return f"urn:ogc:def:crs:EPSG::{code}"


def export_features(
    layer: DataFrame, properties: Sequence[str], id_col: str | None = None, geom: str = "geom"
) -> DataFrame:
    """One GeoJSON Feature string per row, in column ``feature``."""
    crs = C.require_crs(layer, geom)
    crs_json = '{"type":"name","properties":{"name":"%s"}}' % crs_urn(crs)
    props = F.to_json(F.struct(*[F.col(p) for p in properties]))
    feature = F.concat(
        F.lit('{"type":"Feature","properties":'),
        props,
        F.lit(',"geometry":'),
        geometry_json(geom),
        F.lit(',"crs":' + crs_json + "}"),
    )
    keep = [id_col] if id_col else []
    return layer.select(*keep, feature.alias("feature"))


def geometry_from_json(gtype: Column, coords_text: Column) -> Column:
    """A geometry struct from a GeoJSON type and its coordinates as JSON text."""
    vertex = lambda a: F.struct(a[0].alias("x"), a[1].alias("y"))
    out = F.when(F.lit(False), F.lit(None).cast(G.GEOM))
    for name, (kind, nesting) in KINDS.items():
        ring = (lambda r: F.transform(r, vertex)) if "r" in nesting else (lambda r: F.array(vertex(r)))
        part = (lambda p: F.transform(p, ring)) if "R" in nesting else (lambda p: F.array(ring(p)))
        depth = 1 + sum(level in nesting for level in "prR")
        read = F.from_json(coords_text, "array<" * depth + "double" + ">" * depth)
        parts = F.transform(read, part) if "p" in nesting else F.array(part(read))
        out = out.when(gtype == name, F.when(F.size(read) > 0, G.rebuild(F.lit(kind), parts)))
    return out


def parse_features(
    features: DataFrame, text_col: str, properties: T.StructType, default_crs: str = C.WGS84
) -> DataFrame:
    """Rows of typed properties and a ``geom`` from Feature JSON strings."""
    schema = T.StructType(
        [
            T.StructField("properties", properties),
            T.StructField(
                "geometry",
                T.StructType(
                    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]
                ),
            ),
            T.StructField(
                "crs",
                T.StructType(
                    [
                        T.StructField(
                            "properties", T.StructType([T.StructField("name", T.StringType())])
                        )
                    ]
                ),
            ),
        ]
    )
    f = features.select(F.from_json(F.col(text_col), schema).alias("f"))
    out = f.select(
        "f.properties.*",
        geometry_from_json(F.col("f.geometry.type"), F.col("f.geometry.coordinates")).alias("geom"),
    )
    return C.with_crs(out, default_crs)


# ------------------------------------------------------------ folder ingest

_CRS_MEMBER = T.StructType(
    [T.StructField("properties", T.StructType([T.StructField("name", T.StringType())]))]
)
_DOCUMENT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("crs", _CRS_MEMBER),
        T.StructField("features", T.ArrayType(T.StringType())),
    ]
)
_FEATURE = T.StructType(
    [
        T.StructField("properties", T.StringType()),
        T.StructField(
            "geometry",
            T.StructType(
                [T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]
            ),
        ),
        T.StructField("crs", _CRS_MEMBER),
    ]
)


def crs_from_name(name: Column, default: str = C.WGS84) -> Column:
    """``EPSG:<code>`` from a GeoJSON crs name (``urn:ogc:def:crs:EPSG::2272``,
    ``EPSG:2272``); the OGC CRS84 name and a missing name give ``default``."""
    code = F.regexp_extract(name, r"EPSG:+(\d+)$", 1)
    return F.when(code != "", F.concat(F.lit("EPSG:"), code)).otherwise(F.lit(default))


def landed_features(spark: SparkSession, landing_root: str, default_crs: str = C.WGS84) -> DataFrame:
    """Every feature under ``<landing_root>/<layer>/<file>``, one row each:
    ``layer``, ``crs``, ``properties`` (raw JSON text) and ``geom``.

    A file is either line-delimited objects (each a Feature or a
    FeatureCollection) or one JSON document (a FeatureCollection or a
    Feature, pretty-printed or not).  All files are first read as lines,
    which splits large files across tasks; a file whose non-blank lines are
    all JSON objects of their own is line-delimited and its lines are used
    as they are.  Only the other files, single documents that cannot be
    split, are read whole, one task per file.  A feature's own ``crs`` member
    wins over its collection's.
    """
    glob = f"{landing_root.rstrip('/')}/*/*"
    lines = (
        spark.read.text(glob)
        .select(F.col("_metadata.file_path").alias("file"), "value")
        .where(F.trim("value") != "")
        .select("file", F.col("value").alias("text"), F.from_json("value", _DOCUMENT).alias("doc"))
    )
    # one row per file: whether every line parsed as an object of its own
    documents = (
        lines.groupBy("file")
        .agg(F.min(F.col("doc.type").isNotNull().cast("int")).alias("ok"))
        .where(F.col("ok") == 0)
        .select("file")
        .collect()
    )
    whole_files = [r["file"] for r in documents]
    line_docs = lines
    if whole_files:
        listed = spark.createDataFrame([(f,) for f in whole_files], "file string")
        line_docs = lines.join(listed, "file", "left_anti")
    docs = line_docs.select("file", F.struct("text", "doc").alias("d"))
    if whole_files:
        whole = spark.read.text(whole_files, wholetext=True).select(
            F.col("_metadata.file_path").alias("file"),
            F.struct(F.col("value").alias("text"), F.from_json("value", _DOCUMENT).alias("doc")).alias("d"),
        )
        docs = docs.unionByName(whole)
    texts = F.when(
        F.col("d.doc.type") == "FeatureCollection", F.col("d.doc.features")
    ).otherwise(F.array(F.col("d.text")))
    files = docs.select(
        F.element_at(F.split("file", "/"), -2).alias("layer"),
        F.col("d.doc.crs.properties.name").alias("doc_crs"),
        F.explode(texts).alias("text"),
    )
    f = files.select("layer", "doc_crs", F.from_json("text", _FEATURE).alias("f"))
    crs_name = F.coalesce(F.col("f.crs.properties.name"), F.col("doc_crs"))
    return f.select(
        "layer",
        crs_from_name(crs_name, default_crs).alias("crs"),
        F.col("f.properties").alias("properties"),
        geometry_from_json(F.col("f.geometry.type"), F.col("f.geometry.coordinates")).alias("geom"),
    )


def _split_top(fields: str) -> list[str]:
    out, depth, start = [], 0, 0
    for i, ch in enumerate(fields):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            out.append(fields[start:i])
            start = i + 1
    if fields[start:].strip():
        out.append(fields[start:])
    return out


def _spark_type(variant_type: str) -> str:
    """A Spark DDL type for a type named by ``schema_of_variant``: objects
    become structs, decimals doubles, and untyped or mixed values text."""
    t = re.sub(r"OBJECT<", "STRUCT<", variant_type)
    t = re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", t)
    return re.sub(r"\b(VARIANT|VOID)\b", "STRING", t)


def property_fields(object_type: str | None) -> list[tuple[str, str]]:
    """(name, Spark type) of each top-level field of an ``OBJECT<...>`` type
    as printed by ``schema_of_variant_agg``."""
    if not object_type or not object_type.startswith("OBJECT<"):
        return []
    fields = []
    for part in _split_top(object_type[len("OBJECT<") : -1]):
        part = part.strip()
        if part.startswith("`"):
            end = part.index("`", 1)
            while part[end + 1 : end + 2] == "`":
                end = part.index("`", end + 2)
            name, rest = part[1:end].replace("``", "`"), part[end + 1 :]
        else:
            name, _, rest = part.partition(":")
            rest = ":" + rest
        fields.append((name, _spark_type(rest.lstrip(":").strip())))
    return fields


def typed_properties(props_json: Column, fields: Sequence[tuple[str, str]]) -> list[Column]:
    """One typed column per property field, read from the JSON text."""
    v = F.parse_json(props_json)
    return [F.try_variant_get(v, _json_path(n), t).alias(n) for n, t in fields]


def _json_path(name: str) -> str:
    return '$["%s"]' % name.replace("\\", "\\\\").replace('"', '\\"')


def ingest_geojson_layers(
    spark: SparkSession, landing_root: str, out_root: str, default_crs: str = C.WGS84
) -> DataFrame:
    """Ingest every layer folder under ``landing_root`` as a Parquet layer.

    Steps, all Spark jobs:

    1. parse every feature of every file once and write the rows to
       ``<out_root>/_features`` partitioned by layer (cuts lineage; a lost
       executor re-reads only its own files);
    2. one aggregation over that table types the properties of each layer
       (``schema_of_variant_agg`` merges the JSON types of all features) and
       counts features, geometry kinds and coordinate systems;
    3. each layer is read back by partition, its properties cast to the
       merged types, and written to ``<out_root>/<layer>`` with its CRS.

    Returns one row per layer: features, property columns, kinds and CRS.
    A layer whose features name two coordinate systems is rejected.
    """
    schema = "layer string, features bigint, properties array<string>, kinds array<string>, crs string"
    from .shapefile import list_files

    if not list_files(landing_root, ""):
        return spark.createDataFrame([], schema)
    staging = f"{out_root.rstrip('/')}/_features"
    landed_features(spark, landing_root, default_crs).write.mode("overwrite").partitionBy(
        "layer"
    ).parquet(staging)
    feats = spark.read.parquet(staging)
    summary = (
        feats.groupBy("layer")
        .agg(
            F.count(F.lit(1)).alias("features"),
            F.expr("schema_of_variant_agg(parse_json(properties))").alias("object_type"),
            F.sort_array(F.collect_set("geom.kind")).alias("kinds"),
            F.sort_array(F.collect_set("crs")).alias("crs_names"),
        )
        .orderBy("layer")
        .collect()
    )
    rows = []
    for r in summary:
        if len(r["crs_names"]) > 1:
            raise ValueError(f"layer {r['layer']} mixes coordinate systems {r['crs_names']}")
        crs = r["crs_names"][0] if r["crs_names"] else default_crs
        fields = property_fields(r["object_type"])
        layer = feats.where(F.col("layer") == r["layer"]).select(
            *typed_properties(F.col("properties"), fields), "geom"
        )
        write_layer(C.with_crs(layer, crs), f"{out_root.rstrip('/')}/{r['layer']}")
        rows.append(
            (r["layer"], int(r["features"]), [f"{n} {t}" for n, t in fields], list(r["kinds"]), crs)
        )
    return spark.createDataFrame(rows, schema)
