"""Shapefiles and dBASE tables as Spark data sources.

``spark.read.format("shapefile").load(folder)`` reads every ``.shp`` under a
folder with its ``.dbf`` attributes; ``format("dbase")`` reads ``.dbf``
tables alone.  The readers plan one input partition per file and record
range: a ``.dbf`` has fixed-width records and a ``.shx`` indexes every shape,
so a task seeks straight to its range and never reads the rest of the file.
Tasks return Arrow record batches (numpy does the fixed-width slicing), so a
large file is read by many tasks in parallel and lands in the JVM without
row-at-a-time conversion.

Writing goes the other way: ``df.write.format("shapefile").save(folder)``
writes one ``part-<partition>-<n>`` set of ``.shp``, ``.shx``, ``.dbf``,
``.prj`` and ``.cpg`` files per block of at most ``records_per_file`` rows of
each task.  File names depend only on the partition, so a retried task
overwrites its own files.

Text fields are decoded with the code page named by the ``.cpg`` file, else
by the language driver byte of the ``.dbf`` header, else Latin-1; trailing
blanks are padding and are dropped, and a blank field is NULL.  Rings are
returned with shells counter-clockwise and holes clockwise; files are written
with shells clockwise, as the shapefile format requires.  Files are reached
through ``pyarrow.fs``, so local paths and object stores both work.
"""

from __future__ import annotations

import datetime as dt
import re
import struct
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql import types as T

from ..functions import crs as C
from ..functions import geom as G

# dBASE language driver ids and the code pages they name
LANGUAGE_DRIVERS = {
    0x01: "cp437", 0x02: "cp850", 0x03: "cp1252", 0x13: "cp932", 0x4D: "cp936", 0x4E: "cp949",
    0x4F: "cp950", 0x57: "cp1252", 0x58: "cp1252", 0x59: "cp1252", 0x64: "cp852", 0x65: "cp866",
}

# shapefile shape type codes
NULL_SHAPE, POINT, POLYLINE, POLYGON, MULTIPOINT = 0, 1, 3, 5, 8
POINT_TYPES = {1, 11, 21}
POLYLINE_TYPES = {3, 13, 23}
POLYGON_TYPES = {5, 15, 25}
MULTIPOINT_TYPES = {8, 18, 28}

# names of coordinate systems in .prj files, for files without an EPSG authority
PRJ_NAMES = {
    "GCS_WGS_1984": "EPSG:4326",
    "WGS 84": "EPSG:4326",
    "GCS_North_American_1983": "EPSG:4269",
    "NAD83": "EPSG:4269",
    "NAD_1983_StatePlane_Pennsylvania_South_FIPS_3702_Feet": "EPSG:2272",
    "NAD83 / Pennsylvania South (ftUS)": "EPSG:2272",
    "US National Atlas Equal Area": "EPSG:2163",
    "US_National_Atlas_Equal_Area": "EPSG:2163",
}

DEFAULT_RECORDS_PER_PARTITION = 200_000
DEFAULT_RECORDS_PER_FILE = 1_000_000
# records turned into Python objects at a time, however many a file or task has
RECORDS_AT_A_TIME = 5_000


# ------------------------------------------------------------------ files


def _fs(path: str):
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    import os

    return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))


def _read_range(fs, path: str, start: int, length: int) -> bytes:
    with fs.open_input_file(path) as f:
        return f.read_at(length, start)


def _size(fs, path: str) -> int:
    return fs.get_file_info(path).size


def list_files(root: str, suffix: str) -> list[str]:
    """Files under ``root`` (recursively) whose name ends in ``suffix``, any case."""
    from pyarrow import fs as pafs

    fs, base = _fs(root)
    infos = fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True))
    scheme = root.split("://", 1)[0] + "://" if "://" in root else ""
    return sorted(
        scheme + i.path
        for i in infos
        if i.type == pafs.FileType.File
        and i.path.lower().endswith(suffix)
        and not i.base_name.startswith((".", "_"))
    )


def _sibling(path: str, ext: str) -> str | None:
    """The file beside ``path`` with extension ``ext`` (either case), if any."""
    stem = path[: path.rfind(".")]
    fs, _ = _fs(path)
    for e in (ext, ext.upper()):
        p = stem + e
        f, q = _fs(p)
        if f.get_file_info(q).type.name == "File":
            return p
    return None


# ------------------------------------------------------------------ dBASE


@dataclass(frozen=True)
class DbfField:
    name: str
    kind: str  # dBASE type letter
    offset: int  # within the record, after the deletion flag
    width: int
    decimals: int


@dataclass(frozen=True)
class DbfHeader:
    records: int
    header_len: int
    record_len: int
    fields: tuple[DbfField, ...]
    language_driver: int


def parse_dbf_header(head: bytes) -> DbfHeader:
    records, header_len, record_len = struct.unpack("<IHH", head[4:12])
    fields, offset, pos = [], 1, 32
    while pos + 32 <= header_len and head[pos] != 0x0D:
        d = head[pos : pos + 32]
        name = d[:11].split(b"\x00", 1)[0].decode("latin-1").strip()
        kind = chr(d[11]).upper()
        width, decimals = d[16], d[17]
        fields.append(DbfField(name, kind, offset, width, decimals))
        offset += width
        pos += 32
    return DbfHeader(records, header_len, record_len, tuple(fields), head[29])


def read_dbf_header(path: str) -> DbfHeader:
    fs, p = _fs(path)
    head = _read_range(fs, p, 0, 32)
    header_len = struct.unpack("<H", head[8:10])[0]
    return parse_dbf_header(_read_range(fs, p, 0, header_len))


def dbf_encoding(path: str, header: DbfHeader, default: str = "latin-1") -> str:
    """Code page of a table: its ``.cpg`` file, else the language driver byte."""
    cpg = _sibling(path, ".cpg")
    if cpg:
        fs, p = _fs(cpg)
        name = _read_range(fs, p, 0, _size(fs, p)).decode("ascii", "ignore").strip()
        if name:
            name = name.lower().replace("utf8", "utf-8")
            return ("cp" + name) if name.isdigit() else name
    return LANGUAGE_DRIVERS.get(header.language_driver, default)


def field_type(f: DbfField) -> T.DataType:
    if f.kind == "N":
        return T.LongType() if f.decimals == 0 and f.width <= 19 else T.DoubleType()
    if f.kind in "FBO":
        return T.DoubleType()
    if f.kind in "I+":
        return T.LongType()
    if f.kind == "L":
        return T.BooleanType()
    if f.kind == "D":
        return T.DateType()
    return T.StringType()


def _texts(cells: np.ndarray) -> np.ndarray:
    """The fixed-width cells of one field as byte strings (one per record)."""
    if not cells.size:
        return np.zeros(0, dtype="S1")
    return cells.view(f"S{cells.shape[1]}").ravel()


def _strings(cells: np.ndarray, encoding: str) -> pa.Array:
    """Text cells decoded with the table's code page; blank cells are NULL."""
    vals = [b.decode(encoding, "replace").rstrip(" ") for b in _texts(cells)]
    return pa.array([v or None for v in vals], pa.string())


def _numbers(cells: np.ndarray, integer: bool) -> pa.Array:
    text = pc.utf8_trim_whitespace(pa.array(_texts(cells), pa.binary()).cast(pa.string()))
    valid = pc.match_substring_regex(text, r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$")
    clean = pc.if_else(valid, text, pa.scalar(None, pa.string()))
    return pc.cast(clean, pa.int64() if integer else pa.float64())


def _dates(cells: np.ndarray) -> pa.Array:
    out = []
    for b in _texts(cells):
        s = b.decode("ascii", "ignore").strip()
        try:
            out.append(dt.date(int(s[:4]), int(s[4:6]), int(s[6:8])) if len(s) == 8 else None)
        except ValueError:
            out.append(None)
    return pa.array(out, pa.date32())


def _bools(cells: np.ndarray) -> pa.Array:
    c = cells[:, 0] if cells.size else np.zeros(0, np.uint8)
    true = np.isin(c, np.frombuffer(b"TtYy", np.uint8))
    false = np.isin(c, np.frombuffer(b"FfNn", np.uint8))
    return pa.array(np.where(true, True, False), pa.bool_(), mask=~(true | false))


def decode_records(raw: bytes, header: DbfHeader, encoding: str, names: Sequence[str]) -> tuple[dict, np.ndarray]:
    """Columns of the fields in ``names`` from whole records, and the mask of
    records not flagged as deleted."""
    n = len(raw) // header.record_len
    rec = np.frombuffer(raw, np.uint8, n * header.record_len).reshape(n, header.record_len)
    live = rec[:, 0] != ord("*")
    cols = {}
    by_name = {f.name: f for f in header.fields}
    for name in names:
        f = by_name.get(name)
        if f is None:
            cols[name] = None
            continue
        cells = np.ascontiguousarray(rec[:, f.offset : f.offset + f.width])
        t = field_type(f)
        if isinstance(t, T.StringType):
            cols[name] = _strings(cells, encoding)
        elif isinstance(t, T.BooleanType):
            cols[name] = _bools(cells)
        elif isinstance(t, T.DateType):
            cols[name] = _dates(cells)
        elif f.kind in "NF":
            cols[name] = _numbers(cells, isinstance(t, T.LongType))
        elif f.kind == "I":
            cols[name] = pa.array(cells.view("<i4").ravel().astype(np.int64))
        elif f.kind == "+":
            cols[name] = pa.array(cells.view("<i4").ravel().astype(np.int64))
        else:  # B and O: little-endian doubles
            cols[name] = pa.array(cells.view("<f8").ravel())
    return cols, live


# ------------------------------------------------------------------ shapes


def _signed_area2(xy: np.ndarray) -> float:
    x, y = xy[:, 0], xy[:, 1]
    return float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))


def _contains(ring: np.ndarray, px: float, py: float) -> bool:
    x0, y0, x1, y1 = ring[:-1, 0], ring[:-1, 1], ring[1:, 0], ring[1:, 1]
    straddle = (y0 > py) != (y1 > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xc = x0 + (py - y0) * (x1 - x0) / (y1 - y0)
    return bool(np.count_nonzero(straddle & (px < xc)) % 2)


def _polygon_parts(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Group rings into parts: clockwise rings (or flat ones) are shells, the
    others holes of the shell that contains them; output shells run
    counter-clockwise and holes clockwise."""
    parts: list[list[np.ndarray]] = []
    holes = []
    for r in rings:
        if _signed_area2(r) <= 0:
            parts.append([r[::-1]])
        else:
            holes.append(r[::-1])
    for h in holes:
        home = None
        for p in reversed(parts):
            s = p[0]
            if (s[:, 0].min() <= h[0, 0] <= s[:, 0].max() and s[:, 1].min() <= h[0, 1] <= s[:, 1].max()
                    and _contains(s, h[0, 0], h[0, 1])):
                home = p
                break
        if home is None:  # a hole outside every shell stands as a shell of its own
            parts.append([h[::-1]])
        else:
            home.append(h)
    return parts


def parse_shape(content: bytes) -> tuple[str, list[list[np.ndarray]]] | None:
    """(kind, parts) of one shape record; None for a null shape."""
    stype = struct.unpack_from("<i", content, 0)[0]
    if stype == NULL_SHAPE:
        return None
    if stype in POINT_TYPES:
        xy = np.frombuffer(content, "<f8", 2, 4).reshape(1, 2)
        return "point", [[xy]]
    if stype in MULTIPOINT_TYPES:
        n = struct.unpack_from("<i", content, 36)[0]
        pts = np.frombuffer(content, "<f8", 2 * n, 40).reshape(n, 2)
        return "multipoint", [[pts[i : i + 1]] for i in range(n)]
    nparts, npts = struct.unpack_from("<ii", content, 36)
    starts = np.frombuffer(content, "<i4", nparts, 44)
    pts = np.frombuffer(content, "<f8", 2 * npts, 44 + 4 * nparts).reshape(npts, 2)
    bounds = list(starts) + [npts]
    rings = [pts[bounds[i] : bounds[i + 1]] for i in range(nparts)]
    if stype in POLYLINE_TYPES:
        return ("linestring" if nparts == 1 else "multilinestring"), [[r] for r in rings]
    parts = _polygon_parts(rings)
    return ("polygon" if len(parts) == 1 else "multipolygon"), parts


def geometry_array(shapes: Sequence[tuple[str, list[list[np.ndarray]]] | None]) -> pa.Array:
    """An Arrow array of geometry structs from parsed shapes."""
    kinds, boxes, valid = [], [], []
    xs, ys, ring_off, part_off, geom_off = [], [], [0], [0], [0]
    nv = nr = npart = 0
    for s in shapes:
        valid.append(s is not None)
        if s is None:
            kinds.append(None)
            boxes.append((np.nan,) * 4)
            geom_off.append(npart)
            continue
        kind, parts = s
        kinds.append(kind)
        allv = np.concatenate([r for p in parts for r in p])
        boxes.append((allv[:, 0].min(), allv[:, 1].min(), allv[:, 0].max(), allv[:, 1].max()))
        for p in parts:
            for r in p:
                xs.append(r[:, 0])
                ys.append(r[:, 1])
                nv += len(r)
                ring_off.append(nv)
            nr += len(p)
            part_off.append(nr)
        npart += len(parts)
        geom_off.append(npart)
    x = np.concatenate(xs) if xs else np.zeros(0)
    y = np.concatenate(ys) if ys else np.zeros(0)
    verts = pa.StructArray.from_arrays([pa.array(x), pa.array(y)], ["x", "y"])
    rings = pa.ListArray.from_arrays(pa.array(ring_off, pa.int32()), verts)
    parts = pa.ListArray.from_arrays(pa.array(part_off, pa.int32()), rings)
    geoms = pa.ListArray.from_arrays(pa.array(geom_off, pa.int32()), parts)
    b = np.array(boxes, dtype=np.float64).reshape(-1, 4)
    mask = pa.array(~np.array(valid, dtype=bool))
    return pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string())] + [pa.array(b[:, i]) for i in range(4)] + [geoms],
        ["kind", "xmin", "ymin", "xmax", "ymax", "parts"],
        mask=mask,
    )


def crs_from_prj(text: str) -> str | None:
    """``EPSG:<code>`` named by a ``.prj`` text: its last EPSG authority, else
    the name of the outermost coordinate system."""
    codes = re.findall(r'AUTHORITY\[\s*"EPSG"\s*,\s*"?(\d+)"?\s*\]', text)
    if codes:
        return f"EPSG:{codes[-1]}"
    m = re.match(r'\s*(?:PROJCS|GEOGCS|PROJCRS|GEOGCRS|GEODCRS)\[\s*"([^"]+)"', text)
    return PRJ_NAMES.get(m.group(1)) if m else None


def layer_crs(shp_path: str) -> str | None:
    prj = _sibling(shp_path, ".prj")
    if prj is None:
        return None
    fs, p = _fs(prj)
    return crs_from_prj(_read_range(fs, p, 0, _size(fs, p)).decode("latin-1"))


# ------------------------------------------------------------------ reading


def _schema(paths: Sequence[str], with_geom: bool) -> T.StructType:
    """Union of the fields of every table, in order of first appearance;
    a field typed two ways becomes text."""
    types: dict[str, T.DataType] = {}
    for p in paths:
        for f in read_dbf_header(p).fields:
            t = field_type(f)
            if f.name in types and types[f.name] != t:
                types[f.name] = T.StringType()
            else:
                types.setdefault(f.name, t)
    fields = [T.StructField(n, t) for n, t in types.items()]
    if with_geom:
        fields.append(T.StructField("geom", G.GEOM))
    return T.StructType(fields)


@dataclass
class RecordRange(InputPartition):
    shp: str | None
    dbf: str | None
    start: int
    stop: int
    encoding: str


def _ranges(n: int, per: int) -> Iterator[tuple[int, int]]:
    for s in range(0, n, per):
        yield s, min(n, s + per)


class _Reader(DataSourceReader):
    def __init__(self, paths: list[str], schema: T.StructType, with_geom: bool, per: int, encoding: str | None):
        self.paths, self.schema, self.with_geom, self.per, self.encoding = paths, schema, with_geom, per, encoding

    def partitions(self) -> Sequence[InputPartition]:
        out = []
        for p in self.paths:
            if self.with_geom:
                shx = _sibling(p, ".shx")
                dbf = _sibling(p, ".dbf")
                fs, q = _fs(shx)
                n = (_size(fs, q) - 100) // 8
                shp = p
            else:
                shp, dbf = None, p
                n = read_dbf_header(dbf).records
            enc = self.encoding or (dbf_encoding(dbf, read_dbf_header(dbf)) if dbf else "latin-1")
            out.extend(RecordRange(shp, dbf, s, e, enc) for s, e in _ranges(n, self.per))
        # a folder of empty files still plans one (empty) partition
        return out or [RecordRange(None, None, 0, 0, "latin-1")]

    def read(self, partition: RecordRange) -> Iterator[pa.RecordBatch]:
        for start, stop in _ranges(partition.stop - partition.start, RECORDS_AT_A_TIME):
            yield self._batch(replace(partition, start=partition.start + start, stop=partition.start + stop))

    def _batch(self, r: RecordRange) -> pa.RecordBatch:
        n = r.stop - r.start
        names = [f.name for f in self.schema.fields if f.name != "geom" or not self.with_geom]
        cols: dict = {}
        live = np.ones(n, dtype=bool)
        if r.dbf is not None:
            header = read_dbf_header(r.dbf)
            stop = min(r.stop, header.records)
            fs, q = _fs(r.dbf)
            raw = _read_range(fs, q, header.header_len + r.start * header.record_len,
                              max(0, stop - r.start) * header.record_len)
            cols, live_dbf = decode_records(raw, header, r.encoding, names)
            live[: len(live_dbf)] = live_dbf
        arrays = []
        for f in self.schema.fields:
            if f.name == "geom" and self.with_geom:
                arrays.append(geometry_array(self._shapes(r)))
                continue
            a = cols.get(f.name)
            arrow_t = {T.LongType(): pa.int64(), T.DoubleType(): pa.float64(), T.BooleanType(): pa.bool_(),
                       T.DateType(): pa.date32()}.get(f.dataType, pa.string())
            if a is None:
                a = pa.nulls(n, arrow_t)
            elif a.type != arrow_t:
                a = pc.cast(a, arrow_t)
            if len(a) < n:
                a = pa.concat_arrays([a, pa.nulls(n - len(a), arrow_t)])
            arrays.append(a)
        batch = pa.RecordBatch.from_arrays(arrays, [f.name for f in self.schema.fields])
        return batch.filter(pa.array(live))

    @staticmethod
    def _shapes(r: RecordRange) -> list:
        shx = _sibling(r.shp, ".shx")
        fs, q = _fs(shx)
        idx = np.frombuffer(_read_range(fs, q, 100 + 8 * r.start, 8 * (r.stop - r.start)), ">i4").reshape(-1, 2)
        offsets = idx[:, 0].astype(np.int64) * 2
        lengths = idx[:, 1].astype(np.int64) * 2
        lo, hi = int(offsets.min()), int((offsets + 8 + lengths).max())
        fs, q = _fs(r.shp)
        raw = _read_range(fs, q, lo, hi - lo)
        out = []
        for o, ln in zip(offsets - lo, lengths):
            content = raw[o + 8 : o + 8 + ln]
            out.append(parse_shape(content) if ln >= 4 else None)
        return out


class _Source(DataSource):
    with_geom = True
    suffix = ".shp"

    def _paths(self) -> list[str]:
        root = self.options.get("path")
        if root is None:
            raise ValueError("a folder or file path is required")
        if root.lower().endswith(self.suffix):
            return [root]
        paths = list_files(root, self.suffix)
        if not self.with_geom:  # attribute tables only: tables that have no shapes
            paths = [p for p in paths if _sibling(p, ".shp") is None] or paths
        return paths

    def _dbfs(self, paths: list[str]) -> list[str]:
        if not self.with_geom:
            return paths
        return [d for d in (_sibling(p, ".dbf") for p in paths) if d]

    def schema(self) -> T.StructType:
        return _schema(self._dbfs(self._paths()), self.with_geom)

    def reader(self, schema: T.StructType) -> DataSourceReader:
        per = int(self.options.get("recordsPerPartition", DEFAULT_RECORDS_PER_PARTITION))
        return _Reader(self._paths(), schema, self.with_geom, per, self.options.get("encoding"))

    def writer(self, schema: T.StructType, overwrite: bool):
        return _Writer(self.options, schema, self.with_geom)


class ShapefileDataSource(_Source):
    """``format("shapefile")``: shapes and attributes of every ``.shp`` in a folder."""

    @classmethod
    def name(cls) -> str:
        return "shapefile"


class DbaseDataSource(_Source):
    """``format("dbase")``: ``.dbf`` tables of a folder, without shapes."""

    with_geom = False
    suffix = ".dbf"

    @classmethod
    def name(cls) -> str:
        return "dbase"


def register(spark) -> None:
    """Make ``format("shapefile")`` and ``format("dbase")`` available."""
    spark.dataSource.register(ShapefileDataSource)
    spark.dataSource.register(DbaseDataSource)


# ------------------------------------------------------------------ writing


def _dbf_fields(schema: T.StructType, with_geom: bool, widths: dict[str, int]) -> list[tuple[str, str, str, int, int]]:
    """(column, dBASE name, type letter, width, decimals) per attribute column."""
    out, used = [], set()
    for f in schema.fields:
        if with_geom and f.name == "geom":
            continue
        name = f.name.encode("ascii", "replace").decode()[:10]
        k = 1
        while name.upper() in used:
            suffix = f"_{k}"
            name = f.name[: 10 - len(suffix)] + suffix
            k += 1
        used.add(name.upper())
        t = f.dataType
        if isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            # 19 digits read back as integers; only values below -10^18 need 20
            out.append((f.name, name, "N", max(19, widths.get(f.name, 19)), 0))
        elif isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
            out.append((f.name, name, "N", 24, 15))
        elif isinstance(t, T.BooleanType):
            out.append((f.name, name, "L", 1, 0))
        elif isinstance(t, T.DateType):
            out.append((f.name, name, "D", 8, 0))
        else:
            width = max(1, widths.get(f.name, 1))
            if width > 254:
                raise ValueError(f"{f.name} holds a text of {width} bytes; a dBASE field holds 254")
            out.append((f.name, name, "C", width, 0))
    return out


def _fixed(values: list, width: int) -> np.ndarray:
    """Byte strings as an (n, width) matrix, padded with blanks."""
    m = np.array(values, dtype=f"S{width}").view(np.uint8).reshape(len(values), width).copy()
    m[m == 0] = 0x20
    return m


def _cells(col: pa.ChunkedArray, kind: str, width: int) -> np.ndarray:
    """The dBASE cells of one column as an (n, width) byte matrix: text left
    aligned and cut at a whole character, numbers right aligned in their
    shortest exact form, dates as YYYYMMDD, missing values blank."""
    if kind == "C":
        out = []
        for v in col.to_pylist():
            b = b"" if v is None else str(v).encode("utf-8")
            while len(b) > width:
                b = b[:width].decode("utf-8", "ignore").encode("utf-8")
            out.append(b)
        return _fixed(out, width)
    if kind == "N":
        arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
        if pa.types.is_floating(arr.type):
            arr = pc.if_else(pc.is_finite(arr), arr, pa.scalar(None, arr.type))
        text = pc.utf8_lpad(pc.cast(arr, pa.string()), width=width, padding=" ")
        return _fixed([b"" if t is None else t.encode("ascii") for t in text.to_pylist()], width)
    if kind == "L":
        vals = col.to_pylist()
        return _fixed([b"" if v is None else (b"T" if v else b"F") for v in vals], width)
    days = pc.strftime(pc.cast(col, pa.timestamp("s")), format="%Y%m%d")
    return _fixed([b"" if t is None else t.encode("ascii") for t in days.to_pylist()], width)


def dbf_bytes(table: pa.Table, fields: list[tuple[str, str, str, int, int]]) -> bytes:
    n = table.num_rows
    today = dt.date.today()
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + sum(f[3] for f in fields)
    head = struct.pack("<BBBBIHH20x", 0x03, today.year - 1900, today.month, today.day, n, header_len, record_len)
    desc = b"".join(
        struct.pack("<11sc4xBB14x", name.encode("ascii"), kind.encode("ascii"), width, dec)
        for _, name, kind, width, dec in fields
    )
    body = bytearray()
    for start, stop in _ranges(n, RECORDS_AT_A_TIME):
        rows = table.slice(start, stop - start)
        blocks = [np.full((stop - start, 1), 0x20, dtype=np.uint8)]
        blocks += [_cells(rows.column(c), kind, width) for c, _, kind, width, _ in fields]
        body += np.hstack(blocks).tobytes()
    return head + desc + b"\x0d" + body + b"\x1a"


def _shape_bytes(g) -> tuple[int, bytes]:
    """(shape type, record content) of one geometry dict."""
    if g is None:
        return NULL_SHAPE, struct.pack("<i", NULL_SHAPE)
    kind = g["kind"]
    rings = [np.array([(v["x"], v["y"]) for v in r], dtype=np.float64) for p in g["parts"] for r in p]
    if kind == "point":
        return POINT, struct.pack("<idd", POINT, rings[0][0, 0], rings[0][0, 1])
    stype = POLYLINE if kind in ("linestring", "multilinestring") else POLYGON
    if stype == POLYGON:  # shells clockwise, holes counter-clockwise
        out, k = [], 0
        for p in g["parts"]:
            for j in range(len(p)):
                r = rings[k]
                k += 1
                a = _signed_area2(r)
                out.append(r[::-1] if (a > 0 if j == 0 else a < 0) else r)
        rings = out
    pts = np.concatenate(rings)
    starts = np.cumsum([0] + [len(r) for r in rings[:-1]]).astype("<i4")
    box = (pts[:, 0].min(), pts[:, 1].min(), pts[:, 0].max(), pts[:, 1].max())
    content = struct.pack("<i4dii", stype, *box, len(rings), len(pts)) + starts.tobytes() + pts.astype("<f8").tobytes()
    return stype, content


def _shp_header(stype: int, length_bytes: int, box) -> bytes:
    return struct.pack(">i20xi", 9994, length_bytes // 2) + struct.pack("<ii4d32x", 1000, stype, *box)


def shapefile_bytes(geoms: Iterable[dict | None]) -> tuple[bytes, bytes]:
    """(.shp, .shx) contents for geometry dicts, taken one after the other."""
    types, boxes = set(), array("d")
    shp, shx = bytearray(), bytearray()
    offset = 100
    for i, g in enumerate(geoms, start=1):
        shape_type, content = _shape_bytes(g)
        if g is not None:
            types.add(shape_type)
            boxes.extend((g["xmin"], g["ymin"], g["xmax"], g["ymax"]))
        shp += struct.pack(">ii", i, len(content) // 2) + content
        shx += struct.pack(">ii", offset // 2, len(content) // 2)
        offset += 8 + len(content)
    if len(types) > 1:
        raise ValueError("a shapefile holds one kind of shape; split points, lines and polygons")
    stype = types.pop() if types else NULL_SHAPE
    b = np.array(boxes).reshape(-1, 4)
    box = (b[:, 0].min(), b[:, 1].min(), b[:, 2].max(), b[:, 3].max()) if len(b) else (0.0,) * 4
    return _shp_header(stype, 100 + len(shp), box) + shp, _shp_header(stype, 100 + len(shx), box) + shx


@dataclass
class FilesWritten(WriterCommitMessage):
    files: list[str]
    records: int


class _Writer(DataSourceArrowWriter):
    def __init__(self, options, schema: T.StructType, with_geom: bool):
        self.path = options["path"]
        self.crs_wkt = options.get("prj", "")
        self.per_file = int(options.get("recordsPerFile", DEFAULT_RECORDS_PER_FILE))
        self.schema, self.with_geom = schema, with_geom

    def write(self, batches: Iterator[pa.RecordBatch]) -> FilesWritten:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        fs, base = _fs(self.path)
        fs.create_dir(base, recursive=True)
        files, total, pending, pending_n, k = [], 0, [], 0, 0

        def flush():
            nonlocal pending, pending_n, k, total
            if not pending_n:
                return
            table = pa.Table.from_batches(pending)
            stem = f"{base}/part-{pid:05d}-{k:03d}"
            self._write_set(fs, stem, table)
            files.append(stem)
            total += table.num_rows
            pending, pending_n, k = [], 0, k + 1

        for batch in batches:
            while batch.num_rows:
                take = min(batch.num_rows, self.per_file - pending_n)
                pending.append(batch.slice(0, take))
                pending_n += take
                batch = batch.slice(take)
                if pending_n >= self.per_file:
                    flush()
        flush()
        if not files and pid == 0:
            # an empty layer is still written once, so its fields survive
            from pyspark.sql.pandas.types import to_arrow_schema

            self._write_set(fs, f"{base}/part-00000-000", to_arrow_schema(self.schema).empty_table())
            files.append(f"{base}/part-00000-000")
        return FilesWritten(files, total)

    def _write_set(self, fs, stem: str, table: pa.Table) -> None:
        widths = {}
        for f in self.schema.fields:
            if isinstance(f.dataType, T.StringType) and f.name in table.column_names:
                lens = pc.binary_length(pc.cast(table.column(f.name), pa.binary()))
                widths[f.name] = int(pc.max(lens).as_py() or 1)
            elif isinstance(f.dataType, T.LongType) and f.name in table.column_names:
                low = pc.min(table.column(f.name)).as_py()
                widths[f.name] = 20 if low is not None and low < -(10**18) else 19
        fields = _dbf_fields(self.schema, self.with_geom, widths)
        files = {".dbf": dbf_bytes(table, fields), ".cpg": b"UTF-8"}
        if self.with_geom:
            column = table.column("geom")
            blocks = (column.slice(a, b - a).to_pylist() for a, b in _ranges(len(column), RECORDS_AT_A_TIME))
            shp, shx = shapefile_bytes(chain.from_iterable(blocks))
            files.update({".shp": shp, ".shx": shx, ".prj": self.crs_wkt.encode("ascii")})
        for ext, data in files.items():
            with fs.open_output_stream(stem + ext) as out:
                out.write(data)


# ------------------------------------------------------------------ jobs


def prj_text(crs: str) -> str:
    """WKT for a ``.prj`` file, ending in the EPSG authority of ``crs``."""
    code = crs.split(":", 1)[1]
    nad83 = (
        'GEOGCS["NAD83",DATUM["North_American_Datum_1983",SPHEROID["GRS 1980",6378137,298.257222101]],'
        'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]]'
    )
    if crs == C.STATE_PLANE_PA_SOUTH:
        p = C.PA_SOUTH_FEET
        params = {
            "standard_parallel_1": p.lat1, "standard_parallel_2": p.lat2,
            "latitude_of_origin": p.lat0, "central_meridian": p.lon0,
            "false_easting": p.false_easting, "false_northing": p.false_northing,
        }
        body = ",".join(f'PARAMETER["{k}",{v!r}]' for k, v in params.items())
        return (
            f'PROJCS["NAD83 / Pennsylvania South (ftUS)",{nad83},PROJECTION["Lambert_Conformal_Conic_2SP"],'
            f'{body},UNIT["US survey foot",{p.unit_m!r}],AUTHORITY["EPSG","{code}"]]'
        )
    if crs == C.WGS84:
        return (
            'GEOGCS["WGS 84",DATUM["WGS_1984",SPHEROID["WGS 84",6378137,298.257223563]],'
            'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433],AUTHORITY["EPSG","4326"]]'
        )
    if crs == C.NAD83:
        return nad83[:-1] + ',AUTHORITY["EPSG","4269"]]'
    return f'LOCAL_CS["{crs}",AUTHORITY["EPSG","{code}"]]'


_DBF_TYPES = (
    T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType,
    T.BooleanType, T.DateType, T.StringType,
)


def _as_dbf_columns(df):
    """Columns dBASE has no type for (timestamps, arrays, ...) become text."""
    from pyspark.sql import functions as F

    return df.select(
        *[
            F.col(f.name) if f.name == "geom" or isinstance(f.dataType, _DBF_TYPES)
            else F.col(f.name).cast("string").alias(f.name)
            for f in df.schema.fields
        ]
    )


def _require_new(path: str, suffix: str) -> None:
    """Files of an earlier write would be read as part of the new one."""
    if list_files(path, suffix):
        raise FileExistsError(f"{path} already holds {suffix} files; write to a new folder")


def write_shapefiles(layer, path: str, records_per_file: int = DEFAULT_RECORDS_PER_FILE) -> None:
    """Save a layer as shapefile sets in ``path``, one or more per task, with
    the layer's coordinate system in every ``.prj``.  The folder must be new."""
    _require_new(path, ".shp")
    register(layer.sparkSession)
    crs = C.require_crs(layer)
    (
        C.with_crs(_as_dbf_columns(layer), crs).write.format("shapefile")
        .mode("overwrite")
        .option("prj", prj_text(crs))
        .option("recordsPerFile", records_per_file)
        .save(path)
    )


def write_dbase(table, path: str, records_per_file: int = DEFAULT_RECORDS_PER_FILE) -> None:
    """Save a table (no geometry) as ``.dbf`` files in a new folder ``path``, UTF-8 coded."""
    _require_new(path, ".dbf")
    register(table.sparkSession)
    _as_dbf_columns(table).write.format("dbase").mode("overwrite").option("recordsPerFile", records_per_file).save(path)


def read_shapefiles(spark, path: str, records_per_partition: int = DEFAULT_RECORDS_PER_PARTITION):
    """All shapefiles under ``path`` as one layer, with the CRS of their ``.prj``."""
    register(spark)
    crs = {layer_crs(p) for p in list_files(path, ".shp")} - {None}
    if len(crs) > 1:
        raise ValueError(f"shapefiles under {path} use several coordinate systems: {sorted(crs)}")
    df = spark.read.format("shapefile").option("recordsPerPartition", records_per_partition).load(path)
    return C.with_crs(df, crs.pop()) if crs else df


def read_dbase(spark, path: str, encoding: str | None = None,
               records_per_partition: int = DEFAULT_RECORDS_PER_PARTITION):
    """All ``.dbf`` tables under ``path`` (that have no shapes beside them)."""
    register(spark)
    r = spark.read.format("dbase").option("recordsPerPartition", records_per_partition)
    if encoding:
        r = r.option("encoding", encoding)
    return r.load(path)


def _layer_folders(root: str, suffix: str) -> dict[str, str]:
    """Folder of each layer under ``root``: the folders holding ``suffix`` files,
    named by their last path element."""
    folders: dict[str, str] = {}
    for p in list_files(root, suffix):
        folder = p[: p.rfind("/")]
        folders.setdefault(folder.rsplit("/", 1)[-1], folder)
    return folders


def _inventory(spark, rows):
    schema = "layer string, features bigint, columns array<string>, kinds array<string>, crs string"
    return spark.createDataFrame(rows, schema)


def ingest_shapefiles(spark, landing_root: str, out_root: str):
    """Ingest every folder of shapefiles under ``landing_root`` as a Parquet
    layer ``<out_root>/<folder name>``, keeping attributes and CRS.

    Each folder is one layer; its files are read in parallel, by record
    ranges, and written with the layer writer.  Returns one row per layer:
    features, attribute columns, geometry kinds and CRS.
    """
    from pyspark.sql import functions as F

    from .layers import write_layer

    rows = []
    for name, folder in sorted(_layer_folders(landing_root, ".shp").items()):
        out = f"{out_root.rstrip('/')}/{name}"
        df = read_shapefiles(spark, folder)
        crs = C.crs_of(df)
        write_layer(df, out, geom="geom" if crs else None)
        back = spark.read.parquet(out)
        stats = back.agg(F.count(F.lit(1)), F.sort_array(F.collect_set("geom.kind"))).first()
        cols = [f"{f.name} {f.dataType.simpleString()}" for f in back.schema.fields if f.name != "geom"]
        rows.append((name, stats[0], cols, list(stats[1]), crs))
    return _inventory(spark, rows)


def ingest_attribute_tables(spark, landing_root: str, out_root: str, encoding: str | None = None):
    """Ingest every folder of dBASE tables under ``landing_root`` as a Parquet
    table ``<out_root>/<folder name>``, decoding text by each file's code page
    (or ``encoding`` when given).  Returns one row per table."""
    from pyspark.sql import functions as F

    rows = []
    for name, folder in sorted(_layer_folders(landing_root, ".dbf").items()):
        if list_files(folder, ".shp"):
            continue
        out = f"{out_root.rstrip('/')}/{name}"
        read_dbase(spark, folder, encoding).write.mode("overwrite").parquet(out)
        back = spark.read.parquet(out)
        n = back.agg(F.count(F.lit(1))).first()[0]
        cols = [f"{f.name} {f.dataType.simpleString()}" for f in back.schema.fields]
        rows.append((name, n, cols, [], None))
    return _inventory(spark, rows)
