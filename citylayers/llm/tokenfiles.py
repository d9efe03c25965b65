"""Token-id files: ids in byte planes, compressed, with an index of chunks.

A file holds the ids of consecutive documents.  Ids are cut into chunks of
65,536.  A chunk is transposed: first the lowest byte of every id, then the
second, and so on; each plane is compressed with zstandard.  Behind the chunks
lies an index: one JSON line with the position and plane sizes of each chunk
and of the planes that hold document ids and lengths.  The last 12 bytes are
the index's length (8 bytes, little-endian) and the mark ``IDP1``.

Files are written by tasks to the output folder, which must be shared storage,
under a name of the attempt, and renamed when complete; a repeated task
replaces its own file only.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..storage import output_path, read_table
from .bytescan import slices
from .tokenizing import token_ids

CHUNK = 1 << 16
MARK = b"IDP1"


def pack_planes(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> list[bytes]:
    """The byte planes of fixed-size little-endian integers, each compressed."""
    width = values.dtype.itemsize
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, width).T)
    return [compressor.compress(p.tobytes()) for p in planes]


def unpack_planes(planes: list[bytes], dtype: str) -> np.ndarray:
    raw = [np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(raw, axis=1)).view(dtype).reshape(-1)


class IdFileWriter:
    """Writes one file, a chunk at a time."""

    def __init__(self, out, level: int = 3):
        self.out, self.at = out, 0
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.index: dict[str, list] = {"ids": [], "docs": [], "sizes": []}
        self.rest: list[np.ndarray] = []
        self.held = self.total = self.n_docs = 0

    def _put(self, kind: str, values: np.ndarray) -> None:
        planes = pack_planes(values, self.compressor)
        self.index[kind].append([self.at, *map(len, planes)])
        for p in planes:
            self.out.write(p)
            self.at += len(p)

    def add(self, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.rest.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        self.n_docs += len(doc_ids)
        self._put("docs", doc_ids.astype("<i8"))
        self._put("sizes", sizes.astype("<i8"))
        if self.held >= CHUNK:
            ready = np.concatenate(self.rest)
            full = len(ready) // CHUNK * CHUNK
            for i in range(0, full, CHUNK):
                self._put("ids", ready[i : i + CHUNK].astype("<u4"))
            self.rest, self.held = [ready[full:]], len(ready) - full

    def close(self) -> None:
        if self.held:
            self._put("ids", np.concatenate(self.rest).astype("<u4"))
        index = json.dumps(self.index).encode()
        self.out.write(index + len(index).to_bytes(8, "little") + MARK)


def read_id_file(source) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of (document ids, lengths, ids) of a random-access file, in order."""
    end = source.size()
    source.seek(end - 12)
    tail = source.read(12)
    if tail[8:] != MARK:
        raise ValueError("not a token-id file, or not complete")
    size = int.from_bytes(tail[:8], "little")
    source.seek(end - 12 - size)
    index = json.loads(source.read(size))

    def get(entry: list[int], dtype: str) -> np.ndarray:
        source.seek(entry[0])
        raw = source.read(sum(entry[1:]))
        cuts = np.cumsum([0, *entry[1:]])
        return unpack_planes([raw[a:b] for a, b in zip(cuts, cuts[1:])], dtype)

    chunks, rest = iter(index["ids"]), np.zeros(0, "<u4")
    for docs, sizes in zip(index["docs"], index["sizes"], strict=True):
        lengths = get(sizes, "<i8")
        parts, have, need = [rest], len(rest), int(lengths.sum())
        while have < need:
            parts.append(get(next(chunks), "<u4"))
            have += len(parts[-1])
        ids = np.concatenate(parts)
        rest = ids[need:]
        yield get(docs, "<i8"), lengths, ids[:need]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the token ids of all documents in ascending order of ``doc_id``.

    Every document is closed by ``end_id``; NULL and empty texts have that id
    only.  Documents are dealt to files by ranges of their id, so reading the
    files by name gives the order of ids.  Equal ids lie in one file, in any
    order; documents without an id come first and are stored under the
    smallest 64-bit integer.  Returns the manifest kept in ``path``: ``file``,
    ``part``, ``n_docs``, ``n_tokens`` and ``start``, the ids before the file.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))).alias("id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = pafs.FileSystem.from_uri(path)
        part, writer = TaskContext.get().partitionId(), None
        name = f"ids-{part:06d}.idp"
        own = f"{folder}/.{name}.{uuid.uuid4().hex}"
        for whole in batches:
            for batch in slices(whole, "text"):
                if writer is None:
                    store.create_dir(folder)
                    out = store.open_output_stream(own)
                    writer = IdFileWriter(out)
                ids, sizes = token_ids(batch.column("text"), tokenizer_file, end_id)
                writer.add(batch.column("id").to_numpy(), sizes, ids)
        if writer is not None:
            writer.close()
            out.close()
            with suppress(FileNotFoundError):
                store.delete_file(f"{folder}/{name}")  # left by an earlier attempt of this task
            store.move(own, f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict(
                {"file": [name], "part": pa.array([part], pa.int32()), "n_docs": [writer.n_docs], "n_tokens": [writer.total]}
            )

    rows.mapInArrow(run, "file string, part int, n_docs long, n_tokens long").write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder with the number of ids before each; one row per file."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{path}/manifest")
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` and its ``ids`` as little-endian 32-bit integers."""
    files = read_manifest(spark, path).select("file", "start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = pafs.FileSystem.from_uri(path)
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(f"{folder}/{file}") as source:
                    for docs, sizes, ids in read_id_file(source):
                        at = np.concatenate([[0], np.cumsum(sizes)])
                        raw = [ids[a:b].tobytes() for a, b in zip(at, at[1:])]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(docs), pa.array(at[:-1] + start), pa.array(raw, pa.binary())], names=["doc_id", "start", "ids"]
                        )
                        start += int(at[-1])

    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(run, "doc_id long, start long, ids binary")


def token_digests(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Write the token files of ``docs`` and describe each document from what the files hold."""
    write_token_files(docs, path, tokenizer_file, end_id)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, each run in a folder of its own, read back as one row per document."""
    path = output_path(spark, f"token_ids/{uuid.uuid4().hex}", source=root)
    return token_digests(read_table(spark, root, "documents"), path, default_tokenizer())
