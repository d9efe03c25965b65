"""Find credentials in whole texts.

Fixed patterns find assigned passwords and tokens, access keys and long hex
strings.  Beyond these, candidate strings are read with a sliding window whose
Shannon entropy per character class is kept up to date by counts of the
characters that enter and leave; windows as random as a generated key mark
further spans, unless an allow-list knows the string.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..storage import read_table

KINDS = ("assign", "access", "hex", "entropy")
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
#: Least entropy in bits per character of a window of 20, by character class.
#: Random strings of a class exceed it nearly always; words and numbers stay below.
CLASSES = (
    ("hex", frozenset("0123456789abcdefABCDEF"), 2.9),
    ("alphanumeric", frozenset("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"), 3.6),
    ("base64", None, 3.7),
)
#: Strings that look random but are no secrets: UUIDs, digests named as such, paths and sample values.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|sha(1|256|512)-.*|.*(EXAMPLE|example|xxxx|XXXX|0123456789|abcdefgh).*|(/?[a-z_-]+/)+[a-z_-]*"
)
#: Least changes of case and neighbouring capitals in a window without digits; random ones have about 10 and 5.
CASE_CHANGES = 5
CAPITAL_PAIRS = 2
_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_part(value: str) -> tuple[int, int] | None:
    """The stretch of a string covered by windows as random as a generated key.

    A window's class is the smallest that holds all its characters.  It must
    mix digits and letters, or change case often and have capitals side by side,
    as joined words do not.  Entropy is ``log2(n) - sum(c log2 c) / n`` over
    the counts ``c`` in the window, updated as it slides.
    """
    counts: dict[str, int] = {}
    total, begin, end = 0.0, None, 0
    digits = letters = changes = pairs = 0
    outside = [0] * len(CLASSES)
    for i, c in enumerate(value):
        for char, by in ((c, 1), (value[i - WINDOW], -1)) if i >= WINDOW else ((c, 1),):
            n = counts.get(char, 0)
            total += _TERMS[min(n + by, WINDOW)] - _TERMS[min(n, WINDOW)] if n + by <= WINDOW and n <= WINDOW else 0.0
            counts[char] = n + by
            digits += by * char.isdigit()
            letters += by * char.isalpha()
            for k, (_, members, _) in enumerate(CLASSES):
                outside[k] += by * (members is not None and char not in members)
        for a, b, by in ((value[i - 1], c, 1), (value[i - WINDOW], value[i - WINDOW + 1], -1))[: (i > 0) + (i >= WINDOW)]:
            changes += by * (a.isupper() != b.isupper())
            pairs += by * (a.isupper() and b.isupper())
        if i >= WINDOW - 1 and letters >= 2 and (digits >= 2 or (changes >= CASE_CHANGES and pairs >= CAPITAL_PAIRS)):
            least = next(limit for (_, _, limit), n in zip(CLASSES, outside, strict=True) if not n)
            if math.log2(WINDOW) - total / WINDOW >= least:
                begin, end = i - WINDOW + 1 if begin is None else begin, i + 1
    return None if begin is None else (begin, end)


def uncovered(spans: list[tuple[int, int]], known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The stretches of ``spans`` outside ``known``; both are in order, and ``spans`` don't overlap."""
    k = 0
    for start, end in spans:
        while k < len(known) and known[k][1] <= start:
            k += 1
        j = k
        while j < len(known) and known[j][0] < end:
            yield start, known[j][0]
            start, j = max(start, known[j][1]), j + 1
        yield start, end


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of every finding, by start and kind.

    The allow-list and the entropy test never remove a pattern's finding.
    """
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(w in lower for w in WORDS):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    known: list[tuple[int, int]] = []
    for _, a, b in sorted(found, key=lambda x: x[1]):
        if known and a < known[-1][1]:
            a, b = known[-1][0], max(b, known.pop()[1])
        known.append((a, b))
    for a, b in uncovered([m.span() for m in CANDIDATE.finditer(text) if not ALLOWED.fullmatch(m[0])], known):
        if b - a >= WINDOW and not ALLOWED.fullmatch(text, a, b) and (part := random_part(text[a:b])):
            found.append(("entropy", a + part[0], a + part[1]))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by ``secrets``, an array of ``kind``, ``start`` and ``end``.

    NULL and empty texts have none.  A column ``secrets`` in ``docs`` is replaced.
    """
    docs = docs.drop("secrets")
    kept = [f for f in docs.schema.fields if f.name != text]
    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([*kept, T.StructField("secrets", spans)])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py())] for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(found, arrow)], names=[f.name for f in schema.fields])

    return docs.mapInArrow(run, schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the patterns' findings, and all spans."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = joined(F.filter("secrets", lambda s: s.kind != "entropy"))
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(base, 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"), of("entropy"))
