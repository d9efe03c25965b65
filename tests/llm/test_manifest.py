"""The Merkle manifest against a plain recursive tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from citylayers.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def tree(leaves):
    """Root of the leaves, and for each leaf the siblings and its place among them, level by level."""
    ways, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[i : i + 8] for i in range(0, len(level), 8)]
        for way, k in zip(ways, at, strict=True):
            run = runs[k // 8]
            way.append((run[: k % 8], run[k % 8 + 1 :]))
        level, at = [digest(*run) for run in runs], [k // 8 for k in at]
    return level[0], ways


def expected(rows, shown):
    trees = {}
    for r in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(r[1], []).append(r)
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = {t: tree([digest(*map(field, r)) for r in trees[t]]) for t in names}
    root, tops = tree([built[t][0] for t in names])
    out = {}
    for top, t in zip(tops, names, strict=True):
        for r, way in zip(trees[t], built[t][1], strict=True):
            node = digest(*map(field, shown(r)))
            for left, right in [*way, *top]:
                node = digest(*left, node, *right)
            proof = digest(*[s for left, right in [*way, *top] for s in [*left, *right]])
            out[r[0]] = (digest(*map(field, r)), built[t][0], root, proof, node, node == root)
    return out


@pytest.mark.parametrize("block_steps", [4, 1])
def test_proofs_match_a_plain_tree(spark, monkeypatch, block_steps):
    # blocks of 8 leaves give several layers
    monkeypatch.setattr(manifest, "BLOCK_STEPS", block_steps)
    monkeypatch.setattr(manifest, "BLOCK", 8**block_steps)
    langs = ["en"] * 9 + ["de", None, "é", ""]
    rows = [(i * 7 % 631, langs[i % len(langs)], None if i % 17 == 0 else f"Text ü {i}") for i in range(631)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    cols = ["doc_id", "lang", "text"]
    changed = F.when(F.col("doc_id") % 5 == 0, manifest.row_digest("doc_id", "lang", F.lower("text")))
    got = manifest.verify_rows(df, "lang", "doc_id", manifest.row_digest(*cols), changed).collect()
    want = expected(rows, lambda r: (*r[:2], r[2] and r[2].lower()) if r[0] % 5 == 0 else r)
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(rows)
    assert 0 < sum(not r.verified for r in got) < len(rows)


def test_small_and_odd_tables(spark):
    schema = "id long, tree string, v string"
    check = lambda rows: manifest.verify_rows(spark.createDataFrame(rows, schema), "tree", "id", manifest.row_digest("id", "v"), F.lit(None)).collect()
    assert check([]) == []
    (one,) = check([(1, "a", "x")])
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == digest()
    odd = check([(None, "a", None), (2, "a", "x"), (2, "a", "x"), (2, "a", "y")])
    assert len(odd) == 4 and all(r.verified for r in odd)


def test_addresses_keep_subtrees_together():
    at = manifest.addresses(5)
    assert sorted(a for level in at for a in level.tolist()) == list(range(manifest.nodes_in(5)))
    # the two upper levels lie first, and every subtree below them in one stretch
    assert sorted([*at[0], *at[1]]) == list(range(9))
    third = [at[2][9], *at[3][72:80], *at[4][576:640]]
    assert max(third) - min(third) == len(third) - 1
