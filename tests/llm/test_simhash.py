"""Fingerprints and their components against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from citylayers.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest id that links reach, from (id, fingerprint) rows."""
    ids = sorted(prints)
    label = {i: i for i in ids}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in ids:
        for b in ids:
            if b > a and (prints[a] ^ prints[b]).bit_count() <= 4:
                x, y = sorted((top(a), top(b)))
                label[y] = x
    return {i: top(i) for i in ids}


def test_fingerprints_and_components_match_brute_force(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeÄé") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    base = [rng.choice(vocabulary) for _ in range(400)]
    texts = [None, "", " \t\n", "One", "one", "a b c", "A b c d", "\x1fa b"]
    for i in range(120):  # near copies, edited more and more
        base[rng.randrange(400)] = rng.choice(vocabulary)
        texts.append((" " if i % 2 else "\n").join(base))
    texts += [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    got = simhash.similar_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == components(prints)


def test_no_link_is_missed_at_any_place_of_the_bits(spark, monkeypatch):
    # fingerprints one to five bits from a few centres, in small blocks
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = random.Random(5)
    prints = {}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for n in range(40):
            prints[len(prints)] = centre ^ sum(1 << b for b in rng.sample(range(64), n % 6))
    signed = np.array(list(prints.values()), np.uint64).view(np.int64).tolist()
    links = simhash._links(spark.createDataFrame([(p,) for p in set(signed)], "print long")).collect()
    place = {p: i for i, p in reversed(list(enumerate(signed)))}
    assert all((r.a ^ r.b) and components(prints)[place[r.a]] == components(prints)[place[r.b]] for r in links[:20])
    label = dict(enumerate(range(len(signed))))
    for _ in range(len(signed)):
        before = dict(label)
        for r in links:
            label[place[r.a]] = label[place[r.b]] = min(label[place[r.a]], label[place[r.b]])
        if before == label:
            break
    assert {i: label[place[p]] for i, p in enumerate(signed)} == components(prints)


def test_odd_tables(spark):
    find = lambda rows: sorted(map(tuple, simhash.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()), key=str)
    assert find([]) == []
    zero = "0" * 16
    assert find([(None, None, "x"), (3, "", None), (3, "", None)]) == sorted([(None, zero, 3), (3, zero, 3), (3, zero, 3)], key=str)
