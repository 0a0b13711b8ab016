from __future__ import annotations

import random

import pytest
import xxhash

from salesmart.llm import simhash
from salesmart.llm.components import connected_components
from salesmart.llm.simhash import fingerprint, link_fingerprints, near_duplicates


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\x0b\f\r" else c
                                for c in text or "").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, distance):
    """Smallest reachable key per key, by comparing all pairs."""
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "A b\tc\x0bd E f g É h", "x y z w " * 50])
def test_fingerprint_matches_the_definition(text):
    assert fingerprint(text) == slow_fingerprint(text)


def signed(value):
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("bucket_rows, at_once", [(4096, 1 << 22), (8, 1 << 22), (8, 5000)])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, bucket_rows, at_once):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", at_once)
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(20)}
    crowd = rng.getrandbits(64)
    for _ in range(160):  # chains of close values around a few centres, one of them crowded
        value = crowd if rng.random() < 0.5 else rng.choice(sorted(values))
        for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 5])):
            value ^= 1 << bit
        values.add(value)
    prints = dict(enumerate(sorted(values, key=lambda v: v * 7 % 1009)))
    frame = spark.createDataFrame([(signed(v), k) for k, v in prints.items()], "fp long, node long")
    groups = {r.node: r.component for r in connected_components(link_fingerprints(frame)).collect()}
    assert {k: groups.get(k, k) for k in prints} == slow_groups(prints, 4)


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(10, 60)] + [(100 + i, 100) for i in range(300)] + [(7, 7)]
    rng.shuffle(links)
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links + links[:9], "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(11, 61)}, **{100 + i: 100 for i in range(1, 300)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_documents(spark):
    long_text = "some words that go on " * 9000
    rows = [(5, "alpha beta gamma delta", "x"), (3, "ALPHA  beta\ngamma delta", None), (3, "ALPHA  beta\ngamma delta", None),
            (9, None, "y"), (8, "", "z"), (None, "alpha beta gamma delta", "q"), (1, long_text, None), (2, long_text + "end", None),
            (None, "nobody here has an id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string").selectExpr("*", "1 AS component_id", "2 AS node")
    found = sorted((r.doc_id or 0, r.fingerprint, r.component_id or -1) for r in near_duplicates(docs).collect())
    same = f"{slow_fingerprint('alpha beta gamma delta'):016x}"
    assert [f[2] for f in found if f[1] == same] == [3, 3, 3, 3]
    assert {(8, "0" * 16, 8), (9, "0" * 16, 8)} <= set(found)
    assert {f[0]: f[2] for f in found if f[0] in (1, 2)} == {1: 1, 2: 1}
    assert [f[2] for f in found if f[0] == 0 and f[1] != same] == [-1]
    assert near_duplicates(docs.limit(0)).count() == 0
