from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from salesmart.llm.prefix_trie import number_in_groups, prefix_trie


def every_prefix(turns, further=()):
    """The tree by listing all prefixes of all conversations."""
    told = defaultdict(list, {c: [] for c in further})
    for conv, turn, role, text in turns:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv in sorted(told):
        path = tuple(t[2:] for t in sorted(told[conv]))
        ends[path].append(str(conv))
        for d in range(len(path) + 1):
            members[path[:d]].add(conv)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode().split()) for m in below if m)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                     hashlib.sha256(",".join(ends[node]).encode()).hexdigest()))
    return sorted(rows, key=str)


def tree(spark, turns, further=()):
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS depth", "'x' AS name")
    ids = spark.createDataFrame([(c,) for c in further], "conv_id long") if further else None
    return sorted((tuple(r)[:8] for r in prefix_trie(frame, ids).collect()), key=str)


def made_up_turns():
    """Invented chats: few different turns, so that many begin alike, one of 300 turns and forty equal ones."""
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["yes", "no and no", ""])) for c in range(-5, 60) for t in range(rng.randrange(1, 7))]
    rows += [(100, t, "user", f"turn {t % 3}") for t in range(300)]
    rows += [(200 + c, t, "user", "same words") for c in range(40) for t in range(5)]
    return rows + [(70, None, None, "x\ty"), (70, 1, "user", None), (70, 0, None, None), (None, 1, "user", "lost")]


@pytest.mark.parametrize("batch", [10_000, 7])
def test_tree_equals_listing_all_prefixes(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # small batches cut the tour into many segments
    try:
        assert tree(spark, made_up_turns(), [300, 301, 100]) == every_prefix(made_up_turns(), [300, 301, 100])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_few_or_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(empty).count() == 0
    assert tree(spark, [(1, 0, "user", "a b")]) == every_prefix([(1, 0, "user", "a b")])
    only = prefix_trie(empty, spark.createDataFrame([(4,), (2,)], "conv_id long")).first()
    assert (only.conv_id, only.depth, only.n_convs, only.n_leaves, only.saved_tokens) == (2, 0, 2, 1, 0)
    twice = [(1, 0, "user", "a")] * 2
    assert tree(spark, twice) == every_prefix(twice)


def test_places_in_groups_that_span_tasks(spark):
    rows = [(g, v) for g, n in ((1, 5000), (2, 1), (3, 40)) for v in range(n)]
    found = number_in_groups(spark.createDataFrame(rows, "g long, v long").repartition(8), "g", "v").collect()
    assert sorted((r.g, r.v, r.place) for r in found) == sorted((g, v, v) for g, v in rows)
