from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from salesmart.llm import search
from salesmart.llm.search import build_index, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def every_score(docs, queries, most):
    """The ranking by scoring every document for every query."""
    split = [(i, terms(t)) for i, t in docs]
    filled, total = sum(1 for _, t in split if t), sum(len(t) for _, t in split)
    holders = Counter(t for _, found in split for t in set(found))
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for doc_id, found in split:
            counts = Counter(found)
            norm = 50 + 50 * len(found) * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * norm))
                        for t in wanted if counts[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, n + 1, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scores)[:most])]
    return sorted(out, key=str)


def ranking(spark, docs, queries, most):
    frames = (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS score", "1 AS query"),
              spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "'y' AS doc_id"))
    return sorted((tuple(r) for r in ranked_search(*frames, most).collect()), key=str)


@pytest.mark.parametrize("most", [1, 7])
def test_results_equal_scoring_everything(spark, most):
    rng = random.Random(most)
    words = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(3000)] + ["É", "été", "ÀB", "_", "A-b"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.choice([1, 3, 20, 60, 900]))) for i in range(500)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)]  # copies, whose scores are equal
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, text(30)), (3, docs[3][1])]
    queries = [(i, text(12)) for i in range(12)] + [(20, None), (21, "nowhere"), (22, docs[7][1]), (5, "w1 W2"), (None, "w1 w1")]
    assert ranking(spark, docs, queries, most) == every_score(docs, queries, most)


def test_queries_are_taken_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_TERMS", 3)
    docs, queries = [(i, "a b c d e f"[: 2 * i]) for i in range(6)], [(i, "a b f"[: i + 1]) for i in range(5)]
    assert ranking(spark, docs, queries, 3) == every_score(docs, queries, 3)


def test_empty_tables_and_a_kept_index(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "two")], "doc_id long, text string")
    queries = spark.createDataFrame([(9, "one")], "item_id long, text string")
    assert ranked_search(docs.limit(0), queries).count() == 0
    assert ranked_search(docs, queries.limit(0)).count() == 0
    assert [r.doc_id for r in ranked_search(docs, queries, index=build_index(docs)).collect()] == [1]
