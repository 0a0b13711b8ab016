from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from salesmart.llm import sharding, tables
from salesmart.llm.sharding import balance, shard_documents, write_shards


def test_differencing_small_cases():
    shard = balance(np.array([[8, 0], [7, 0], [6, 0], [5, 0], [4, 0]]))[:, 0]
    sums = [sum(w for w, s in zip([8, 7, 6, 5, 4], shard) if s == k) for k in (0, 1)]
    assert sorted(sums) == [14, 16]  # the known result of differencing; the best split is 15, 15
    assert balance(np.zeros((0, 4), np.int64)).shape == (0, 4)
    assert sorted(balance(np.array([[3, 9, 1]]))[0]) == [0, 1, 2]
    rng = random.Random(1)
    weights = np.array([int(rng.paretovariate(1.3) * 100) for _ in range(4000)])
    loads = np.zeros((4000, 16), np.int64)
    loads[:, 0] = weights
    placed = balance(loads)[:, 0]
    sums = np.bincount(placed, weights, 16)
    assert sums.max() - sums.min() <= max(50, weights.max() - weights.sum() / 16)


def test_shards_are_even_and_keep_equal_texts_together(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sharding, "BLOCK_GROUPS", 12)  # three levels of blocks
    monkeypatch.setattr(tables, "RANK_ROWS", 30)
    rng = random.Random(9)
    texts = ["é" * rng.randrange(1, 400) + str(i) for i in range(500)] + ["copy"] * 90 + [None, "", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS shard", "'a' AS key")
    rows = shard_documents(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[text].add(r.shard)
    assert len(size) == 16 and max(size.values()) - min(size.values()) <= 0.02 * sum(size.values()) / 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert shard_documents(docs.limit(0)).count() == 0
    write_shards(docs.select("doc_id", "text"), str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert {(r.doc_id, r.shard) for r in written.collect()} == {(r.doc_id, r.shard) for r in rows}
