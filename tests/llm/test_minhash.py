from __future__ import annotations

import random

from pyspark.sql import functions as F

from salesmart.llm.minhash import BINS, as_text, likeness, with_fingerprint


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_follows_the_share_of_common_shingles(spark):
    rng, rows = random.Random(3), []
    for n in (12, 40, 300, 4000):
        for changed in (0, 0.01, 0.05, 0.2, 1):
            for _ in range(12):
                a = [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
                b = [f"w{rng.randrange(10 ** 6)}" if rng.random() < changed else w for w in a]
                rows.append((" ".join(a), " ".join(b)))
    pairs = spark.createDataFrame(rows, "a string, b string")
    pairs = with_fingerprint(with_fingerprint(pairs, "a", "x"), "b", "y")
    off = []
    for r in pairs.withColumn("near", likeness(F.col("x"), F.col("y"))).collect():
        a, b = shingles(r.a), shingles(r.b)
        off.append(r.near - len(a & b) / len(a | b))
        assert len(r.x) == BINS // 8 and (r.a != r.b or r.near == 1)
    assert abs(sum(off) / len(off)) < 0.02 and max(map(abs, off)) < 0.3


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, " ONE\n"), (6, "one two three four five"), (6, "one two three four five"),
            (7, "same words again " * 60_000)]
    docs = with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS f", "1 AS `a.b`"), "text", "f")
    assert docs.columns == ["doc_id", "text", "a.b", "f"]
    found = [(r.doc_id, r.t, r.near) for r in docs.crossJoin(docs.where("doc_id = 4").select(F.col("f").alias("g")))
             .select("doc_id", as_text(F.col("f")).alias("t"), likeness(F.col("f"), F.col("g")).alias("near")).collect()]
    text, near = {i: t for i, t, _ in found}, {i: n for i, _, n in found}
    assert len(found) == len(rows) and text[1] == text[2] == text[3] == "" and near[1] == 0
    assert text[4] == text[5] and near[5] == 1 and near[6] < 0.1 and len(text[7]) == 2 * BINS
    assert docs.limit(0).count() == 0
    assert docs.where("doc_id < 3").select(likeness(F.col("f"), F.col("f"))).distinct().collect() == [(1.0,)]
