from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from salesmart.llm.simhash import keep_one_each

SCHEMA = "doc_id long, text string, lang string, fingerprint string, component_id int, row string"


def made_up_text(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 7))) for _ in range(words))


def odd_rows():
    """Made-up documents: copies, a shared id, missing ids and columns that share names with results."""
    a, b, c, d = map(made_up_text, range(4))
    texts = [(7, a), (3, a), (5, b), (5, b), (None, a), (None, c), (None, c), (9, d), (10, None), (11, "")]
    return [(i, t, None, "x", 1, "y") for i, t in texts]


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    a, b, c, d = map(made_up_text, range(4))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(3, a), (5, b), (None, c), (9, d), (10, None)])
    assert keep_one_each(docs.limit(0)).count() == 0


def test_whole_pipeline(spark, tmp_path):
    spark.createDataFrame(odd_rows(), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(3, 0), (None, 1), (9, None)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter([3, 5, None, 9])
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)


def test_pipeline_over_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
