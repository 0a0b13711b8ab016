from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.training_order import permute, read_training_order, write_training_order


def test_permutation_is_one_to_one_and_keyed():
    for size in (1, 2, 3, 17, 1000, 70_000):
        slots = permute(np.arange(size), size, 5)
        assert sorted(slots) == list(range(size))
        assert (permute(np.arange(size)[::-1], size, 5) == slots[::-1]).all()
    assert (permute(np.arange(1000), 1000, 6) != permute(np.arange(1000), 1000, 5)).mean() > 0.9
    assert abs(np.corrcoef(np.arange(70_000), slots)[0, 1]) < 0.02
    assert len(permute(np.arange(0), 0, 5)) == 0


def test_shards_hold_every_sequence_at_its_slot(spark, tmp_path):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["one", "two,", "drei"]) for _ in range(rng.choice([0, 5, 60]))) for _ in range(120)] + [None, "long text " * 9000]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS slot", "2 AS record")
    write_training_order(docs, str(tmp_path / "a"), tokens=32, shard_slots=50)
    found = read_training_order(spark, str(tmp_path / "a"), 32, 50).collect()
    assert sorted(r.slot for r in found) == list(range(len(found)))
    assert all(r.shard == r.slot // 50 and r.byte_offset == r.slot % 50 * 64 and len(r.record) == 64 for r in found)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts = defaultdict(list)
    for r in sorted(found, key=lambda r: r.start):
        ids = np.frombuffer(r.record, "<u2").tolist()
        assert not any(ids[r.length:])
        parts[r.doc_id] += ids[:r.length]
    for i, text in rows[1:-2] + rows[-1:]:
        assert parts[i] == library.encode(text or "", add_special_tokens=False).ids + [0]
    write_training_order(docs.limit(0), str(tmp_path / "b"))
    assert read_training_order(spark, str(tmp_path / "b")).count() == 0


def test_files_follow_slot_order_and_reading_resumes(spark, tmp_path):
    docs = spark.createDataFrame([(i, "word " * (i % 90)) for i in range(400)], "doc_id long, text string").repartition(5)
    folder, sizes = str(tmp_path / "order"), {"tokens": 16, "shard_slots": 20, "file_shards": 3}
    write_training_order(docs, folder, **sizes)
    ranges = sorted((p for p in os.listdir(folder) if p.startswith("range=")), key=lambda p: int(p[6:]))
    held = []
    for name in ranges:
        files = [f for f in os.listdir(f"{folder}/{name}") if f.endswith(".parquet")]
        assert len(files) == 1
        held += [r.shard for r in spark.read.parquet(f"{folder}/{name}/{files[0]}").collect()]
    assert held == list(range(len(held))) and len(ranges) == -(-len(held) // 3) > 5
    whole = {r.slot: tuple(r) for r in read_training_order(spark, folder, **sizes).collect()}
    for start in (0, 59, 60, 71, len(whole) - 1, len(whole)):
        found = read_training_order(spark, folder, **sizes, start_slot=start)
        assert {r.slot: tuple(r) for r in found.collect()} == {n: r for n, r in whole.items() if n >= start}
    scan = read_training_order(spark, folder, **sizes, start_slot=125)
    opened = {r[0].split("range=")[1].split("/")[0] for r in scan.select(F.input_file_name()).distinct().collect()}
    assert opened == {str(n) for n in range(2, len(ranges))}
