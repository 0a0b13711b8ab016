"""Token sequences laid out in a shuffled training order, in shards of fixed stride."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.bpe import tokenizer_file
from salesmart.llm.packing import END_ID, SEQUENCE_TOKENS, encode
from salesmart.llm.tables import read_table
from salesmart.session import new_run_dir

SHARD_SLOTS = 2048  # sequences of one shard
FILE_SHARDS = 16  # successive shards of one file; 64 MB with sequences of 1,024 tokens
ROUNDS = 6
ORDER_KEY = 20_240_607
SHARD_SCHEMA = "shard long, payload binary, sequences array<struct<doc_id:long, start:long, length:long>>"


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots that a keyed permutation of 0 to ``size`` - 1 gives to some of these numbers.

    A Feistel network permutes the least square power of two that holds them all.
    A number that lands beyond ``size`` is sent through again until it falls
    inside, which keeps the map one to one.
    """
    half = np.uint64(max(1, ((max(1, size - 1)).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * 31 + turn * 0x9E3779B97F4A7C15 + 1) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed ^ mixed >> np.uint64(32)) & mask
        slots[outside] = left << half | right
        outside[outside] = slots[outside] >= size
    return slots.astype(np.int64)


def _save_records(docs: DataFrame, source: str, tokens: int) -> DataFrame:
    """Documents cut into records of ``tokens`` ids, saved once with their number in their task.

    Ids take two bytes each; the last record of a document is filled up with zeros.
    """
    @F.pandas_udf("array<struct<start:long, length:int, record:binary>>")
    def records(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            ids = np.append(np.frombuffer(encode(text, source), "<u4"), END_ID)
            if ids.max() >= 1 << 16:
                raise ValueError("two-byte records need a vocabulary of at most 65,536 ids")
            whole = ids.astype("<u2").tobytes()
            found.append([{"start": at, "length": min(tokens, len(ids) - at), "record": whole[2 * at:2 * (at + tokens)].ljust(2 * tokens, b"\0")}
                          for at in range(0, len(ids), tokens)])
        return pd.Series(found)

    path = new_run_dir(docs.sparkSession, "records")
    (docs.select("doc_id", F.explode(records("text")).alias("r")).select("doc_id", "r.*", F.monotonically_increasing_id().alias("number"))
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


def write_training_order(docs: DataFrame, folder: str, key: int = ORDER_KEY, tokenizer_path: str | None = None,
                         tokens: int = SEQUENCE_TOKENS, shard_slots: int = SHARD_SLOTS, file_shards: int = FILE_SHARDS) -> None:
    """Write all documents' sequences to ``folder`` in an order that ``key`` shuffles.

    Every sequence gets a slot, gapless from 0. Shard ``s`` is one row with the slots
    from ``s * shard_slots``: ``payload`` holds their records one after another, 2 *
    ``tokens`` bytes each, and ``doc_id``, ``start`` and ``length`` say what each one is.
    A reader finds slot n at a fixed place, so it can stop and go on anywhere. Each task
    writes one range of ``file_shards`` shards, in order, to the folder ``range=r``. The
    slots are known to be gapless, so the ranges need no sampling. A null or empty text is one closing id;
    repeated rows are written each.
    """
    records = _save_records(docs.select("doc_id", "text"), tokenizer_file(tokenizer_path), tokens)
    task = F.shiftright("number", 33)
    counts = records.groupBy(task.alias("task")).count()  # a row per task
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    bases = counts.select("task", (F.sum("count").over(Window.orderBy("task")) - F.col("count")).alias("base"))

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), total, key))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("slot")
        return pd.DataFrame({"range": [rows["range"].iloc[0]], "shard": [rows["slot"].iloc[0] // shard_slots], "payload": [b"".join(rows["record"])],
                             "sequences": [rows[["doc_id", "start", "length"]].to_dict("records")]})

    placed = (records.withColumn("task", task).join(F.broadcast(bases), "task")  # a row per task
              .withColumn("slot", slot(F.col("base") + F.col("number").bitwiseAND((1 << 33) - 1)))
              .select("doc_id", "start", "length", "record", "slot", F.expr(f"slot DIV {shard_slots}").alias("shard"),
                      F.expr(f"CAST(slot DIV {shard_slots * file_shards} AS int)").alias("range")))
    ranges = total // (shard_slots * file_shards) + 1
    (placed.repartitionById(ranges, F.col("range")).groupBy("range", "shard").applyInPandas(build, f"range int, {SHARD_SCHEMA}")
     .write.option("compression", "zstd").partitionBy("range").parquet(folder))


def read_training_order(spark: SparkSession, folder: str, tokens: int = SEQUENCE_TOKENS, shard_slots: int = SHARD_SLOTS,
                        file_shards: int = FILE_SHARDS, start_slot: int = 0) -> DataFrame:
    """One row per slot of a written order: ``slot``, ``shard``, ``byte_offset`` in it, ``doc_id``, ``start``, ``length`` and ``record``.

    With ``start_slot`` reading goes on from that slot, and files before it are not opened.
    The sizes must be those the order was written with.
    """
    at, slot = F.col("place") * (2 * tokens), F.col("shard") * shard_slots + F.col("place")
    shards = spark.read.schema(f"{SHARD_SCHEMA}, range int").parquet(folder)
    later = shards.where((F.col("range") >= start_slot // (shard_slots * file_shards)) & (F.col("shard") >= start_slot // shard_slots))
    return (later.select("shard", "payload", F.posexplode("sequences").alias("place", "s")).where(slot >= start_slot)
            .select(slot.alias("slot"), "shard", at.alias("byte_offset"), "s.*",
                    F.substring("payload", at + 1, F.lit(2 * tokens)).alias("record")))


def document_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table written in training order and read back, with a checksum per record."""
    out = new_run_dir(spark, "training-order")
    write_training_order(read_table(spark, folder, "documents"), out)
    return read_training_order(spark, out).withColumn("record_crc32", F.crc32("record")).drop("record")
