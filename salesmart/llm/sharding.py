"""Byte-balanced shards of documents by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import cut, rank_within, read_table

SHARDS = 16
BLOCK_GROUPS = 50_000  # groups, or blocks of groups, that one task balances


def balance(loads: np.ndarray) -> np.ndarray:
    """Spread rows of partial loads over as many shards as there are columns.

    ``loads[i, j]`` is what part ``j`` of row ``i`` weighs; a single item is a row
    with one weight and zeros. Returns ``shard[i, j]``, a permutation per row. The
    two rows with the largest spread are combined over and over, the heaviest part
    of one with the lightest of the other, until one row is left.
    """
    n, k = loads.shape
    start = np.argsort(loads, axis=1, kind="stable")
    sums = np.take_along_axis(loads, start, 1).tolist()
    heap = [(row[0] - row[-1], i) for i, row in enumerate(sums)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = [x + y for x, y in zip(sums[a], reversed(sums[b]))]
        order = sorted(range(k), key=joined.__getitem__)
        low = joined[order[0]]
        merges.append((a, b, order))
        sums.append([joined[j] - low for j in order])
        sums[a] = sums[b] = None
        heapq.heappush(heap, (-sums[-1][-1], len(sums) - 1))
    shard = np.zeros((len(sums), k), np.int64)
    shard[-1:] = np.arange(k)
    for at in range(len(merges) - 1, -1, -1):
        a, b, order = merges[at]
        shard[a, order] = shard[n + at]
        shard[b, k - 1 - np.array(order)] = shard[n + at]
    placed = np.empty((n, k), np.int64)
    np.put_along_axis(placed, start, shard[:n], 1)
    return placed


def _balance_groups(shards: int):
    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bytes", "key"], ignore_index=True)
        loads = np.zeros((len(rows), shards), np.int64)
        loads[:, 0] = rows["bytes"]
        return rows.assign(part=balance(loads)[:, 0])
    return place


def _balance_blocks(shards: int):
    def place(rows: pd.DataFrame) -> pd.DataFrame:
        loads = rows.pivot_table("bytes", "block", "part", "sum", fill_value=0).reindex(columns=range(shards), fill_value=0).sort_index()
        found = pd.DataFrame(balance(loads.to_numpy(np.int64)), loads.index, loads.columns)
        return found.stack().rename("to").reset_index().astype("int64")
    return place


def balance_groups(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``key`` and ``shard`` for each row of ``groups`` (``key``, ``bytes``), sums near equal.

    Groups are dealt to blocks by hash. Each block is balanced by one task, then
    blocks are balanced against each other the same way, level by level, so that
    no task sees more than a block's worth.
    """
    blocks = groups.count() // BLOCK_GROUPS + 1
    placed = cut(groups.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
                 .groupBy("block").applyInPandas(_balance_groups(shards), "key binary, bytes long, block long, part long"))
    while blocks > 1:
        loads = placed.groupBy("block", "part").agg(F.sum("bytes").alias("bytes"))
        moves = (loads.groupBy(F.expr(f"block DIV {BLOCK_GROUPS}").alias("above"))
                 .applyInPandas(_balance_blocks(shards), "block long, part long, to long"))
        placed = cut(placed.join(moves, ["block", "part"])
                     .select("key", "bytes", F.expr(f"block DIV {BLOCK_GROUPS}").alias("block"), F.col("to").alias("part")))
        blocks = (blocks - 1) // BLOCK_GROUPS + 1
    return placed.select("key", F.col("part").cast("int").alias("shard"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its shard and its place there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and one for the separator),
    ``text_crc32``, ``law`` ("bytes": the shards' sizes are near equal), ``shard``,
    ``slot`` (gapless from 0 in a shard) and ``grown_shard`` (null under this law).
    Documents with equal texts stay together; null counts as empty. Shards are as
    even as the largest such group allows. Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut(docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                           F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("key")))
    placed = balance_groups(rows.groupBy("key").agg(F.sum("size").alias("bytes")), shards)
    ranked = rank_within(cut(rows.join(placed, "key").drop("key")), "shard", ["doc_id", "text_crc32", "size"])
    return ranked.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("rank").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Write ``docs`` (``doc_id`` unique) to one folder per shard, rows in slot order within each file."""
    places = shard_documents(docs, shards).select("doc_id", F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    (docs.join(places, "doc_id").repartitionByRange("_shard", "_slot").sortWithinPartitions("_shard", "_slot")
     .drop("_slot").withColumnRenamed("_shard", "shard").write.partitionBy("shard").parquet(folder))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`shard_documents` of the whole ``documents`` table."""
    return shard_documents(read_table(spark, folder, "documents"))
