"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.session import shared_dir

RANK_ROWS = 50_000  # rows ranked by one task


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``{folder}/{name}.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the shared checkpoint folder.

    Later steps read the saved rows, so a lost executor costs a reread and not
    the work before it.
    """
    shared_dir(df.sparkSession)  # names a folder first where a local session has none
    return df.checkpoint(eager=True)


def rank_within(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, gapless from 0 inside each ``group``.

    Rows are dealt to blocks by a hash of ``order``, ranked inside a block and
    moved up by the size of the blocks before it, so that a group of any size is
    ranked by many tasks. Rows that agree in ``order`` may swap ranks.
    """
    blocks = rows.count() // RANK_ROWS + 1
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    before = (dealt.groupBy(group, "_block").count()
              .select(group, "_block", (F.sum("count").over(Window.partitionBy(group).orderBy("_block")) - F.col("count")).alias("_before")))
    inside = dealt.withColumn("_inside", F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order)))
    return (inside.join(before, [group, "_block"])
            .withColumn("rank", F.col("_before") + F.col("_inside") - 1).drop("_block", "_before", "_inside"))
