"""Every past version of movies, cinemas and products, kept across loads.

The history has one row per version with the first and last load that had it.
A load extends the versions it finds unchanged and starts new ones for the
rest; versions that it no longer finds end with the load before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.facts import Sources
from salesmart.sinks.logged import LoggedWarehouse

HISTORY_TABLE = "DimensionHistory"
VALUES = ["table_name", "oltp_id", "name", "genre"]


def dimension_values(src: Sources) -> DataFrame:
    """Names and genres of all movies, cinemas and products as they are now."""
    def rows(table: str, name: str, genre: str) -> DataFrame:
        return src[table].selectExpr(f"'dim_{table}' AS table_name", "CAST(id AS bigint) AS oltp_id",
                                     f"{name} AS name", f"CAST({genre} AS string) AS genre")
    return reduce(DataFrame.unionByName, [rows("movie", "title", "genre"), rows("cinema", "name", "NULL"),
                                          rows("product", "name", "NULL")])


def next_history(history: DataFrame, now: DataFrame, load: int) -> DataFrame:
    """``history`` after load number ``load`` found the values ``now``.

    What an earlier run of the same load added is taken back first, so running it
    again changes nothing. Grouping treats null values as equal.
    """
    before = (history.where(F.col("from_load") < load)
              .withColumn("to_load", F.least("to_load", F.lit(load - 1))))
    found = now.select(*VALUES, F.lit(load).alias("from_load"), F.lit(load).alias("to_load"))
    running = (before.where(F.col("to_load") == load - 1).unionByName(found)
               .groupBy(*VALUES).agg(F.min("from_load").alias("from_load"), F.max("to_load").alias("to_load")))
    return before.where(F.col("to_load") < load - 1).unionByName(running)


def record_versions(src: Sources, warehouse: LoggedWarehouse, load: int) -> None:
    """Update the stored history with load number ``load``: the latest one again, or the next."""
    latest = warehouse.high_water(HISTORY_TABLE)
    if latest is not None and load not in (latest, latest + 1):
        raise ValueError(f"load {load} does not follow load {latest}")
    history = next_history(warehouse.read(HISTORY_TABLE), dimension_values(src), load)
    warehouse.replace_stored(history, HISTORY_TABLE, high_water=load)


def read_history(warehouse: LoggedWarehouse) -> DataFrame:
    """The stored versions; ``is_current`` marks those that the latest load had."""
    latest = warehouse.high_water(HISTORY_TABLE)
    return warehouse.read(HISTORY_TABLE).withColumn("is_current", F.col("to_load") == F.lit(latest))
