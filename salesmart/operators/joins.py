"""Join helpers: size-checked broadcasts and splitting of hot join keys."""

from __future__ import annotations

import math
import weakref
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import shared_dir

# A side is broadcast only after it was counted at or below this many rows.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Keys that yield more joined rows than this are spread over several tasks.
DEFAULT_SPLIT_ROWS = 50_000

# The longest array that repeating a row may make.
STEP = 10_000

# Joined rows of hot keys are dealt to no more tasks than this; each then makes more rows.
MOST_TASKS = 10_000

# Row counts already taken, per DataFrame and bound, so a bundle is counted once.
_checked: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def check_sizes(frames: Mapping[str, DataFrame], max_rows: int = DEFAULT_BROADCAST_ROWS) -> dict[str, bool]:
    """Whether each frame has at most ``max_rows`` rows, all counted in one Spark job.

    The counts read no column values: for Parquet scans the row counts come
    from the row-group footers. Results are remembered per DataFrame, so a
    bundle of tables is counted once however many joins consult it.
    """
    todo = {name: df for name, df in frames.items() if max_rows not in _checked.get(df, {})}
    if todo:
        parts = [df.select(F.lit(name).alias("_table")) for name, df in todo.items()]
        counts = {r["_table"]: r["count"]
                  for r in reduce(DataFrame.unionByName, parts).groupBy("_table").count().collect()}
        for name, df in todo.items():
            _checked.setdefault(df, {})[max_rows] = counts.get(name, 0) <= max_rows
    return {name: _checked[df][max_rows] for name, df in frames.items()}


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       size_of: DataFrame | None = None) -> DataFrame:
    """``df`` hinted for broadcast if ``size_of`` (default ``df``) has at most ``max_rows`` rows.

    ``size_of`` lets a projection or a filter of a table be judged by the
    table it comes from, whose count may already be known. A larger side is
    returned unhinted and the planner joins it by shuffling both sides.
    """
    source = df if size_of is None else size_of
    if check_sizes({"side": source}, max_rows)["side"]:
        return F.broadcast(df)
    return df


class HotKeys(NamedTuple):
    """Keys whose joined rows are too many for one task."""

    keys: DataFrame  # the key, _rows left parts and _columns right parts; saved, one row per hot key
    most: int  # the largest number of parts on either side
    tasks: int  # how many tasks their joined rows are worth

    def only(self, df: DataFrame, key: str) -> DataFrame:
        """The rows of ``df`` under a hot key, with the key's numbers of parts."""
        return df.join(broadcast_if_small(self.keys), key, "inner")

    def without(self, df: DataFrame, key: str) -> DataFrame:
        """The rows of ``df`` under no hot key."""
        return df.join(broadcast_if_small(self.keys.select(key), size_of=self.keys), key, "left_anti")


def hot_keys(left: DataFrame, right: DataFrame, key: str, split_rows: int = DEFAULT_SPLIT_ROWS) -> HotKeys | None:
    """The keys under which ``left`` and ``right`` pair to more than ``split_rows`` rows, or None.

    Each such key gets a grid: its left rows are dealt to some parts and its right
    rows to others, so that a cell pairs about ``split_rows`` rows. A side with few
    rows stays in one part, and the other is cut the finer.

    Both sides are counted in one aggregation that is combined on each task first, so
    a key that holds a third of all rows costs no more than any other. The list is
    saved once; every join that needs it reads the saved rows.
    """
    sides = (left.select(key, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
             .unionByName(right.select(key, F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    counts = sides.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    side = math.sqrt(split_rows)

    def parts(own: str, other: str) -> Column:
        rows = F.col(own).cast("double")
        return F.when(rows <= side, 1).otherwise(F.ceil(rows * F.least(F.col(other), F.lit(side)) / split_rows)).cast("bigint")

    pairs = F.col("_l").cast("double") * F.col("_r")
    hot = counts.where(pairs > split_rows).select(key, parts("_l", "_r").alias("_rows"), parts("_r", "_l").alias("_columns"), pairs.alias("_pairs"))
    shared_dir(left.sparkSession)  # names a folder first where a local session has none
    # A shuffle, not coalesce(1): that would also count the rows of every key in one task.
    saved = hot.repartition(1).checkpoint(eager=True)
    most, total = saved.agg(F.max(F.greatest("_rows", "_columns")), F.sum("_pairs")).first()
    return None if most is None else HotKeys(saved.drop("_pairs"), most, min(MOST_TASKS, int(total // split_rows) + 1))


def repeat_rows(df: DataFrame, times: Column, number: str, most: int) -> DataFrame:
    """Each row ``times`` times (1 to ``most``), numbered from 0 in the column ``number``.

    Rows are repeated in steps, so that no array holds more than ``STEP`` entries.
    """
    size = 1
    while size * STEP < most:
        size *= STEP
    df = df.withColumns({"_todo": times.cast("bigint"), number: F.lit(0).cast("bigint")})
    while size:
        df = (df.withColumn("_at", F.explode(F.expr(f"sequence(0L, (_todo + {size - 1}) DIV {size} - 1)")))
              .withColumns({number: F.col(number) + F.col("_at") * size, "_todo": F.least(F.lit(size), F.col("_todo") - F.col("_at") * size)}))
        size //= STEP
    return df.drop("_todo", "_at")


def grid_join(left: DataFrame, right: DataFrame, key: str, hot: HotKeys, row_id: list[str], copies: str) -> DataFrame:
    """Inner equi-join of the rows under hot keys, each key spread over its grid.

    A row of ``right`` stands for ``copies`` equal rows. These are dealt evenly to the
    parts of the right side, so even one row with very many copies is spread, and
    ``copies`` says how many of them a joined row stands for. Left rows are dealt by a
    hash of ``row_id``, never by a random number, so a repeated task makes the same rows.
    The cells are dealt to a set number of tasks, since adaptive execution would judge
    them by their few bytes and put them together again.
    """
    cell = [key, "_row", "_column"]
    dealt = repeat_rows(hot.only(left, key).withColumn("_row", F.pmod(F.xxhash64(*row_id), F.col("_rows"))), F.col("_columns"), "_column", hot.most)
    others = [c for c in right.columns if c != copies]
    share = F.expr(f"{copies} DIV _columns + IF(pmod(_column + _start, _columns) < {copies} % _columns, 1, 0)")
    cut = (repeat_rows(hot.only(right, key).withColumn("_start", F.pmod(F.xxhash64(*others), F.col("_columns"))), F.col("_columns"), "_column", hot.most)
           .withColumn(copies, share).where(F.col(copies) > 0))
    placed = repeat_rows(cut, F.col("_rows"), "_row", hot.most).drop("_rows", "_columns", "_start")
    return (dealt.drop("_rows", "_columns").repartition(hot.tasks, *cell)
            .join(placed.repartition(hot.tasks, *cell), cell, "inner").drop("_row", "_column"))
