"""Reading the operational tables and landing one copy of them.

A job must build every output from one copy of the sources: the live
database keeps changing while a job runs, and Spark re-reads a source for
every action that needs it. :func:`land_sources` writes the tables once to
shared storage and hands back DataFrames over that copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import SOURCE_TABLES
from salesmart.session import size_shuffles

# The first column of each table, summed by :func:`source_summary`.
KEY_COLUMNS = {name: ("invoice_id" if name == "productusage" else "id") for name in SOURCE_TABLES}


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table stored as ``{location}/{name}.{fmt}`` (a file or a folder)."""
    return spark.read.format(fmt).load(f"{location.rstrip('/')}/{name}.{fmt}")


class LazyTables(Mapping):
    """A read-only bundle of tables, each opened the first time it is used.

    A job that needs three of the eight tables lists only those three
    folders and reads only their footers.
    """

    def __init__(self, opener: Callable[[str], DataFrame], names: tuple[str, ...]):
        self._opener = opener
        self._names = tuple(names)
        self._open: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._open:
            self._open[name] = self._opener(name)
        return self._open[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_sources(spark: SparkSession, location: str, fmt: str = "parquet",
                 tables: tuple[str, ...] = SOURCE_TABLES) -> Mapping[str, DataFrame]:
    """The named tables from a folder holding one ``{name}.{fmt}`` per table, opened on use.

    Shuffle sizes that the session leaves open are set for joining them.
    """
    size_shuffles(spark)
    return LazyTables(lambda name: read_table(spark, location, name, fmt), tables)


def read_catalog_sources(spark: SparkSession, database: str | None = None,
                         tables: tuple[str, ...] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """The named tables from the session catalog."""
    prefix = f"{database}." if database else ""
    return {name: spark.table(f"{prefix}{name}") for name in tables}


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, fetchsize: int = 10_000) -> DataFrame:
    """All rows and columns of a database table.

    Without ``partition_column`` Spark reads the table over a single
    connection in one task; large tables should give an indexed numeric
    column and its bounds so that ``num_partitions`` tasks read ranges in
    parallel (the bounds only shape the ranges, no row is filtered).
    Timestamps are read without a zone so that date keys stay as written.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("fetchsize", str(fetchsize))
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_jdbc_sources(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                      table_names: dict[str, str] | None = None,
                      partitioning: dict[str, dict] | None = None) -> dict[str, DataFrame]:
    """The eight operational tables over JDBC.

    ``table_names`` maps a bundle key to the database table name (default:
    the key itself); ``partitioning`` maps a key to the keyword arguments of
    :func:`read_jdbc_table` that split its read.
    """
    names = table_names or {}
    parts = partitioning or {}
    return {key: read_jdbc_table(spark, url, names.get(key, key), properties, **parts.get(key, {}))
            for key in SOURCE_TABLES}


def land_sources(sources: Mapping[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Write each table once to ``{target}/{name}`` and read that copy back.

    Every later step of a job reads the landed copy, so all outputs see the
    same rows even when the live source changes. Column names and types are
    kept as they are; no row is filtered or changed. The tables are written
    by concurrent jobs, and read back with the schema they were written
    with, so no schema has to be inferred.
    """
    from salesmart.plans.concurrent import run_together

    paths = {name: f"{target.rstrip('/')}/{name}" for name in sources}

    def write(name: str):
        return lambda: sources[name].write.mode("errorifexists").parquet(paths[name])

    run_together([write(name) for name in sources])
    return {name: df.sparkSession.read.schema(df.schema).parquet(paths[name])
            for name, df in sources.items()}


#: Tables that grow with the sales, and the column that holds a row's invoice id.
INVOICE_KEYS = {"ticket": "invoice_id", "productusage": "invoice_id", "invoice": "id"}


def land_live_sources(sources: Mapping[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """As :func:`land_sources` for tables that grow while they are read, cut at one invoice id.

    The highest invoice id is read before anything is landed. Later invoices, and the
    tickets and concession lines that belong to them, are left for the next extract, whichever
    of the tables happens to be read after they came in; so no new invoice is landed
    without its rows, or the reverse. Rows without an invoice id are landed. Tables are opened
    and read one after the other, tickets first. If there is no invoice yet, none is landed.
    """
    top = sources["invoice"].agg(F.max("id")).first()[0]
    landed = {}
    for name in sorted(sources, key=lambda n: (list(INVOICE_KEYS) + [n]).index(n)):
        rows = sources[name]
        if name in INVOICE_KEYS:
            key = F.col(INVOICE_KEYS[name])
            rows = rows.where(key.isNull() | (key <= F.lit(top)))
        landed |= land_sources({name: rows}, target)
    return landed


def source_summary(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name, row count and the sum of its first column."""
    parts = []
    for name in SOURCE_TABLES:
        df = sources[name]
        key = KEY_COLUMNS[name]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.sum(F.col(key).cast("decimal(38,0)")).alias("key_sum"))
                     .select(F.lit(name).alias("table_name"),
                             F.col("row_count").cast("bigint").alias("row_count"),
                             F.col("key_sum").cast("decimal(38,0)").alias("key_sum")))
    return reduce(DataFrame.unionByName, parts)
