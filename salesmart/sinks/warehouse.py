"""Warehouse targets: typed, all-or-nothing appends.

Each append converts the built table to its stored types (see
:mod:`salesmart.sinks.stored_types`) inside the same Spark job that writes it,
so a value the stored type rejects aborts the job before anything is
committed.

* :class:`ParquetWarehouse` keeps one folder per table. An append is one
  Spark write job; the file output committer publishes the task files only
  when the whole job succeeds, so a failed append leaves no rows behind.
* :class:`JdbcWarehouse` writes to a database. Spark commits every JDBC
  partition on its own, so the rows first go to a uniquely named staging
  table and are then published with one ``INSERT ... SELECT`` in a single
  transaction on the driver.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sinks.stored_types import KEY_SUM_COLUMNS, STORED_SCHEMAS, WAREHOUSE_TABLES, to_stored

# Job commit that moves task output into place only when every task succeeded.
ATOMIC_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}


class ParquetWarehouse:
    """Warehouse tables as Parquet folders under ``root`` (shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def append(self, built: DataFrame, table: str) -> None:
        """Append ``built`` to ``table`` with its stored types; creates a missing table."""
        writer = to_stored(built, table).write.mode("append")
        for key, value in ATOMIC_COMMIT_OPTIONS.items():
            writer = writer.option(key, value)
        writer.parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        """The stored rows of ``table``; empty with the stored schema if never written."""
        try:
            return self.spark.read.schema(STORED_SCHEMAS[table]).parquet(self.path(table))
        except AnalysisException:
            return self.spark.createDataFrame([], STORED_SCHEMAS[table])


class JdbcWarehouse:
    """Warehouse tables in a database reached over JDBC.

    ``properties`` are the JDBC connection properties (``user``,
    ``password``, ``driver`` ...); ``num_partitions`` bounds the parallel
    connections of the staging write.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 num_partitions: int = 8, batchsize: int = 10_000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.num_partitions = num_partitions
        self.batchsize = batchsize

    def _writer(self, df: DataFrame):
        writer = (df.write.format("jdbc").option("url", self.url)
                  .option("numPartitions", str(self.num_partitions))
                  .option("batchsize", str(self.batchsize)))
        for key, value in self.properties.items():
            writer = writer.option(key, value)
        return writer

    def append(self, built: DataFrame, table: str) -> None:
        """Append all rows of ``built`` to ``table`` in one transaction.

        The rows are written in parallel to a new staging table, then
        copied into ``table`` by one ``INSERT ... SELECT`` that commits or
        rolls back as a whole. ``table`` is created from the stored schema
        when missing. The staging table is dropped afterwards, also on failure.
        """
        stored = to_stored(built, table)
        staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(stored.columns)
        try:
            self._writer(stored).option("dbtable", staging).mode("errorifexists").save()
            self._writer(stored.limit(0)).option("dbtable", table).mode("append").save()
            self._execute(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
        except Exception as failure:
            try:
                self._execute(f"DROP TABLE {staging}")
            except Exception as left:  # the write may have failed before it made the table
                failure.add_note(f"could not drop {staging}: {left}")
            raise
        self._execute(f"DROP TABLE {staging}")

    def _execute(self, statement: str) -> None:
        """Run one statement in a transaction of its own."""
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, value)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            conn.createStatement().executeUpdate(statement)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader.load()


def key_sum_summary(tables: dict[str, DataFrame], key_columns: dict[str, str]) -> DataFrame:
    """One row per table: its name, row count and the sum of its key column."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"),
                    F.sum(F.col(key_columns[name]).cast("decimal(38,0)")).alias("key_sum"))
             .select(F.lit(name).alias("table_name"),
                     F.col("row_count").cast("bigint").alias("row_count"),
                     F.col("key_sum").cast("decimal(38,0)").alias("key_sum"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def warehouse_summary(warehouse) -> DataFrame:
    """Row count and key sum of each of the five warehouse tables."""
    return key_sum_summary({t: warehouse.read(t) for t in WAREHOUSE_TABLES}, KEY_SUM_COLUMNS)
