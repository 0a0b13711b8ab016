"""Streaming sales fact and date dimension.

Tickets, invoices and concession lines arrive as append-only streams, in
any order and at any pace; showtime, movie, room, cinema and product are
static tables. The fact is two stream-stream inner joins on the invoice
id; a fact row is emitted as soon as its ticket, invoice and line have all
arrived, and exactly once.

No row may be dropped for arriving late, so the joins carry no watermark
and keep every ticket, invoice and line in the state store. State therefore
grows with the data; on a large stream use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
local disk with checkpointed snapshots instead of in executor memory.

The parquet file sink records each micro-batch in its own log, and the
checkpoint records the source offsets and the join state, so a query
restarted from the same checkpoint continues where it stopped, with no lost
or repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import calendar_columns, date_key, require_not_null, timestamp_column
from salesmart.operators.dimensions import NULL_CREATE_DATE
from salesmart.operators.facts import (FACT_COLUMNS, Sources, check_lookup_sizes, fact_projection,
                                       showings)
from salesmart.operators.joins import broadcast_if_small

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    # A batch saves the changes it made, not the files of the whole store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows in state would look up every row before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # One store per join and partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def fact_from_streams(tickets: DataFrame, invoices: DataFrame, lines: DataFrame,
                      static: Sources, fmt: str | None = None) -> DataFrame:
    """The sales fact over three streaming inputs and the static tables.

    Each stream is reduced to the columns the fact needs and checked
    against its static tables (tickets against their showings, lines
    against the products) before it enters the join state.
    """
    check_lookup_sizes(static)
    shows = broadcast_if_small(showings(static, "cinema"), size_of=static["showtime"])
    kept_tickets = (tickets.select(F.col("id").cast("bigint").alias("ticket_id"),
                                   F.col("showtime_id").cast("bigint").alias("showtime_id"),
                                   F.col("invoice_id").cast("bigint").alias("invoice_id"),
                                   F.col("price"))
                    .join(shows, "showtime_id", "inner"))
    invoice_rows = invoices.select(F.col("id").cast("bigint").alias("invoice_id"),
                                   timestamp_column(invoices, "createDate", fmt).alias("createDate"),
                                   F.col("totalDiscount"), F.col("totalAmount"))
    products = broadcast_if_small(static["product"].select(F.col("id").cast("bigint").alias("product_id")),
                                  size_of=static["product"])
    matched_lines = (lines.select(F.col("invoice_id").cast("bigint").alias("invoice_id"),
                                  F.col("product_id").cast("bigint").alias("product_id"))
                     .join(products, "product_id", "inner"))
    rows = (kept_tickets.join(invoice_rows, "invoice_id", "inner")
            .join(matched_lines, "invoice_id", "inner"))
    return rows.select(*fact_projection(F.col("price"))).select(*FACT_COLUMNS)


def dim_date_from_stream(invoices: DataFrame, fmt: str | None = None) -> DataFrame:
    """Date dimension rows, each distinct invoice timestamp once, over an invoice stream.

    The distinct keeps every timestamp seen in its state (no watermark), so
    a timestamp is emitted once however late a repeat of it arrives.
    """
    ts = require_not_null(timestamp_column(invoices, "createDate", fmt), NULL_CREATE_DATE)
    stamps = invoices.select(ts.alias("FullDate")).dropDuplicates(["FullDate"])
    col = F.col("FullDate")
    return stamps.select(col.alias("FullDate"), date_key(col).alias("DateSK"), *calendar_columns(col))


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                name_filter: str | None = None) -> DataFrame:
    """An append-only Parquet file stream over the files under ``path``.

    The schema is taken from the files already there; ``name_filter``
    restricts the stream to file names matching a glob.
    """
    static = spark.read.option("pathGlobFilter", name_filter) if name_filter else spark.read
    reader = spark.readStream.schema(static.parquet(path).schema)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_parquet(stream: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now into ``sink`` and stop.

    Run it again with the same ``checkpoint`` to pick up input that arrived
    since; each row reaches the sink exactly once. State is kept in RocksDB, on
    the executors' disks, since it grows with the input; a checkpoint made with
    another state store keeps that one.
    """
    for key, value in STATE_CONF.items():
        stream.sparkSession.conf.set(key, value)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start(sink)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
