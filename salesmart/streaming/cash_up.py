"""Live cash-up: takings per day and payment method, kept current as invoices arrive.

The totals are streaming state, one row per day and method, so however old an
invoice is when it arrives, it is added to its day. After each batch the totals
are written whole to a folder named after the batch. A batch that is repeated
after a stop starts from the same state and gives the same totals, so nothing is
lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import timestamp_column
from salesmart.streaming.fact_stream import STATE_STORE

MONEY = "decimal(20,2)"
SCHEMA = f"day date, method string, invoices bigint, amount {MONEY}, discount {MONEY}"


def cash_up(invoices: DataFrame, fmt: str | None = None) -> DataFrame:
    """Invoices, amount paid and discount per day and payment method, over a table or a stream.

    Methods are read without case, hyphens and outer blanks. Rows without a date or
    a method are counted under null; missing amounts are skipped.
    """
    method = F.nullif(F.trim(F.replace(F.upper("paymentMethod"), F.lit("-"), F.lit(""))), F.lit(""))
    return (invoices.groupBy(timestamp_column(invoices, "createDate", fmt).cast("date").alias("day"), method.alias("method"))
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("totalAmount").cast(MONEY).alias("amount"),
                 F.sum("totalDiscount").cast(MONEY).alias("discount")))


def run_cash_up(invoices: DataFrame, sink: str, checkpoint: str, fmt: str | None = None) -> None:
    """Take in every invoice available now, then stop; run it again to pick up later ones."""
    def keep(totals: DataFrame, batch: int) -> None:
        # One file, so a batch's totals are there as a whole or not at all. Only the totals are
        # shuffled into it; coalesce(1) would also keep the state of every partition in one task.
        totals.repartition(1).write.mode("append").parquet(f"{sink}/batch={batch}")

    invoices.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    (cash_up(invoices, fmt).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).foreachBatch(keep).start().awaitTermination())


def read_cash_up(spark: SparkSession, sink: str) -> DataFrame:
    """The totals after the latest batch in ``sink``."""
    batches = spark.read.schema(f"{SCHEMA}, batch bigint").parquet(sink)
    latest = batches.agg(F.max("batch")).first()[0]
    # A batch that was repeated after a stop has left the same rows twice.
    return batches.where(F.col("batch") == F.lit(latest)).drop("batch").distinct()
