"""Dimension builders: date, movie, cinema and product.

The builders rename and pick columns only. They do not trim, re-case,
normalize or deduplicate: the warehouse receives the operational values as
they are, duplicates and nulls included.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import (calendar_columns, date_key, date_key_number,
                                       require_not_null, timestamp_column)

# The product member that stands for the movie ticket itself ("movie ticket").
TICKET_PRODUCT_ID = -1
TICKET_PRODUCT_NAME = unicodedata.normalize("NFC", "Vé xem phim")

NULL_CREATE_DATE = "invoice.createDate is null"


def invoice_timestamps(invoice: DataFrame, fmt: str | None = None) -> DataFrame:
    """Distinct ``createDate`` values, compared with their fractions, as ``FullDate``.

    A null (or, for text, unparsable) ``createDate`` fails the job.
    """
    ts = timestamp_column(invoice, "createDate", fmt)
    return (invoice.select(require_not_null(ts, NULL_CREATE_DATE).alias("FullDate"))
            .distinct())


def dim_date(invoice: DataFrame, fmt: str | None = None) -> DataFrame:
    """Calendar dimension, one row per distinct invoice timestamp.

    ``FullDate`` keeps the time of day and fraction; ``DateSK`` is the
    ``yyyyMMddHHmmss`` text of the timestamp as written, so timestamps in one
    second share it and it is not unique. Days without invoices are absent.
    The distinct runs before any derivation, with a partial aggregation on
    each partition, so the shuffle carries one row per timestamp and task.
    """
    stamps = invoice_timestamps(invoice, fmt)
    ts = F.col("FullDate")
    return stamps.select(ts.alias("FullDate"), date_key(ts).alias("DateSK"), *calendar_columns(ts))


def distinct_date_keys(invoice: DataFrame, fmt: str | None = None) -> DataFrame:
    """Distinct whole-second date keys, as numbers, over all invoices."""
    ts = require_not_null(timestamp_column(invoice, "createDate", fmt), NULL_CREATE_DATE)
    return invoice.select(date_key_number(ts).alias("DateSK")).distinct()


def preview_date_keys(invoice: DataFrame, n: int = 5, fmt: str | None = None) -> DataFrame:
    """The ``n`` smallest distinct date keys, smallest first.

    Each partition keeps its own ``n`` smallest keys before they are merged,
    so only ``n`` rows per task reach the final sort.
    """
    return distinct_date_keys(invoice, fmt).orderBy("DateSK").limit(n)


def count_invoice_timestamps(invoice: DataFrame, fmt: str | None = None) -> DataFrame:
    """One row, ``n``: the number of distinct invoice timestamps (the rows of :func:`dim_date`)."""
    return invoice_timestamps(invoice, fmt).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def approx_count_invoice_timestamps(invoice: DataFrame, relative_error: float = 0.01,
                                    fmt: str | None = None) -> DataFrame:
    """One row, ``estimate``: a HyperLogLog++ estimate of the distinct invoice timestamps.

    Each task builds a fixed-size sketch and sketches merge by register
    maximum, so the estimate does not depend on row order or partitioning
    and the shuffle carries one small sketch per task. Nulls are not counted.
    """
    ts = timestamp_column(invoice, "createDate", fmt)
    return invoice.agg(F.approx_count_distinct(ts, relative_error).cast("double").alias("estimate"))


def dim_movie(movie: DataFrame) -> DataFrame:
    """Movie dimension: ``id``, ``title``, ``genre`` renamed, values as stored."""
    return movie.select(F.col("id").cast("bigint").alias("MovieID_OLTP"),
                        F.col("title").alias("Title"),
                        F.col("genre").alias("Genre"))


def dim_cinema(cinema: DataFrame) -> DataFrame:
    """Cinema dimension: ``id``, ``name`` renamed, values as stored."""
    return cinema.select(F.col("id").cast("bigint").alias("CinemaID_OLTP"),
                         F.col("name").alias("Name"))


def dim_product(product: DataFrame) -> DataFrame:
    """Product dimension: the products renamed, plus the movie-ticket member.

    The member row is added even when the table is empty or already holds
    id -1, so the dimension has one row more than the product table.
    """
    products = product.select(F.col("id").cast("bigint").alias("ProductID_OLTP"),
                              F.col("name").cast("string").alias("Name"))
    member = product.sparkSession.range(1).select(
        F.lit(TICKET_PRODUCT_ID).cast("bigint").alias("ProductID_OLTP"),
        F.lit(TICKET_PRODUCT_NAME).alias("Name"))
    return member.unionByName(products)
