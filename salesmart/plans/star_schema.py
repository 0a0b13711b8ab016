"""All five warehouse outputs from one copy of the eight source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import dimensions as dims
from salesmart.operators import facts
from salesmart.operators.facts import Sources
from salesmart.sinks.warehouse import key_sum_summary

OUTPUTS = ("dim_date", "dim_movie", "dim_cinema", "dim_product", "fact_sales_revenue")

# The column each built table's key sum adds up.
OUTPUT_KEY_COLUMNS = {
    "dim_date": "DateSK",
    "dim_movie": "MovieID_OLTP",
    "dim_cinema": "CinemaID_OLTP",
    "dim_product": "ProductID_OLTP",
    "fact_sales_revenue": "ItemID_OLTP",
}


def build_output(src: Sources, name: str, price_from: str = "ticket",
                 fmt: str | None = None) -> DataFrame:
    """One of the five outputs, as a lazy plan; only the tables it needs are read."""
    if name == "dim_date":
        return dims.dim_date(src["invoice"], fmt)
    if name == "dim_movie":
        return dims.dim_movie(src["movie"])
    if name == "dim_cinema":
        return dims.dim_cinema(src["cinema"])
    if name == "dim_product":
        return dims.dim_product(src["product"])
    if name == "fact_sales_revenue":
        return facts.fact_sales_revenue(src, price_from=price_from, fmt=fmt)
    raise KeyError(name)


def build_star_schema(src: Sources, price_from: str = "ticket",
                      fmt: str | None = None) -> dict[str, DataFrame]:
    """The date, movie, cinema and product dimensions and the sales fact, as lazy plans."""
    return {name: build_output(src, name, price_from, fmt) for name in OUTPUTS}


def star_schema_summary(outputs: dict[str, DataFrame]) -> DataFrame:
    """Row count and key sum of each output (date keys read as numbers)."""
    numeric = dict(outputs)
    numeric["dim_date"] = outputs["dim_date"].withColumn("DateSK", F.col("DateSK").cast("bigint"))
    return key_sum_summary({name: numeric[name] for name in OUTPUTS}, OUTPUT_KEY_COLUMNS)
