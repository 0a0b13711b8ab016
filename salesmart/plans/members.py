"""Merging of movies and products that were entered again under another id."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesmart.operators import dimensions as dims
from salesmart.operators.facts import Sources, fact_sales_revenue
from salesmart.operators.joins import broadcast_if_small
from salesmart.sinks.logged import LoggedWarehouse
from salesmart.sinks.stored_types import FACT_TABLE


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without differences in case, white space and Unicode composition; null if nothing is left.

    Spark has no function for Unicode normalisation, hence the Python one; it sees
    only movie titles and product names.
    """
    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        folded = unicodedata.normalize("NFC", name).casefold()
        return " ".join(unicodedata.normalize("NFC", folded).split()) or None

    return names.map(plain, na_action="ignore")


def members(rows: DataFrame, name: str) -> DataFrame:
    """One row per member of a table with ``id`` and a ``name`` column: ``oltp_id``, ``merged_ids``, ``name``.

    Rows whose names agree but for case, white space and composition are one member,
    known by its smallest id and the name stored there. Rows without a name stay single.
    """
    named = rows.select(F.col("id").cast("bigint").alias("id"), F.col(name).alias("name"), plain_name(name).alias("_same"))
    alone = F.when(F.col("_same").isNull(), F.col("id"))
    return (named.groupBy("_same", alone.alias("_alone"))
            .agg(F.min("id").alias("oltp_id"), F.array_sort(F.collect_set("id")).alias("merged_ids"), F.min_by("name", "id").alias("name"))
            .drop("_same", "_alone"))


def merge_duplicate_members(src: Sources, warehouse: LoggedWarehouse, fmt: str | None = None) -> DataFrame:
    """Write ``DimMovie``, ``DimProduct`` and the sales fact with each duplicated member under one id.

    The fact keeps all its rows; only merged ids are replaced. Returns one row per
    member: ``table_name``, ``oltp_id``, ``merged_ids``, ``name`` and ``fact_rows``, counted
    in the fact as it was stored.
    """
    fact, found = fact_sales_revenue(src, fmt=fmt), {}
    for table, source, name, built, key, sk in (
            ("DimMovie", "movie", "title", dims.dim_movie(src["movie"]), "MovieID_OLTP", "MovieSK"),
            ("DimProduct", "product", "name", dims.dim_product(src["product"]), "ProductID_OLTP", "ProductSK")):
        found[sk] = members(src[source], name)
        kept = found[sk].select(F.explode("merged_ids").alias(sk), F.col("oltp_id").alias("_kept"))
        merged = broadcast_if_small(kept.where(F.col(sk) != F.col("_kept")), size_of=src[source])
        dropped = merged.select(F.col(sk).alias(key))
        warehouse.replace(built.join(dropped, key, "left_anti").select(built.columns), table)
        fact = fact.join(merged, sk, "left").withColumn(sk, F.coalesce("_kept", sk)).drop("_kept")
    warehouse.replace(fact, FACT_TABLE)
    stored = warehouse.read(FACT_TABLE)

    def counted(table: str, sk: str) -> DataFrame:
        rows = stored.groupBy(F.col(sk).cast("bigint").alias("oltp_id")).agg(F.count(F.lit(1)).alias("_rows"))
        return found[sk].join(rows, "oltp_id", "left").select(
            F.lit(table).alias("table_name"), "oltp_id", "merged_ids", "name", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("fact_rows"))

    return counted("dim_movie", "MovieSK").unionByName(counted("dim_product", "ProductSK"))
