"""Data checks on the sources and on the built star schema.

None of the checks changes what the builders produce; they report what the
builders would lose, multiply or fail on, so that problems are found before
anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.checks import decimal_problem, int_problem, length_problem
from salesmart.functions.dates import date_key, date_key_number, require_not_null
from salesmart.operators import dimensions as dims
from salesmart.operators import facts
from salesmart.operators.facts import Sources
from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.reach import STEPS, pair_reach, ticket_reach
from salesmart.operators.reports import fact_tickets

# (referring table, column, target table) for every key between source tables.
REFERENCES = (
    ("ticket", "showtime_id", "showtime"),
    ("ticket", "invoice_id", "invoice"),
    ("showtime", "movie_id", "movie"),
    ("showtime", "room_id", "room"),
    ("room", "cinema_id", "cinema"),
    ("productusage", "invoice_id", "invoice"),
    ("productusage", "product_id", "product"),
)


def check_invoice_dates(invoice: DataFrame, fmt: str | None = None) -> DataFrame:
    """Invoices whose ``createDate`` is missing (or, stored as text, does not parse).

    Any row means a warehouse refresh must stop before it writes.
    """
    col = F.col("createDate")
    dtype = invoice.schema["createDate"].dataType
    if isinstance(dtype, T.StringType):
        parsed = (col.try_cast("timestamp_ntz") if fmt is None
                  else F.try_to_timestamp(col, F.lit(fmt)))
        bad = col.isNull() | parsed.isNull()
    else:
        bad = col.isNull()
    return invoice.where(bad).select(F.col("id").cast("bigint").alias("invoice_id"))


def dangling_references(src: Sources) -> DataFrame:
    """Per reference: referring rows, rows with a null key and rows whose key matches no id.

    Referring rows are counted per key value first (a partial aggregation),
    so each distinct key crosses the shuffle once however many rows share it.
    """
    parts = []
    for table, column, target in REFERENCES:
        refs = (src[table].select(F.col(column).cast("bigint").alias("key"))
                .groupBy("key").agg(F.count(F.lit(1)).alias("n")))
        ids = (src[target].select(F.col("id").cast("bigint").alias("key"))
               .distinct().withColumn("_found", F.lit(True)))
        counted = refs.join(ids, "key", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.coalesce(F.sum(F.when(F.col("key").isNotNull() & F.col("_found").isNull(), F.col("n"))),
                       F.lit(0)).alias("dangling"))
        parts.append(counted.select(F.lit(table).alias("table_name"),
                                    F.lit(column).alias("column_name"),
                                    F.lit(target).alias("target_table"),
                                    F.col("rows").cast("bigint").alias("rows"),
                                    F.col("null_keys").cast("bigint").alias("null_keys"),
                                    F.col("dangling").cast("bigint").alias("dangling")))
    return reduce(DataFrame.unionByName, parts)


def repeated_usage_lines(productusage: DataFrame) -> DataFrame:
    """Concession lines identical in every column that occur more than once."""
    return (productusage.select(F.col("invoice_id").cast("bigint").alias("invoice_id"),
                                F.col("product_id").cast("bigint").alias("product_id"),
                                F.col("quantity").cast("int").alias("quantity"))
            .groupBy("invoice_id", "product_id", "quantity")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def join_chain_counts(src: Sources) -> DataFrame:
    """Rows after each of the seven fact joins, from one pass over the tickets."""
    sums = pair_reach(src).agg(*[F.coalesce(F.sum(f"rows_{s}"), F.lit(0)).cast("bigint").alias(s)
                                   for s in STEPS])
    pairs = ", ".join(f"{i + 1}, '{s}', `{s}`" for i, s in enumerate(STEPS))
    return sums.selectExpr(f"stack({len(STEPS)}, {pairs}) AS (step, name, rows)").select(
        F.col("step").cast("int"), F.col("name"), F.col("rows").cast("bigint"))


def lost_tickets(src: Sources) -> DataFrame:
    """Tickets that yield no fact row, with the first join step that drops them."""
    reach = ticket_reach(src)
    lost_at = F.when(F.col("rows_showtime") == 0, "showtime")
    for step in STEPS[1:]:
        lost_at = lost_at.when(F.col(f"rows_{step}") == 0, step)
    return (reach.where(F.col("rows_product") == 0)
            .select(F.col("ticket_id"), lost_at.alias("lost_at")))


def invoice_fanout(src: Sources) -> DataFrame:
    """Per invoice with fact rows: kept tickets, matched lines and their product."""
    per_invoice = (pair_reach(src).where(F.col("rows_product") > 0)
                   .groupBy("invoice_id", "product_lines")
                   .agg(F.sum("rows_invoice").alias("tickets")))
    return per_invoice.select(
        F.col("invoice_id"), F.col("tickets").cast("bigint").alias("tickets"),
        F.col("product_lines").cast("bigint").alias("usage_rows"),
        (F.col("tickets") * F.col("product_lines")).cast("bigint").alias("fact_rows"))


#: Fact column, dimension and dimension key of every reference in the star schema.
FACT_REFERENCES = (
    ("InvoiceDateSK", "dim_date", "DateSK"),
    ("MovieSK", "dim_movie", "MovieID_OLTP"),
    ("CinemaSK", "dim_cinema", "CinemaID_OLTP"),
    ("ProductSK", "dim_product", "ProductID_OLTP"),
)


def fact_keys(rows: DataFrame) -> DataFrame:
    """The distinct ``(dimension, key_value)`` in the key columns that ``rows`` has, in one pass."""
    keys = [F.struct(F.lit(dimension).alias("dimension"), F.col(column).cast("string").alias("key_value"))
            for column, dimension, _ in FACT_REFERENCES if column in rows.columns]
    return rows.select(F.explode(F.array(*keys)).alias("k")).select("k.*").distinct()


def dimension_orphans(keys: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """The fact keys without a row in their dimension.

    ``keys`` comes from :func:`fact_keys` of a built or a stored fact, and
    ``dimensions`` are the built or stored tables by name.
    """
    present = reduce(DataFrame.unionByName, [
        dimensions[name].select(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key_value"))
        for _, name, key in FACT_REFERENCES])
    return keys.join(present, ["dimension", "key_value"], "left_anti")


def fact_dimension_orphans(src: Sources, fmt: str | None = None) -> DataFrame:
    """:func:`dimension_orphans` of the star schema built from ``src``, without building the fact's pairs."""
    tickets = fact_tickets(src, fmt)
    ts = require_not_null(F.col("createDate"), facts.NULL_FACT_DATE)
    products = (facts.collapsed_lines(src)
                .join(tickets.select("invoice_id").distinct(), "invoice_id", "left_semi")
                .select(F.col("product_id").alias("ProductSK")))
    keys = fact_keys(tickets.select(date_key(ts).alias("InvoiceDateSK"), F.col("movie_id").alias("MovieSK"),
                                    F.col("cinema_id").alias("CinemaSK"))).unionByName(fact_keys(products))
    return dimension_orphans(keys, {
        "dim_date": dims.dim_date(src["invoice"], fmt), "dim_movie": dims.dim_movie(src["movie"]),
        "dim_cinema": dims.dim_cinema(src["cinema"]), "dim_product": dims.dim_product(src["product"])})


def _violations(table_name: str, df: DataFrame, oltp_id: str,
                checks: list[tuple[str, F.Column]]) -> DataFrame:
    """One row per failed check of ``df``, found in a single pass over it."""
    found = F.array(*[F.struct(F.lit(column).alias("column_name"), problem.alias("problem"))
                      for column, problem in checks])
    return (df.select(F.col(oltp_id).cast("bigint").alias("oltp_id"), F.explode(found).alias("v"))
            .where(F.col("v.problem").isNotNull())
            .select(F.lit(table_name).alias("table_name"), F.col("v.column_name").alias("column_name"),
                    "oltp_id", F.col("v.problem").alias("problem")))


def warehouse_type_violations(src: Sources, fmt: str | None = None) -> DataFrame:
    """Values of the built tables that the warehouse column types would reject.

    Text longer than its ``NVARCHAR`` limit is ``too_long``; ids outside the
    32-bit range and money outside ``decimal(10,2)`` are ``out_of_range``.
    Fact values are checked per ticket and per line, before they are paired.
    """
    movie = dims.dim_movie(src["movie"])
    cinema = dims.dim_cinema(src["cinema"])
    product = dims.dim_product(src["product"])
    parts = [
        _violations("dim_movie", movie, "MovieID_OLTP", [
            ("MovieID_OLTP", int_problem(F.col("MovieID_OLTP"))),
            ("Title", length_problem(F.col("Title"), 255)),
            ("Genre", length_problem(F.col("Genre"), 100))]),
        _violations("dim_cinema", cinema, "CinemaID_OLTP", [
            ("CinemaID_OLTP", int_problem(F.col("CinemaID_OLTP"))),
            ("Name", length_problem(F.col("Name"), 100))]),
        _violations("dim_product", product, "ProductID_OLTP", [
            ("ProductID_OLTP", int_problem(F.col("ProductID_OLTP"))),
            ("Name", length_problem(F.col("Name"), 100))]),
    ]
    tickets = fact_tickets(src, fmt, check_dates=False)
    parts.append(_violations("fact_sales_revenue", tickets, "ticket_id", [
        ("InvoiceID_OLTP", int_problem(F.col("invoice_id"))),
        ("ItemID_OLTP", int_problem(F.col("ticket_id"))),
        ("MovieSK", int_problem(F.col("movie_id"))),
        ("CinemaSK", int_problem(F.col("cinema_id"))),
        ("ItemPrice", decimal_problem(F.col("price"))),
        ("LineRevenue_Gross", decimal_problem(F.col("price"))),
        ("InvoiceTotalDiscount_OLTP", decimal_problem(F.col("totalDiscount"))),
        ("InvoiceFinalAmount_OLTP", decimal_problem(F.col("totalAmount")))]))
    # A product id out of range is reported for every ticket it is paired with.
    bad_lines = (facts.usage_lines(src, product_check=True)
                 .where(int_problem(F.col("product_id")).isNotNull())
                 .select("invoice_id").distinct())
    parts.append(tickets.join(bad_lines, "invoice_id", "left_semi").select(
        F.lit("fact_sales_revenue").alias("table_name"), F.lit("ProductSK").alias("column_name"),
        F.col("ticket_id").cast("bigint").alias("oltp_id"), F.lit("out_of_range").alias("problem")))
    return reduce(DataFrame.unionByName, parts).distinct()


def date_key_collisions(invoice: DataFrame, fmt: str | None = None) -> DataFrame:
    """Whole-second date keys shared by more than one distinct invoice timestamp.

    These keys make ``DateSK`` non-unique in the date dimension, and every
    fact row with such a key matches several dimension rows.
    """
    stamps = dims.invoice_timestamps(invoice, fmt)
    return (stamps.groupBy(date_key_number(F.col("FullDate")).alias("DateSK"))
            .agg(F.count(F.lit(1)).alias("timestamps"),
                 F.min("FullDate").alias("first_timestamp"),
                 F.max("FullDate").alias("last_timestamp"))
            .where(F.col("timestamps") > 1))


def invoice_amount_check(src: Sources) -> DataFrame:
    """Invoices whose paid amount is not their tickets plus their lines minus the discount.

    Ticket prices and line amounts (list price times quantity) are summed per
    invoice before the join, so each invoice is one row on each side.
    ``status`` is ``mismatch`` with the ``difference`` (paid minus expected),
    or ``incomplete`` when a price, quantity, product or total is missing.
    Invoices that add up are not listed.
    """
    tickets = (src["ticket"].select(F.col("invoice_id").cast("bigint").alias("invoice_id"), "price")
               .where(F.col("invoice_id").isNotNull())
               .groupBy("invoice_id")
               .agg(F.sum("price").alias("ticket_amount"),
                    F.count_if(F.col("price").isNull()).alias("ticket_gaps")))
    prices = broadcast_if_small(src["product"].select(F.col("id").cast("bigint").alias("product_id"),
                                                      F.col("price").alias("unit_price")),
                                size_of=src["product"])
    amount = F.col("unit_price") * F.col("quantity")
    lines = (src["productusage"].select(F.col("invoice_id").cast("bigint").alias("invoice_id"),
                                        F.col("product_id").cast("bigint").alias("product_id"),
                                        "quantity")
             .where(F.col("invoice_id").isNotNull())
             .join(prices, "product_id", "left")
             .groupBy("invoice_id")
             .agg(F.sum(amount).alias("line_amount"),
                  F.count_if(amount.isNull()).alias("line_gaps")))
    rows = (src["invoice"].select(F.col("id").cast("bigint").alias("invoice_id"),
                                  "totalDiscount", "totalAmount")
            .join(tickets, "invoice_id", "left")
            .join(lines, "invoice_id", "left"))
    ticket_amount = F.coalesce(F.col("ticket_amount"), F.lit(0)).cast("decimal(20,2)")
    line_amount = F.coalesce(F.col("line_amount"), F.lit(0)).cast("decimal(20,2)")
    gaps = (F.coalesce(F.col("ticket_gaps"), F.lit(0)) + F.coalesce(F.col("line_gaps"), F.lit(0))
            + F.col("totalDiscount").isNull().cast("int") + F.col("totalAmount").isNull().cast("int"))
    difference = F.when(gaps == 0, (F.col("totalAmount") - (ticket_amount + line_amount
                                                            - F.col("totalDiscount")))
                        .cast("decimal(20,2)"))
    checked = rows.select("invoice_id", ticket_amount.alias("ticket_amount"),
                          line_amount.alias("line_amount"), "totalDiscount", "totalAmount",
                          difference.alias("difference"), gaps.alias("_gaps"))
    return (checked.where((F.col("_gaps") > 0) | (F.col("difference") != 0))
            .select("invoice_id", "ticket_amount", "line_amount", "totalDiscount", "totalAmount",
                    "difference",
                    F.when(F.col("_gaps") > 0, "incomplete").otherwise("mismatch").alias("status")))
