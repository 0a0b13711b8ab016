"""How far each ticket gets through the fact's joins, without building the fan-out.

For every ticket these tables give the number of rows it contributes after
each of the seven join steps. Repeated ids are counted as multiplicities
(a showtime id listed twice doubles its tickets' rows), so the figures equal
the row counts of the real joins. Everything is a count per key: the
concession lines are aggregated per invoice before any join, so an invoice
with a very large number of lines is one row by the time it is shuffled,
and no ticket is ever paired with its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.facts import Sources, check_lookup_sizes
from salesmart.operators.joins import broadcast_if_small

# Per-ticket step names, in join order.
STEPS = ("showtime", "movie", "room", "cinema", "invoice", "productusage", "product")


def _id_counts(df: DataFrame, id_col: str, as_name: str, count_name: str) -> DataFrame:
    return (df.select(F.col(id_col).cast("bigint").alias(as_name))
            .where(F.col(as_name).isNotNull())
            .groupBy(as_name).agg(F.count(F.lit(1)).alias(count_name)))


def showtime_reach(src: Sources) -> DataFrame:
    """Per showtime id: rows one ticket of it yields after steps 1 to 4.

    Columns ``showtime_id, to_showtime, to_movie, to_room, to_cinema``.
    """
    check_lookup_sizes(src)
    movies = broadcast_if_small(_id_counts(src["movie"], "id", "movie_id", "n_movie"), size_of=src["movie"])
    cinemas = broadcast_if_small(_id_counts(src["cinema"], "id", "cinema_id", "n_cinema"),
                                 size_of=src["cinema"])
    rooms = broadcast_if_small(
        src["room"].select(F.col("id").cast("bigint").alias("room_id"),
                           F.col("cinema_id").cast("bigint").alias("cinema_id"))
        .where(F.col("room_id").isNotNull())
        .join(cinemas, "cinema_id", "left")
        .groupBy("room_id")
        .agg(F.count(F.lit(1)).alias("n_room"),
             F.sum(F.coalesce(F.col("n_cinema"), F.lit(0))).alias("n_room_cinema")),
        size_of=src["room"])
    shows = (src["showtime"].select(F.col("id").cast("bigint").alias("showtime_id"),
                                    F.col("movie_id").cast("bigint").alias("movie_id"),
                                    F.col("room_id").cast("bigint").alias("room_id"))
             .join(movies, "movie_id", "left")
             .join(rooms, "room_id", "left"))
    m = F.coalesce(F.col("n_movie"), F.lit(0))
    return shows.groupBy("showtime_id").agg(
        F.count(F.lit(1)).alias("to_showtime"),
        F.sum(m).alias("to_movie"),
        F.sum(m * F.coalesce(F.col("n_room"), F.lit(0))).alias("to_room"),
        F.sum(m * F.coalesce(F.col("n_room_cinema"), F.lit(0))).alias("to_cinema"))


def invoice_reach(src: Sources) -> DataFrame:
    """Per invoice id present in ``invoice``: its copies and concession lines.

    Columns ``invoice_id, n_invoice, lines, product_lines``: invoice rows
    with that id, its productusage rows, and those rows counted once per
    product row their ``product_id`` matches.
    """
    invoices = _id_counts(src["invoice"], "id", "invoice_id", "n_invoice")
    check_lookup_sizes(src)
    products = broadcast_if_small(_id_counts(src["product"], "id", "product_id", "n_product"),
                                  size_of=src["product"])
    lines = (src["productusage"].select(F.col("invoice_id").cast("bigint").alias("invoice_id"),
                                        F.col("product_id").cast("bigint").alias("product_id"))
             .where(F.col("invoice_id").isNotNull())
             .join(products, "product_id", "left")
             .groupBy("invoice_id")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum(F.coalesce(F.col("n_product"), F.lit(0))).alias("product_lines")))
    return (invoices.join(lines, "invoice_id", "left")
            .select("invoice_id", "n_invoice",
                    F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
                    F.coalesce(F.col("product_lines"), F.lit(0)).alias("product_lines")))


def _reach_columns(joined: DataFrame, weight: F.Column) -> list[F.Column]:
    def zero(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    to_invoice = zero("to_cinema") * zero("n_invoice")
    return [
        (weight * zero("to_showtime")).alias("rows_showtime"),
        (weight * zero("to_movie")).alias("rows_movie"),
        (weight * zero("to_room")).alias("rows_room"),
        (weight * zero("to_cinema")).alias("rows_cinema"),
        (weight * to_invoice).alias("rows_invoice"),
        (weight * to_invoice * zero("lines")).alias("rows_productusage"),
        (weight * to_invoice * zero("product_lines")).alias("rows_product"),
        zero("product_lines").alias("product_lines"),
    ]


def _with_reach(rows: DataFrame, src: Sources) -> DataFrame:
    """``rows`` with their reach; rows without an invoice id stay out of the invoice join, where they would pile up."""
    shown = rows.join(broadcast_if_small(showtime_reach(src), size_of=src["showtime"]),
                      "showtime_id", "left")
    return (shown.where(F.col("invoice_id").isNotNull()).join(invoice_reach(src), "invoice_id", "left")
            .unionByName(shown.where(F.col("invoice_id").isNull()), allowMissingColumns=True))


def ticket_reach(src: Sources) -> DataFrame:
    """Per ticket row: rows it yields after each step, as ``rows_<step>`` columns."""
    tickets = src["ticket"].select(F.col("id").cast("bigint").alias("ticket_id"),
                                   F.col("showtime_id").cast("bigint").alias("showtime_id"),
                                   F.col("invoice_id").cast("bigint").alias("invoice_id"))
    joined = _with_reach(tickets, src)
    return joined.select("ticket_id", "showtime_id", "invoice_id", *_reach_columns(joined, F.lit(1)))


def pair_reach(src: Sources) -> DataFrame:
    """As :func:`ticket_reach`, summed per (showtime, invoice) pair of the tickets.

    Tickets are counted per pair before any join (a partial aggregation on
    each task), so an invoice or a showing with a very large number of
    tickets becomes a few rows before it is shuffled.
    """
    pairs = (src["ticket"].select(F.col("showtime_id").cast("bigint").alias("showtime_id"),
                                  F.col("invoice_id").cast("bigint").alias("invoice_id"))
             .groupBy("showtime_id", "invoice_id").agg(F.count(F.lit(1)).alias("_tickets")))
    joined = _with_reach(pairs, src)
    return joined.select("showtime_id", "invoice_id", *_reach_columns(joined, F.col("_tickets")))
