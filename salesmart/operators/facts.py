"""The sales fact and the seven join steps that build it.

A fact row pairs a ticket with a concession line (productusage row) of the
same invoice, so an invoice with ``t`` kept tickets and ``u`` matched lines
yields ``t * u`` rows, each carrying the whole ticket price. Tickets of
invoices without lines, and lines of invoices without tickets, give no row.
That is the grain the warehouse defines; it is kept as it is, and
:func:`fact_sales_line` offers a one-row-per-sale fact beside it.

All seven joins are inner equi-joins: nulls match nothing and every matching
row counts. Because inner joins can be regrouped freely, the plan differs
from the textual step order where that saves work:

* movie, room and cinema are checked against ``showtime`` (small) instead
  of against every ticket; the dimensions are broadcast after a size check;
* the product check and the invoice attributes are applied to the
  concession lines, which are first collapsed to one row per
  (invoice, product) with a copy count. Identical lines give identical
  fact rows, so the count is expanded again only after the join;
* the ticket x line join is the only one that multiplies rows. An invoice
  with very many pairs (a group booking, or one ticket with very many lines)
  is joined on a grid of ticket parts and line parts, so no single task has
  to produce one invoice's whole fan-out.

Each ``join_*`` function returns the rows after that step, with the columns
``ticket_id, showtime_id, invoice_id, price, movie_id, room_id`` and, from
the third step on, ``cinema_id``; the fifth adds ``createDate``,
``totalDiscount``, ``totalAmount`` and the sixth ``product_id``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import date_key, require_not_null, timestamp_column
from salesmart.operators.joins import (DEFAULT_SPLIT_ROWS, broadcast_if_small, check_sizes,
                                       grid_join, hot_keys)

Sources = Mapping[str, DataFrame]

SHOWTIME_COLUMNS = ["ticket_id", "showtime_id", "invoice_id", "price", "movie_id", "room_id"]
ROOM_COLUMNS = SHOWTIME_COLUMNS + ["cinema_id"]
INVOICE_COLUMNS = ROOM_COLUMNS + ["createDate", "totalDiscount", "totalAmount"]
LINE_COLUMNS = INVOICE_COLUMNS + ["product_id"]

FACT_COLUMNS = ["InvoiceID_OLTP", "ItemID_OLTP", "InvoiceDateSK", "MovieSK", "CinemaSK",
                "ProductSK", "QuantitySold", "ItemPrice", "LineRevenue_Gross",
                "InvoiceTotalDiscount_OLTP", "InvoiceFinalAmount_OLTP"]

PRICE_SOURCES = ("ticket", "showtime", "product")

NULL_FACT_DATE = "a matched invoice has a null createDate"


# ---------------------------------------------------------------- inputs

def ticket_rows(ticket: DataFrame, price_from: str = "ticket") -> DataFrame:
    """Tickets with the fact's column names; ids widened to bigint."""
    cols = [F.col("id").cast("bigint").alias("ticket_id"),
            F.col("showtime_id").cast("bigint").alias("showtime_id"),
            F.col("invoice_id").cast("bigint").alias("invoice_id")]
    if price_from == "ticket":
        cols.append(F.col("price"))
    return ticket.select(*cols)


def showtime_rows(showtime: DataFrame, price_from: str = "ticket") -> DataFrame:
    cols = [F.col("id").cast("bigint").alias("showtime_id"),
            F.col("movie_id").cast("bigint").alias("movie_id"),
            F.col("room_id").cast("bigint").alias("room_id")]
    if price_from == "showtime":
        cols.append(F.col("price"))
    return showtime.select(*cols)


def invoice_rows(invoice: DataFrame, fmt: str | None = None) -> DataFrame:
    """Invoice id, timestamp (parsed strictly if stored as text) and totals."""
    return invoice.select(F.col("id").cast("bigint").alias("invoice_id"),
                          timestamp_column(invoice, "createDate", fmt).alias("createDate"),
                          F.col("totalDiscount"), F.col("totalAmount"))


# Tables that are usually small enough to broadcast; their sizes are checked together.
LOOKUP_TABLES = ("showtime", "movie", "room", "cinema", "product")


def check_lookup_sizes(src: Sources) -> dict[str, bool]:
    """Which lookup tables are small enough to broadcast (one counting job per bundle)."""
    return check_sizes({name: src[name] for name in LOOKUP_TABLES})


def _movie_ids(movie: DataFrame) -> DataFrame:
    return broadcast_if_small(movie.select(F.col("id").cast("bigint").alias("movie_id")), size_of=movie)


def _rooms(room: DataFrame) -> DataFrame:
    return broadcast_if_small(room.select(F.col("id").cast("bigint").alias("room_id"),
                                          F.col("cinema_id").cast("bigint").alias("cinema_id")),
                              size_of=room)


def _cinema_ids(cinema: DataFrame) -> DataFrame:
    return broadcast_if_small(cinema.select(F.col("id").cast("bigint").alias("cinema_id")),
                              size_of=cinema)


def _check_price_from(price_from: str) -> None:
    if price_from not in PRICE_SOURCES:
        raise ValueError(f"price_from must be one of {PRICE_SOURCES}, not {price_from!r}")


# ---------------------------------------------------------------- showings

def showings(src: Sources, through: str = "cinema", price_from: str = "ticket") -> DataFrame:
    """Showtime rows that pass the checks up to ``through``.

    ``through`` is ``"showtime"`` (no check), ``"movie"``, ``"room"`` (adds
    ``cinema_id``) or ``"cinema"``.
    """
    check_lookup_sizes(src)
    shows = showtime_rows(src["showtime"], price_from)
    if through in ("movie", "room", "cinema"):
        shows = shows.join(_movie_ids(src["movie"]), "movie_id", "inner")
    if through in ("room", "cinema"):
        shows = shows.join(_rooms(src["room"]), "room_id", "inner")
    if through == "cinema":
        shows = shows.join(_cinema_ids(src["cinema"]), "cinema_id", "inner")
    return shows


def _tickets_with_showings(src: Sources, through: str, price_from: str = "ticket") -> DataFrame:
    # Lookup ids are unique, so the checked showings are no larger than showtime itself.
    shows = broadcast_if_small(showings(src, through, price_from), size_of=src["showtime"])
    return ticket_rows(src["ticket"], price_from).join(shows, "showtime_id", "inner")


def join_showtime(src: Sources) -> DataFrame:
    """Step 1: each ticket with its showing."""
    return _tickets_with_showings(src, "showtime").select(*SHOWTIME_COLUMNS)


def join_movie(src: Sources) -> DataFrame:
    """Step 2: rows of step 1 whose showing's movie exists (no movie column added)."""
    return _tickets_with_showings(src, "movie").select(*SHOWTIME_COLUMNS)


def join_room(src: Sources) -> DataFrame:
    """Step 3: rows of step 2 with the cinema of the showing's room."""
    return _tickets_with_showings(src, "room").select(*ROOM_COLUMNS)


def join_cinema(src: Sources) -> DataFrame:
    """Step 4: rows of step 3 whose room belongs to an existing cinema."""
    return _tickets_with_showings(src, "cinema").select(*ROOM_COLUMNS)


def join_invoice(src: Sources, fmt: str | None = None) -> DataFrame:
    """Step 5: rows of step 4 with their invoice's timestamp and totals.

    Both sides are large, so the planner shuffles them on the invoice id;
    adaptive execution splits an invoice key that holds a large share of
    the tickets.
    """
    return (join_cinema(src).join(invoice_rows(src["invoice"], fmt), "invoice_id", "inner")
            .select(*INVOICE_COLUMNS))


# ---------------------------------------------------------------- lines

def _product_rows(src: Sources, price_from: str) -> DataFrame:
    cols = [F.col("id").cast("bigint").alias("product_id")]
    if price_from == "product":
        cols.append(F.col("price").alias("unit_price"))
    return broadcast_if_small(src["product"].select(*cols), size_of=src["product"])


def _line_keys(src: Sources) -> DataFrame:
    """Concession lines as ``(invoice_id, product_id)``; lines without an invoice id match nothing."""
    return (src["productusage"].select(F.col("invoice_id").cast("bigint").alias("invoice_id"),
                                       F.col("product_id").cast("bigint").alias("product_id"))
            .where(F.col("invoice_id").isNotNull()))


def usage_lines(src: Sources, product_check: bool = True, price_from: str = "ticket") -> DataFrame:
    """Concession lines as ``(invoice_id, product_id[, unit_price])``.

    With ``product_check`` only lines whose product exists are kept (once
    per matching product row); ``price_from="product"`` adds that product's
    price as ``unit_price``.
    """
    lines = _line_keys(src)
    if product_check:
        lines = lines.join(_product_rows(src, price_from), "product_id", "inner")
    return lines


def collapsed_lines(src: Sources, product_check: bool = True, price_from: str = "ticket") -> DataFrame:
    """Lines counted per (invoice, product) as ``_copies``, then checked against the products.

    The count is a partial aggregation on each task before the shuffle, so
    repeated lines and invoices with very many lines shrink before they
    move, and the shuffle is keyed by invoice as well as product, so a
    product on a large share of the lines does not land in one task. The
    product check comes after, on the much smaller collapsed rows; a
    product listed twice keeps each match, as the plain join does.
    """
    lines = _line_keys(src).groupBy("invoice_id", "product_id").agg(F.count(F.lit(1)).alias("_copies"))
    if product_check:
        lines = lines.join(_product_rows(src, price_from), "product_id", "inner")
    return lines


def _pair_tickets_with_lines(src: Sources, product_check: bool, price_from: str,
                             fmt: str | None, split_rows: int) -> DataFrame:
    """Kept tickets paired with the matched lines of their invoice, copies expanded.

    Tickets, invoices and collapsed lines meet on the invoice id. Invoices with
    more than ``split_rows`` ticket-line pairs are found first and joined apart,
    each on a grid of ticket parts and line parts, so that no task has to
    produce one invoice's whole fan-out. Without such invoices there is no
    second join. Either way an expanded line stands for at most about
    ``split_rows`` copies.
    """
    tickets = _tickets_with_showings(src, "cinema", price_from)
    invoices = invoice_rows(src["invoice"], fmt)
    lines = collapsed_lines(src, product_check, price_from)
    hot = hot_keys(ticket_rows(src["ticket"]).select("invoice_id"), _line_keys(src), "invoice_id", split_rows)
    if hot is None:
        pairs = tickets.join(invoices, "invoice_id", "inner").join(lines, "invoice_id", "inner")
    else:
        pairs = (hot.without(tickets, "invoice_id").join(invoices, "invoice_id", "inner")
                 .join(hot.without(lines, "invoice_id"), "invoice_id", "inner"))
        billed = hot.only(invoices, "invoice_id").drop("_rows", "_columns").join(hot.only(lines, "invoice_id").drop("_rows", "_columns"), "invoice_id", "inner")
        pairs = pairs.unionByName(grid_join(tickets, billed, "invoice_id", hot, ["ticket_id"], "_copies"))
    # Expand each collapsed line back into its identical copies.
    return pairs.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))))


def fact_inputs(src: Sources, price_from: str = "ticket", fmt: str | None = None) -> DataFrame:
    """``(invoice_id, content)``: a hash of every ticket, invoice and line row that the fact is joined from.

    The fact rows of an invoice can only change if these rows do.
    """
    def hashed(side: str, rows: DataFrame) -> DataFrame:
        # Hashing skips nulls, so where they stand is hashed too.
        values = [v for c in sorted(rows.columns) for v in (F.col(c), F.col(c).isNull())]
        return rows.select("invoice_id", F.xxhash64(F.lit(side), *values).alias("content"))

    return (hashed("ticket", _tickets_with_showings(src, "cinema", price_from))
            .unionByName(hashed("invoice", invoice_rows(src["invoice"], fmt)))
            .unionByName(hashed("line", usage_lines(src, True, price_from))).where(F.col("invoice_id").isNotNull()))


def join_product_usage(src: Sources, fmt: str | None = None,
                       split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Step 6: each row of step 5 paired with every line of its invoice (``t * u`` rows)."""
    return _pair_tickets_with_lines(src, False, "ticket", fmt, split_rows).select(*LINE_COLUMNS)


def join_product(src: Sources, fmt: str | None = None,
                 split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Step 7: rows of step 6 whose product exists; as many rows as the fact."""
    return _pair_tickets_with_lines(src, True, "ticket", fmt, split_rows).select(*LINE_COLUMNS)


# ---------------------------------------------------------------- facts

def fact_projection(price: Column) -> list[Column]:
    """Fact columns from paired ticket and line rows; ``price`` fills both price columns."""
    ts = require_not_null(F.col("createDate"), NULL_FACT_DATE)
    return [F.col("invoice_id").alias("InvoiceID_OLTP"),
            F.col("ticket_id").alias("ItemID_OLTP"),
            date_key(ts).alias("InvoiceDateSK"),
            F.col("movie_id").alias("MovieSK"),
            F.col("cinema_id").alias("CinemaSK"),
            F.col("product_id").alias("ProductSK"),
            F.lit(1).cast("int").alias("QuantitySold"),
            price.alias("ItemPrice"),
            price.alias("LineRevenue_Gross"),
            F.col("totalDiscount").alias("InvoiceTotalDiscount_OLTP"),
            F.col("totalAmount").alias("InvoiceFinalAmount_OLTP")]


def fact_sales_revenue(src: Sources, price_from: str = "ticket", fmt: str | None = None,
                       split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Sales fact at ticket x concession-line grain within an invoice.

    ``price_from`` names the table whose ``price`` fills ``ItemPrice`` and
    ``LineRevenue_Gross``: ``"ticket"`` (the default), ``"showtime"`` or
    ``"product"`` (the price of the line's product). The grain, the kept
    rows and every other column do not depend on it. Revenue repeats on
    every line of the invoice and invoice totals on every row, so neither
    may be summed as money taken. A null ``createDate`` on a matched invoice
    fails the job.
    """
    _check_price_from(price_from)
    rows = _pair_tickets_with_lines(src, True, price_from, fmt, split_rows)
    price = F.col("unit_price") if price_from == "product" else F.col("price")
    return rows.select(*fact_projection(price))


def sale_rows(src: Sources, invoices: DataFrame) -> DataFrame:
    """Every actual sale once, with the columns of ``invoices`` (keyed by ``invoice_id``).

    One row per kept ticket (``product_id`` -1, quantity 1, its price) and one
    per concession line whose invoice and product exist (no ticket, movie or
    cinema; its quantity, the product's price and price times quantity). No row
    is multiplied by another table's rows, so revenue adds up to what was sold.
    Identical lines stay separate rows.
    """
    about = [c for c in invoices.columns if c != "invoice_id"]
    tickets = (join_cinema(src).join(invoices, "invoice_id", "inner")
               .select("invoice_id", "ticket_id", "movie_id", "cinema_id",
                       F.lit(-1).cast("bigint").alias("product_id"), F.lit(1).cast("int").alias("quantity"),
                       F.col("price").cast("decimal(10,2)").alias("price"),
                       F.col("price").cast("decimal(20,2)").alias("revenue"), *about))
    nothing = [F.lit(None).cast("bigint").alias(c) for c in ("ticket_id", "movie_id", "cinema_id")]
    products = broadcast_if_small(src["product"].select(
        F.col("id").cast("bigint").alias("product_id"), F.col("price").alias("unit_price")),
        size_of=src["product"])
    lines = (src["productusage"]
             .select(F.col("invoice_id").cast("bigint").alias("invoice_id"),
                     F.col("product_id").cast("bigint").alias("product_id"),
                     F.col("quantity").cast("int").alias("quantity"))
             .join(products, "product_id", "inner")
             .join(invoices, "invoice_id", "inner")
             .select("invoice_id", *nothing, "product_id", "quantity",
                     F.col("unit_price").cast("decimal(10,2)").alias("price"),
                     (F.col("unit_price") * F.col("quantity")).cast("decimal(20,2)").alias("revenue"), *about))
    return tickets.unionByName(lines)


def fact_sales_line(src: Sources, fmt: str | None = None) -> DataFrame:
    """Sales fact with one row per actual sale (see :func:`sale_rows`)."""
    ts = require_not_null(F.col("createDate"), NULL_FACT_DATE)
    return sale_rows(src, invoice_rows(src["invoice"], fmt)).select(
        F.col("invoice_id").alias("InvoiceID_OLTP"),
        F.col("ticket_id").alias("ItemID_OLTP"),
        date_key(ts).alias("InvoiceDateSK"),
        F.col("movie_id").alias("MovieSK"),
        F.col("cinema_id").alias("CinemaSK"),
        F.col("product_id").alias("ProductSK"),
        F.col("quantity").alias("QuantitySold"),
        F.col("price").alias("ItemPrice"),
        F.col("revenue").alias("LineRevenue_Gross"),
        F.col("totalDiscount").alias("InvoiceTotalDiscount_OLTP"),
        F.col("totalAmount").alias("InvoiceFinalAmount_OLTP"))
