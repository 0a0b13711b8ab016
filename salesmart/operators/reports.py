"""Reports over the sales fact, computed without materializing its fan-out.

Every fact row is a (ticket row, matched line) pair of one invoice, so a
group's figures follow from per-invoice counts: an invoice with ``u``
matched lines turns each of its ticket rows into ``u`` fact rows, each
carrying the ticket's price.

The kept ticket rows (join steps one to four) are first aggregated per
(invoice, group) -- counts, distinct tickets and price sums -- before any
join keyed by invoice. The distinct count shuffles by ticket as well, and
the sums are combined on each task before they move, so an invoice holding
a large share of all tickets is a handful of rows by the time it meets its
invoice row and its line count. Work grows with the number of tickets and
lines, not with their product, and the results equal aggregating the fact
row by row.

A ticket belongs to exactly one invoice, so distinct tickets per group are
the sum of distinct tickets per (invoice, group). Like the fact itself, a
report fails when an invoice with fact rows has a null ``createDate``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import DAY_NAMES, iso_weekday, require_not_null
from salesmart.operators import facts
from salesmart.operators.facts import Sources
from salesmart.operators.joins import broadcast_if_small

MONEY = "decimal(20,2)"


def matched_lines_per_invoice(src: Sources) -> DataFrame:
    """``(invoice_id, u)``: lines per invoice whose product exists, counted per match."""
    return (facts.usage_lines(src, product_check=True)
            .groupBy("invoice_id").agg(F.count(F.lit(1)).alias("u")))


def fact_tickets(src: Sources, fmt: str | None = None, check_dates: bool = True) -> DataFrame:
    """Ticket rows that have fact rows, each with ``u``, its invoice's matched lines.

    Like the fact itself, this fails the job when a matched invoice has a
    null ``createDate``, unless ``check_dates`` is off (for diagnostics that
    must run on such data).
    """
    rows = facts.join_invoice(src, fmt).join(matched_lines_per_invoice(src), "invoice_id", "inner")
    return _dated(rows) if check_dates else rows


def _dated(rows: DataFrame) -> DataFrame:
    """``rows`` (which have fact rows) with a check that fails on a null ``createDate``.

    The check is a filter, so the optimizer keeps it even when no output
    column uses the timestamp.
    """
    return rows.where(require_not_null(F.col("createDate"), facts.NULL_FACT_DATE).isNotNull())


def ticket_groups(src: Sources, by: list[str]) -> DataFrame:
    """Kept ticket rows counted per (invoice, *by): rows, distinct tickets, price sum."""
    return (facts.join_cinema(src)
            .groupBy("invoice_id", *by)
            .agg(F.count(F.lit(1)).alias("ticket_rows"),
                 F.count_distinct("ticket_id").alias("tickets"),
                 F.sum("price").alias("price_sum")))


def _in_fact(groups: DataFrame, src: Sources, fmt: str | None) -> DataFrame:
    """Ticket groups of invoices that exist and have matched lines, with the invoice and ``u``."""
    invoices = facts.invoice_rows(src["invoice"], fmt)
    return _dated(groups.join(invoices, "invoice_id", "inner")
                  .join(matched_lines_per_invoice(src), "invoice_id", "inner"))


def _group_totals(per: DataFrame, keys: list[Column]) -> DataFrame:
    return per.groupBy(*keys).agg(
        F.sum(F.col("ticket_rows") * F.col("u")).cast("bigint").alias("fact_rows"),
        F.sum("tickets").cast("bigint").alias("tickets"),
        F.count(F.lit(1)).cast("bigint").alias("invoices"),
        F.sum(F.col("price_sum") * F.col("u")).cast(MONEY).alias("gross_revenue"))


def revenue_by_movie(src: Sources, fmt: str | None = None) -> DataFrame:
    """Fact rows, distinct tickets and invoices and summed ``LineRevenue_Gross`` per movie."""
    per = _in_fact(ticket_groups(src, ["movie_id"]), src, fmt)
    return _group_totals(per, [F.col("movie_id").alias("MovieSK")])


def revenue_by_cinema(src: Sources, fmt: str | None = None) -> DataFrame:
    """As :func:`revenue_by_movie`, per cinema, with the cinema's stored name."""
    per = _in_fact(ticket_groups(src, ["cinema_id"]), src, fmt)
    names = broadcast_if_small(src["cinema"].select(F.col("id").cast("bigint").alias("CinemaSK"),
                                                    F.col("name").alias("Name")),
                               size_of=src["cinema"])
    return (_group_totals(per, [F.col("cinema_id").alias("CinemaSK")]).join(names, "CinemaSK", "left")
            .select("CinemaSK", "Name", "fact_rows", "tickets", "invoices", "gross_revenue"))


def revenue_by_month(src: Sources, fmt: str | None = None) -> DataFrame:
    """As :func:`revenue_by_movie`, per calendar year and month of the invoice timestamp."""
    per = _in_fact(ticket_groups(src, []), src, fmt)
    ts = F.col("createDate")
    return _group_totals(per, [F.year(ts).cast("int").alias("CalendarYear"),
                               F.month(ts).cast("int").alias("MonthNumberOfYear")])


def revenue_by_product(src: Sources, fmt: str | None = None) -> DataFrame:
    """Per concession product: its pairs with tickets, their tickets, invoices and ticket revenue."""
    invoices = facts.invoice_rows(src["invoice"], fmt)
    per_invoice = ticket_groups(src, []).join(invoices, "invoice_id", "inner")
    per_product = (facts.usage_lines(src, product_check=True)
                   .groupBy("invoice_id", "product_id").agg(F.count(F.lit(1)).alias("n")))
    return (_dated(per_invoice.join(per_product, "invoice_id", "inner"))
            .groupBy(F.col("product_id").alias("ProductSK"))
            .agg(F.sum(F.col("ticket_rows") * F.col("n")).cast("bigint").alias("fact_rows"),
                 F.sum("tickets").cast("bigint").alias("tickets"),
                 F.count(F.lit(1)).cast("bigint").alias("invoices"),
                 F.sum(F.col("price_sum") * F.col("n")).cast(MONEY).alias("gross_revenue")))


def tickets_by_weekday(src: Sources, fmt: str | None = None) -> DataFrame:
    """Distinct tickets and invoices of the fact per ISO weekday of the invoice timestamp."""
    per = _in_fact(ticket_groups(src, []), src, fmt)
    names = F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.col("DayNumberOfWeek"))
    return (per.groupBy(iso_weekday(F.col("createDate")).alias("DayNumberOfWeek"))
            .agg(F.sum("tickets").cast("bigint").alias("tickets"),
                 F.count(F.lit(1)).cast("bigint").alias("invoices"))
            .select("DayNumberOfWeek", names.alias("DayNameOfWeek"), "tickets", "invoices"))


def top_movies_by_tickets(src: Sources, n: int = 10, fmt: str | None = None) -> DataFrame:
    """The ``n`` movies with most distinct tickets; ties go to the smaller id.

    Each task keeps only its ``n`` best movies before the final merge, so the
    window that numbers them sees ``n`` rows.
    """
    per = _in_fact(ticket_groups(src, ["movie_id"]), src, fmt)
    order = [F.col("tickets").desc(), F.col("MovieSK").asc()]
    top = (per.groupBy(F.col("movie_id").alias("MovieSK"))
           .agg(F.sum("tickets").cast("bigint").alias("tickets"))
           .orderBy(*order).limit(n))
    titles = broadcast_if_small(src["movie"].select(F.col("id").cast("bigint").alias("MovieSK"),
                                                    F.col("title").alias("Title")),
                                size_of=src["movie"])
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(titles, "MovieSK", "left").select("rank", "MovieSK", "Title", "tickets")


def invoice_totals_by_day(src: Sources, fmt: str | None = None) -> DataFrame:
    """Per calendar day: invoices with fact rows and their totals, each invoice once."""
    per = _in_fact(ticket_groups(src, []), src, fmt)
    return (per.groupBy(F.col("createDate").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("invoices"),
                 F.sum("totalAmount").cast(MONEY).alias("final_amount"),
                 F.sum("totalDiscount").cast(MONEY).alias("discount")))


def fact_summary(src: Sources, fmt: str | None = None) -> DataFrame:
    """Fact rows, distinct fact rows, gross revenue and distinct tickets, in one row.

    Within one invoice every ticket row pairs with every matched line, and
    the invoice's date key and totals are the same on all its rows, so its
    distinct fact rows are its distinct ticket-side values times its
    distinct matched products.
    """
    ticket_side = (facts.join_cinema(src)
                   .groupBy("invoice_id", "ticket_id", "movie_id", "cinema_id", "price")
                   .agg(F.count(F.lit(1)).alias("c"))
                   .groupBy("invoice_id")
                   .agg(F.sum("c").alias("ticket_rows"),
                        F.count(F.lit(1)).alias("ticket_values"),
                        F.count_distinct("ticket_id").alias("tickets"),
                        F.sum(F.col("price") * F.col("c")).alias("price_sum"))
                   .join(facts.invoice_rows(src["invoice"], fmt), "invoice_id", "inner"))
    line_side = (facts.usage_lines(src, product_check=True)
                 .groupBy("invoice_id")
                 .agg(F.count(F.lit(1)).alias("u"),
                      F.count_distinct("product_id").alias("products")))
    return (_dated(ticket_side.join(line_side, "invoice_id", "inner"))
            .agg(F.coalesce(F.sum(F.col("ticket_rows") * F.col("u")), F.lit(0)).cast("bigint")
                 .alias("fact_rows"),
                 F.coalesce(F.sum(F.col("ticket_values") * F.col("products")), F.lit(0)).cast("bigint")
                 .alias("distinct_rows"),
                 F.sum(F.col("price_sum") * F.col("u")).cast(MONEY).alias("gross_revenue"),
                 F.coalesce(F.sum("tickets"), F.lit(0)).cast("bigint").alias("tickets")))


def sales_line_summary(src: Sources, fmt: str | None = None) -> DataFrame:
    """Money actually taken, from the one-row-per-sale fact, in one row.

    Ticket rows and concession-line rows are counted and summed separately;
    unlike the gross revenue of the ticket x line fact, nothing is repeated.
    Like that fact, it fails on a sale whose invoice has a null ``createDate``:
    the filter keeps the date key evaluated although no total uses it.
    """
    lines = facts.fact_sales_line(src, fmt).where(F.col("InvoiceDateSK").isNotNull())
    is_ticket = F.col("ProductSK") == -1
    return lines.agg(
        F.count_if(is_ticket).cast("bigint").alias("ticket_rows"),
        F.count_if(~is_ticket).cast("bigint").alias("line_rows"),
        F.sum(F.when(is_ticket, F.col("LineRevenue_Gross"))).cast(MONEY).alias("ticket_revenue"),
        F.sum(F.when(~is_ticket, F.col("LineRevenue_Gross"))).cast(MONEY).alias("line_revenue"),
        F.sum("LineRevenue_Gross").cast(MONEY).alias("total_revenue"))


def allocate_discounts(src: Sources) -> DataFrame:
    """Every sale with its share of the invoice's discount, in proportion to its revenue.

    The shares of an invoice add up to its ``totalDiscount``. A share is null where
    the discount or the revenue is missing or the invoice's revenue is zero.
    Revenue is summed per invoice with a partial step on every task and then joined
    to the sales, so a very large invoice is not gathered in one task to be summed.
    """
    invoices = src["invoice"].select(F.col("id").cast("bigint").alias("invoice_id"), "totalDiscount")
    sales = facts.sale_rows(src, invoices)
    sums = sales.groupBy("invoice_id").agg(F.sum("revenue").alias("_sum"))
    share = ((F.col("totalDiscount") * F.col("revenue")).cast("double")
             / F.nullif(F.col("_sum").cast("double"), F.lit(0.0)))
    return sales.join(sums, "invoice_id").select(
        F.col("invoice_id").alias("InvoiceID_OLTP"), F.col("ticket_id").alias("ItemID_OLTP"),
        F.col("movie_id").alias("MovieSK"), F.col("cinema_id").alias("CinemaSK"),
        F.col("product_id").alias("ProductSK"), F.col("revenue").alias("LineRevenue_Gross"),
        share.alias("DiscountShare"))


def showing_occupancy(src: Sources) -> DataFrame:
    """Per showing: tickets, the room's capacity, occupancy and seats sold more than once.

    Showings without tickets are included. Tickets are counted per seat first, so a
    showing with very many tickets is spread over tasks.
    """
    seats = (src["ticket"].select(F.col("showtime_id").cast("bigint").alias("showtime_id"), "seat")
             .where(F.col("showtime_id").isNotNull())
             .groupBy("showtime_id", "seat").agg(F.count(F.lit(1)).alias("_sold")))
    sold = seats.groupBy("showtime_id").agg(
        F.sum("_sold").alias("_tickets"),
        F.count_if(F.col("seat").isNotNull() & (F.col("_sold") > 1)).alias("_double"))
    rooms = broadcast_if_small(src["room"].select(F.col("id").alias("room_id"), F.col("cinema_id").cast("bigint").alias("CinemaSK"),
                                                  F.col("capacity").cast("int").alias("capacity")), size_of=src["room"])
    tickets = F.coalesce("_tickets", F.lit(0)).cast("bigint")
    return (src["showtime"].select(F.col("id").cast("bigint").alias("showtime_id"), F.col("movie_id").cast("bigint").alias("MovieSK"),
                                   "room_id", "startTime")
            .join(rooms, "room_id", "left").join(sold, "showtime_id", "left")
            .select("showtime_id", "MovieSK", "CinemaSK", "startTime", "capacity", tickets.alias("tickets"),
                    (tickets / F.nullif("capacity", F.lit(0))).cast("double").alias("occupancy"),
                    F.coalesce("_double", F.lit(0)).cast("bigint").alias("double_booked_seats")))
