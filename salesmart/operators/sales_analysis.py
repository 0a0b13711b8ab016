"""Drill-down, weekly and basket reports over actual sales (tickets and concession lines).

Sales are counted per invoice before they meet the invoice's date, so that an
invoice with a large share of all tickets or lines is a few rows by then. The
reports by date fail when an invoice with sales has a null ``createDate``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import iso_weekday, require_not_null
from salesmart.operators import facts
from salesmart.operators.facts import Sources
from salesmart.operators.joins import broadcast_if_small

MONEY = "decimal(20,2)"


def _dated(sales: DataFrame) -> DataFrame:
    """``sales`` with a check that fails on a null ``createDate``."""
    return sales.where(require_not_null(F.col("createDate"), facts.NULL_FACT_DATE).isNotNull())


def _ticket_takings(src: Sources, *by: str) -> DataFrame:
    """Kept ticket rows per invoice and ``by``: how many, and their prices with nulls as 0."""
    return facts.join_cinema(src).where(F.col("invoice_id").isNotNull()).groupBy("invoice_id", *by).agg(
        F.count(F.lit(1)).alias("tickets"), F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY).alias("ticket_revenue"))


def _concession_takings(src: Sources) -> DataFrame:
    """Per invoice the revenue of its lines whose product exists, with nulls as 0."""
    products = broadcast_if_small(src["product"].select(F.col("id").cast("bigint").alias("product_id"), "price"), size_of=src["product"])
    sold = (src["productusage"].where(F.col("invoice_id").isNotNull())
            .groupBy(F.col("invoice_id").cast("bigint").alias("invoice_id"), F.col("product_id").cast("bigint").alias("product_id"))
            .agg(F.sum("quantity").alias("quantity")))
    return (sold.join(products, "product_id").groupBy("invoice_id")
            .agg(F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0)).cast(MONEY).alias("concessions")))


def sales_cube(src: Sources, fmt: str | None = None) -> DataFrame:
    """Ticket takings and concession spending by month, cinema and movie, with all subtotals.

    What an invoice spent on concessions is shared equally among its tickets and so
    counts for their movie and cinema; without tickets it counts with neither.
    ``by_month``, ``by_cinema`` and ``by_movie`` tell a subtotal (false, value null)
    from sales that have no cinema or movie. Sales are reduced to one row per month,
    cinema and movie before the eight groupings are made from them.
    """
    groups = _ticket_takings(src, "cinema_id", "movie_id")
    part = F.col("tickets") / F.sum("tickets").over(Window.partitionBy("invoice_id"))  # at most a row per cinema and movie
    sales = groups.withColumn("part", part).join(_concession_takings(src), "invoice_id", "full")
    dated = _dated(sales.join(facts.invoice_rows(src["invoice"], fmt), "invoice_id"))
    month = (F.year("createDate") * 100 + F.month("createDate")).cast("int")
    cells = dated.groupBy(month.alias("month"), F.col("cinema_id").alias("CinemaSK"), F.col("movie_id").alias("MovieSK")).agg(
        F.sum(F.coalesce("tickets", F.lit(0))).alias("n"), F.sum(F.coalesce("ticket_revenue", F.lit(0))).alias("paid"),
        F.sum(F.coalesce("concessions", F.lit(0)).cast("double") * F.coalesce("part", F.lit(1.0))).alias("spent"))
    spent, tickets = F.sum("spent"), F.sum("n").cast("bigint")
    totals = cells.cube("month", "CinemaSK", "MovieSK").agg(
        (F.grouping("month") == 0).alias("by_month"), (F.grouping("CinemaSK") == 0).alias("by_cinema"),
        (F.grouping("MovieSK") == 0).alias("by_movie"), tickets.alias("tickets"), F.sum("paid").cast(MONEY).alias("ticket_revenue"),
        spent.alias("concession_revenue"), (spent / F.nullif(tickets, F.lit(0))).alias("spend_per_ticket"))
    return totals.select("by_month", "by_cinema", "by_movie", "month", "CinemaSK", "MovieSK", "tickets", "ticket_revenue",
                         "concession_revenue", "spend_per_ticket")


def weekly_box_office(src: Sources, fmt: str | None = None) -> DataFrame:
    """Each movie's tickets, takings and position per week (Monday to Sunday), and how it has done so far.

    Movies with equal takings share a position. ``last_position`` is null unless
    the movie also sold tickets in the calendar week before.
    """
    invoices = facts.invoice_rows(src["invoice"], fmt)
    # Concession sales are not on the chart, but one without a date still has to stop it.
    undated = (invoices.where(F.col("createDate").isNull()).join(facts.usage_lines(src), "invoice_id", "left_semi")
               .select("createDate", F.lit(None).cast("bigint").alias("movie_id"), F.lit(0).cast("bigint").alias("tickets"),
                       F.lit(0).cast(MONEY).alias("ticket_revenue")))
    sold = _ticket_takings(src, "movie_id").join(invoices, "invoice_id").select(undated.columns)
    day = F.col("createDate").cast("date")
    weeks = (_dated(sold.unionByName(undated)).groupBy(F.date_sub(day, iso_weekday(F.col("createDate")) - 1).alias("week_start"),
                                                       F.col("movie_id").alias("MovieSK"))
             .agg(F.sum("tickets").cast("bigint").alias("tickets"), F.sum("ticket_revenue").cast(MONEY).alias("revenue")))
    # From here on there is at most one row per movie and week.
    placed = weeks.withColumn("position", F.rank().over(Window.partitionBy("week_start").orderBy(F.desc("revenue"))).cast("int"))
    run = Window.partitionBy("MovieSK").orderBy("week_start")
    before = F.when(F.lag("week_start").over(run) == F.date_sub("week_start", 7), F.lag("position").over(run))
    titles = broadcast_if_small(src["movie"].select(F.col("id").cast("bigint").alias("MovieSK"), F.col("title").alias("Title")), size_of=src["movie"])
    so_far = placed.withColumns({"last_position": before, "weeks": F.row_number().over(run).cast("int"),
                                 "revenue_to_date": F.sum("revenue").over(run).cast(MONEY)})
    return so_far.join(titles, "MovieSK", "left").select("week_start", "MovieSK", "Title", "tickets", "revenue", "position",
                                                         "last_position", "weeks", "revenue_to_date")


def products_bought_together(src: Sources) -> DataFrame:
    """Pairs of products on the same invoice: how often, and how much more often than chance.

    ``share`` is the part of the first product's baskets that also hold the other one;
    ``lift`` compares it with the other's part of all baskets. Equal baskets are
    counted together first, and pairs are made once per distinct basket, so the work
    after that depends on how many different baskets there are, not on how many sales.
    """
    known = broadcast_if_small(src["product"].select(F.col("id").cast("bigint").alias("product_id")), size_of=src["product"])
    lines = (src["productusage"].where((F.col("quantity") > 0) & F.col("invoice_id").isNotNull())
             .select(F.col("invoice_id").cast("bigint").alias("invoice_id"), F.col("product_id").cast("bigint").alias("product_id"))
             .join(known, "product_id", "left_semi"))
    filled = lines.groupBy("invoice_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
    baskets = (filled.join(src["invoice"].select(F.col("id").cast("bigint").alias("invoice_id")), "invoice_id", "left_semi")
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    pairs = (baskets.withColumn("ProductSK", F.explode("basket")).withColumn("OtherProductSK", F.explode("basket"))
             .groupBy("ProductSK", "OtherProductSK").agg(F.sum("n").alias("baskets")))
    single = pairs.where("ProductSK = OtherProductSK")  # a row per product
    own = single.select("ProductSK", F.col("baskets").alias("own"))
    other = single.select("OtherProductSK", F.col("baskets").alias("other"))
    everything = baskets.agg(F.sum("n").cast("double")).scalar()
    return (pairs.where("ProductSK <> OtherProductSK").join(own, "ProductSK").join(other, "OtherProductSK")
            .select("ProductSK", "OtherProductSK", "baskets", (F.col("baskets") / F.col("own")).alias("share"),
                    (F.col("baskets") * everything / (F.col("own").cast("double") * F.col("other"))).alias("lift")))
