"""Builders on the hand-made golden dataset, checked row by row."""

from __future__ import annotations

from conftest import bag
from golden import (CHAIN_COUNTS, DIM_DATE_ROWS, FACT_ROWS, LOST_TICKETS, D, golden, golden_rows)
from pyspark.sql import functions as F

from salesmart.operators import dimensions as dims
from salesmart.operators import facts, quality, reports
from salesmart.plans.star_schema import build_star_schema, star_schema_summary


def test_fact_rows(spark):
    fact = facts.fact_sales_revenue(golden(spark))
    assert fact.columns == facts.FACT_COLUMNS
    assert bag(fact.collect()) == bag(FACT_ROWS)
    assert fact.agg(F.sum("LineRevenue_Gross")).first()[0] == D(560000)


def test_fact_types(spark):
    types = dict(facts.fact_sales_revenue(golden(spark)).dtypes)
    assert types["InvoiceID_OLTP"] == "bigint" and types["ItemID_OLTP"] == "bigint"
    assert types["InvoiceDateSK"] == "string"
    assert types["QuantitySold"] == "int"
    assert types["ItemPrice"] == "decimal(10,2)"


def test_join_steps(spark):
    src = golden(spark)
    steps = [facts.join_showtime, facts.join_movie, facts.join_room, facts.join_cinema,
             facts.join_invoice, facts.join_product_usage, facts.join_product]
    assert [step(src).count() for step in steps] == CHAIN_COUNTS
    assert [r["rows"] for r in quality.join_chain_counts(src).orderBy("step").collect()] == CHAIN_COUNTS


def test_join_step_columns(spark):
    src = golden(spark)
    assert facts.join_showtime(src).columns == facts.SHOWTIME_COLUMNS
    assert facts.join_room(src).columns == facts.ROOM_COLUMNS
    assert facts.join_invoice(src).columns == facts.INVOICE_COLUMNS
    assert facts.join_product(src).columns == facts.LINE_COLUMNS
    # Null product ids are kept at step six and dropped at step seven.
    six = facts.join_product_usage(src)
    assert six.where("product_id = 99").count() == 1


def test_dim_date(spark):
    built = dims.dim_date(golden(spark)["invoice"])
    assert bag(built.collect()) == bag(DIM_DATE_ROWS)
    assert dims.count_invoice_timestamps(golden(spark)["invoice"]).first()["n"] == 5
    assert dims.distinct_date_keys(golden(spark)["invoice"]).count() == 4


def test_preview_date_keys(spark):
    rows = [r["DateSK"] for r in dims.preview_date_keys(golden(spark)["invoice"]).collect()]
    assert rows == [20240229000000, 20240310023059, 20240904180500, 20241230235959]


def test_dimensions(spark):
    src = golden(spark)
    assert bag(dims.dim_movie(src["movie"]).collect()) == bag(
        [(100, "Phố Đêm", "Hài"), (101, "Night Train", None)])
    assert bag(dims.dim_cinema(src["cinema"]).collect()) == bag([(1, "Rạp Một"), (2, "Rạp Hai")])
    assert bag(dims.dim_product(src["product"]).collect()) == bag(
        [(-1, "Vé xem phim"), (7, "Bắp rang"), (8, "Nước ngọt"), (9, "Kẹo")])


def test_lost_tickets(spark):
    assert bag(quality.lost_tickets(golden(spark)).collect()) == bag(LOST_TICKETS)


def test_invoice_fanout(spark):
    rows = quality.invoice_fanout(golden(spark)).collect()
    assert bag(rows) == bag([(1, 2, 2, 4), (4, 1, 2, 2)])


def test_dangling_references(spark):
    got = {(r["table_name"], r["column_name"]): (r["rows"], r["null_keys"], r["dangling"])
           for r in quality.dangling_references(golden(spark)).collect()}
    assert got == {
        ("ticket", "showtime_id"): (10, 0, 1),
        ("ticket", "invoice_id"): (10, 1, 1),
        ("showtime", "movie_id"): (5, 0, 1),
        ("showtime", "room_id"): (5, 0, 1),
        ("room", "cinema_id"): (3, 0, 1),
        ("productusage", "invoice_id"): (8, 1, 0),
        ("productusage", "product_id"): (8, 0, 1),
    }


def test_repeated_usage_lines(spark):
    assert bag(quality.repeated_usage_lines(golden(spark)["productusage"]).collect()) == bag(
        [(4, 8, 1, 2)])


def test_reports_against_fact(spark):
    """Reports computed per invoice equal aggregating the materialized fact."""
    src = golden(spark)
    fact = facts.fact_sales_revenue(src)
    by_movie = (fact.groupBy("MovieSK")
                .agg(F.count("*").alias("fact_rows"), F.countDistinct("ItemID_OLTP").alias("tickets"),
                     F.countDistinct("InvoiceID_OLTP").alias("invoices"),
                     F.sum("LineRevenue_Gross").cast("decimal(20,2)").alias("gross_revenue")))
    assert bag(reports.revenue_by_movie(src).collect()) == bag(by_movie.collect())
    summary = reports.fact_summary(src).first()
    assert (summary["fact_rows"], summary["distinct_rows"], summary["tickets"]) == (6, 5, 3)
    assert summary["gross_revenue"] == D(560000)
    by_product = {r["ProductSK"]: (r["fact_rows"], r["tickets"], r["invoices"], r["gross_revenue"])
                  for r in reports.revenue_by_product(src).collect()}
    assert by_product == {7: (2, 2, 1, D(180000)), 8: (4, 3, 2, D(380000))}


def test_invoice_totals_by_day(spark):
    rows = reports.invoice_totals_by_day(golden(spark)).collect()
    assert bag((str(r["day"]), r["invoices"], r["final_amount"], r["discount"]) for r in rows) == bag(
        [("2024-03-10", 1, D(290000), D(10000)), ("2024-12-30", 1, D(145000), D(5000))])


def test_top_movies(spark):
    rows = reports.top_movies_by_tickets(golden(spark)).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(1, 100, "Phố Đêm", 2), (2, 101, "Night Train", 1)]


def test_tickets_by_weekday(spark):
    rows = reports.tickets_by_weekday(golden(spark)).collect()
    assert bag(rows) == bag([(7, "Sunday", 2, 1), (1, "Monday", 1, 1)])


def test_star_schema_summary(spark):
    got = {r["table_name"]: (r["row_count"], r["key_sum"])
           for r in star_schema_summary(build_star_schema(golden(spark))).collect()}
    assert got["dim_movie"] == (2, 201)
    assert got["dim_product"] == (4, 23)
    assert got["fact_sales_revenue"] == (6, 1 + 1 + 2 + 2 + 4 + 4)
    assert got["dim_date"][0] == 5


def test_fact_sales_line(spark):
    rows = facts.fact_sales_line(golden(spark)).collect()
    tickets = [r for r in rows if r["ProductSK"] == -1]
    lines = [r for r in rows if r["ProductSK"] != -1]
    assert sorted(r["ItemID_OLTP"] for r in tickets) == [1, 2, 3, 4]
    # Lines of invoices 1, 3, 4 (twice) and 5 with a known product; quantity 3 priced three times.
    assert len(lines) == 6
    assert sum(r["LineRevenue_Gross"] for r in lines) == D(45000 + 75000 + 45000 + 25000 + 25000 + 135000)


def test_warehouse_type_violations_clean(spark):
    assert quality.warehouse_type_violations(golden(spark)).count() == 0


def test_fact_dimension_orphans_empty(spark):
    assert quality.fact_dimension_orphans(golden(spark)).count() == 0


def test_date_key_collisions(spark):
    rows = quality.date_key_collisions(golden(spark)["invoice"]).collect()
    assert [(r["DateSK"], r["timestamps"]) for r in rows] == [(20240310023059, 2)]


def test_invoice_amount_check(spark):
    # Every golden invoice adds up except invoice 4, whose line for product 99 has no price.
    rows = quality.invoice_amount_check(golden(spark)).collect()
    assert [(r["invoice_id"], r["status"], r["difference"]) for r in rows] == [(4, "incomplete", None)]
    invoices = golden_rows()["invoice"]
    invoices[1] = (2, invoices[1][1], D(0), D(95000))
    rows = quality.invoice_amount_check(golden(spark, invoice=invoices)).orderBy("invoice_id").collect()
    assert [(r["invoice_id"], r["status"], r["difference"]) for r in rows] == [
        (2, "mismatch", D(5000)), (4, "incomplete", None)]


def test_sales_line_summary(spark):
    row = reports.sales_line_summary(golden(spark)).first()
    assert (row["ticket_rows"], row["line_rows"]) == (4, 6)
    assert row["ticket_revenue"] == D(370000)
    assert row["line_revenue"] == D(350000)
    assert row["total_revenue"] == D(720000)
