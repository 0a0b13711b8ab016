"""One invoice holding most of the tickets and lines: results stay whole and exact.

The rows are made up for the test: the golden dataset plus a group booking
(invoice 50) with 3,000 tickets and 40 concession lines, some repeated and
one for an unknown product.
"""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import bag
from golden import D, golden, golden_rows
from pyspark.sql import functions as F

from salesmart.operators import facts, quality, reports

HOT = 50
HOT_TICKETS = 3000


def _hot_rows():
    rows = golden_rows()
    rows["invoice"] = rows["invoice"] + [(HOT, dt.datetime(2024, 6, 1, 20, 15, 30, 500000), D(0), D(1))]
    rows["ticket"] = rows["ticket"] + [
        (1000 + i, 1000 if i % 3 else 1001, HOT, D(50000 + (i % 7) * 1000)) for i in range(HOT_TICKETS)]
    lines = [(HOT, 7 if i % 2 else 8, 1) for i in range(36)] + [(HOT, 9, 2)] * 3 + [(HOT, 99, 1)]
    rows["productusage"] = rows["productusage"] + lines
    return rows


@pytest.fixture(scope="module")
def hot_src(spark):
    return golden(spark, **{k: v for k, v in _hot_rows().items()})


def test_split_fact_equals_plain_fact(spark, hot_src):
    plain = facts.fact_sales_revenue(hot_src, split_rows=10**9)
    split = facts.fact_sales_revenue(hot_src, split_rows=100)
    # 39 matched lines on the hot invoice (product 99 is unknown).
    assert split.count() == 6 + HOT_TICKETS * 39
    assert bag(split.collect()) == bag(plain.collect())


def test_hot_invoice_is_split(spark, hot_src):
    from salesmart.operators.joins import hot_keys
    hot = hot_keys(facts.ticket_rows(hot_src["ticket"]).select("invoice_id"), hot_src["productusage"].select("invoice_id"), "invoice_id", 100)
    assert [tuple(r) for r in hot.keys.collect()] == [(HOT, 300, 4)]


def _fact_grouped(fact, key):
    return (fact.groupBy(key)
            .agg(F.count("*").alias("fact_rows"), F.countDistinct("ItemID_OLTP").alias("tickets"),
                 F.countDistinct("InvoiceID_OLTP").alias("invoices"),
                 F.sum("LineRevenue_Gross").cast("decimal(20,2)").alias("gross_revenue")))


def test_reports_equal_brute_force(spark, hot_src):
    fact = facts.fact_sales_revenue(hot_src)
    assert bag(reports.revenue_by_movie(hot_src).collect()) == bag(_fact_grouped(fact, "MovieSK").collect())
    assert bag(reports.revenue_by_product(hot_src).collect()) == bag(
        _fact_grouped(fact, "ProductSK").collect())
    by_cinema = reports.revenue_by_cinema(hot_src).drop("Name")
    assert bag(by_cinema.collect()) == bag(_fact_grouped(fact, "CinemaSK").collect())
    summary = reports.fact_summary(hot_src).first()
    assert summary["fact_rows"] == fact.count()
    assert summary["distinct_rows"] == fact.distinct().count()
    assert summary["tickets"] == fact.select("ItemID_OLTP").distinct().count()
    assert summary["gross_revenue"] == fact.agg(F.sum("LineRevenue_Gross")).first()[0]


def test_fanout_and_chain_counts_on_hot_invoice(spark, hot_src):
    rows = {r["invoice_id"]: tuple(r) for r in quality.invoice_fanout(hot_src).collect()}
    assert rows[HOT] == (HOT, HOT_TICKETS, 39, HOT_TICKETS * 39)
    counts = [r["rows"] for r in quality.join_chain_counts(hot_src).orderBy("step").collect()]
    assert counts[5] == 7 + HOT_TICKETS * 40
    assert counts[6] == 6 + HOT_TICKETS * 39
