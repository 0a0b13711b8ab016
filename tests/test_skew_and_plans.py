"""Hot-key splitting gives the plain join's rows; plans stay JVM-side and pruned."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import bag, plan_of
from golden import D, FACT_ROWS, golden, golden_rows
from pyspark.sql import functions as F

from salesmart.operators import facts, joins, reports
from salesmart.operators.joins import broadcast_if_small
from salesmart.sources.tables import read_sources


def _grid(df):
    return sorted(tuple(r) for r in df.keys.collect())


@pytest.mark.parametrize("split_rows", [1, 5, 40])
def test_grid_join_equals_plain_join(spark, monkeypatch, split_rows):
    monkeypatch.setattr(joins, "STEP", 3)  # rows are repeated in many steps
    big = spark.createDataFrame([(i, i % 3 if i < 90 else 7) for i in range(100)], "id long, k long")
    small = spark.createDataFrame([(0, "a", 1), (0, "b", 90), (1, "c", 2), (7, "d", 1), (9, "e", 5)], "k long, v string, n long")
    each = small.withColumn("one", F.explode(F.sequence(F.lit(1), F.col("n")))).select("k", "v")
    hot = joins.hot_keys(big, each, "k", split_rows)
    cold = hot.without(big, "k").join(each, "k").select("id", "k", "v")
    split = joins.grid_join(big, small, "k", hot, ["id"], "n")
    assert split.where("n <= 0").count() == 0
    again = split.withColumn("one", F.explode(F.sequence(F.lit(1), F.col("n")))).select("id", "k", "v")
    assert bag(again.union(cold).collect()) == bag(big.join(each, "k").select("id", "k", "v").collect())


def test_every_hot_key_is_split(spark):
    big = spark.range(15_000).selectExpr("id", "id % 1500 AS k")
    one = spark.range(1500).selectExpr("id AS k")
    assert _grid(joins.hot_keys(big, one, "k", 4)) == [(k, 3, 1) for k in range(1500)]
    assert joins.hot_keys(big, one, "k", 10) is None


def test_hot_keys_are_not_counted_in_one_task(spark, monkeypatch):
    plans = []
    frame = type(spark.range(1))
    save = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a, **k: plans.append(plan_of(self)) or save(self, *a, **k))
    rows = spark.range(100).selectExpr("id % 10 AS k")
    assert _grid(joins.hot_keys(rows, rows, "k", 50)) == [(k, 2, 2) for k in range(10)]
    assert len(plans) == 1 and "Coalesce" not in plans[0]


def test_the_longer_side_is_cut(spark):
    few = spark.range(20).selectExpr("id % 2 AS k")
    many = spark.range(3000).selectExpr("0L AS k")
    assert _grid(joins.hot_keys(few, many, "k", 5000)) == [(0, 1, 6)]
    assert _grid(joins.hot_keys(many, few, "k", 5000)) == [(0, 6, 1)]
    assert _grid(joins.hot_keys(many, many, "k", 10_000)) == [(0, 30, 30)]


def test_rows_are_repeated_without_long_arrays(spark, monkeypatch):
    monkeypatch.setattr(joins, "STEP", 10)
    rows = spark.createDataFrame([("a", 1), ("b", 10), ("c", 4321)], "v string, n long")
    found = joins.repeat_rows(rows, F.col("n"), "i", 4321)
    assert bag(found.select("v", "i").collect()) == bag((v, i) for v, n in (("a", 1), ("b", 10), ("c", 4321)) for i in range(n))


def test_one_ticket_with_very_many_lines_is_spread_over_tasks(spark):
    """The made-up invoice 60 has one ticket, 400,000 equal lines and six others."""
    rows = golden_rows()
    rows["invoice"] = rows["invoice"] + [(60, dt.datetime(2024, 6, 1), D(0), D(1))]
    rows["ticket"] = rows["ticket"] + [(9000, 1000, 60, D(70000))]
    src = golden(spark, **rows)
    many = spark.range(400_000).selectExpr("60 AS invoice_id", "7 AS product_id", "1 AS quantity")
    more = spark.range(6).selectExpr("60 AS invoice_id", "8 AS product_id", "1 AS quantity")
    fact = facts.fact_sales_revenue({**src, "productusage": src["productusage"].unionByName(many).unionByName(more)})
    grouped = {r[0]: r[1] for r in fact.where("InvoiceID_OLTP = 60").groupBy("ProductSK").count().collect()}
    assert grouped == {7: 400_000, 8: 6}
    tasks = [r[1] for r in fact.where("InvoiceID_OLTP = 60").groupBy(F.spark_partition_id()).count().collect()]
    assert len(tasks) > 1 and max(tasks) < 300_000
    assert fact.where("InvoiceID_OLTP <> 60").count() == len(FACT_ROWS)


def test_fact_with_every_invoice_split(spark):
    fact = facts.fact_sales_revenue(golden(spark), split_rows=1)
    assert bag(fact.collect()) == bag(FACT_ROWS)


def test_fact_split_on_real_tables(spark, small_dir):
    src = read_sources(spark, small_dir)
    plain = facts.fact_sales_revenue(src)
    split = facts.fact_sales_revenue(src, split_rows=3)
    assert split.count() == plain.count()
    assert bag(split.collect()) == bag(plain.collect())


def test_broadcast_if_small(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=10) is not df
    assert broadcast_if_small(df, max_rows=9) is df
    joined = spark.range(1000).join(broadcast_if_small(df.withColumnRenamed("id", "k"), 10),
                                    F.col("id") == F.col("k"))
    assert "BroadcastHashJoin" in plan_of(joined)


def test_fact_plan_is_jvm_only_and_pruned(spark, small_dir):
    plan = plan_of(facts.fact_sales_revenue(read_sources(spark, small_dir)))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    # Only the needed ticket and invoice columns are read.
    assert "ReadSchema: struct<id:bigint,showtime_id:bigint,invoice_id:bigint,price:decimal(10,2)>" in plan
    assert "seat" not in plan and "paymentMethod" not in plan and "startTime" not in plan


def test_reports_do_not_build_the_fan_out(spark, small_dir):
    src = read_sources(spark, small_dir)
    for report in (reports.revenue_by_movie, reports.fact_summary, reports.revenue_by_product):
        plan = plan_of(report(src))
        assert "Generate" not in plan
        assert "CartesianProduct" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    src = read_sources(spark, small_dir)
    df = facts.usage_lines(src, product_check=False).where(F.col("invoice_id") > 10)
    plan = plan_of(df)
    assert "GreaterThan(invoice_id,10)" in plan.split("PushedFilters:")[1].splitlines()[0]
