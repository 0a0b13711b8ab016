"""Late arrivals, dimension history, monthly layout, audit and the commit log, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import bag
from golden import golden
from salesmart.operators.facts import fact_sales_revenue
from salesmart.operators.quality import dimension_orphans, fact_keys
from salesmart.operators.text_invoices import split_text_invoices
from salesmart.plans.arrivals import INVOICE_KEYS, load_arrivals
from salesmart.plans.history import next_history
from salesmart.plans.incremental import incremental_fact_load
from salesmart.plans.monthly import MONTHLY_TABLE, append_by_month
from salesmart.plans.star_schema import build_star_schema
from salesmart.sinks.logged import LoggedWarehouse
from salesmart.sinks.stored_types import FACT_TABLE, as_built
from salesmart.sources.tables import read_sources


def test_rows_that_arrive_late_complete_the_fact_once(spark, tmp_path):
    src = golden(spark)
    early = {name: F.col("id" if name != "productusage" else "product_id") % 2 == 0 for name in INVOICE_KEYS}
    before = {**src, **{n: src[n].where(early[n]) for n in INVOICE_KEYS}}
    arrived = {n: src[n].where(~F.coalesce(early[n], F.lit(False))) for n in INVOICE_KEYS}
    warehouse = LoggedWarehouse(spark, str(tmp_path / "late"))
    incremental_fact_load(before, warehouse)
    assert load_arrivals(before, arrived, warehouse, "evening")
    want = bag(fact_sales_revenue(src).collect())
    assert bag(as_built(warehouse.read(FACT_TABLE)).collect()) == want
    assert not load_arrivals(before, arrived, warehouse, "evening")
    assert bag(as_built(warehouse.read(FACT_TABLE)).collect()) == want


def test_loads_around_a_delivery_add_every_invoice_once(spark, small_dir, tmp_path):
    """First load, live growth, a delivery that runs ahead of it, and two more loads by invoice id."""
    src = read_sources(spark, small_dir)
    first, grown, last = (src["invoice"].agg(F.percentile("id", p)).first()[0] for p in (0.4, 0.7, 1.0))
    upto = lambda top: {**src, **{n: src[n].where(F.col(k) <= top) for n, k in INVOICE_KEYS.items()}}
    late = lambda n: F.pmod(F.xxhash64(*src[n].columns), F.lit(5)) == 0
    held = {**src, **{n: src[n].where((F.col(k) <= grown) & (F.lit(n == "invoice") | ~late(n))) for n, k in INVOICE_KEYS.items()}}
    delivered = {n: src[n].where((F.col(k) > (grown + last) / 2) | (F.col(k) <= grown) & F.lit(n != "invoice") & late(n)) for n, k in INVOICE_KEYS.items()}
    warehouse = LoggedWarehouse(spark, str(tmp_path / "mixed"))
    incremental_fact_load({**held, **{n: held[n].where(F.col(k) <= first) for n, k in INVOICE_KEYS.items()}}, warehouse)
    assert load_arrivals(held, delivered, warehouse, "ahead")
    assert incremental_fact_load(upto(grown), warehouse) <= grown
    incremental_fact_load(src, warehouse)
    assert bag(as_built(warehouse.read(FACT_TABLE)).collect()) == bag(fact_sales_revenue(src).collect())


def test_two_runs_of_one_delivery_add_it_once(spark, tmp_path):
    src = golden(spark)
    nothing = {**src, **{n: src[n].limit(0) for n in INVOICE_KEYS}}
    warehouse, other = (LoggedWarehouse(spark, str(tmp_path / "twice")) for _ in range(2))
    warehouse.has_batch = lambda table, batch: not load_arrivals(nothing, src, other, batch)  # the other run ends after this one has begun
    assert not load_arrivals(nothing, src, warehouse, "morning")
    assert bag(as_built(other.read(FACT_TABLE)).collect()) == bag(fact_sales_revenue(src).collect())


def test_month_filter_reads_one_folder(spark, tmp_path):
    warehouse = LoggedWarehouse(spark, str(tmp_path / "monthly"))
    fact = fact_sales_revenue(golden(spark))
    append_by_month(fact, warehouse)
    append_by_month(fact, warehouse)
    stored = warehouse.read(MONTHLY_TABLE)
    assert stored.count() == 2 * fact.count()
    month = stored.first()["InvoiceMonth"]
    one = stored.where(F.col("InvoiceMonth") == month)
    assert one.count() == 2 * fact.where(F.col("InvoiceDateSK").startswith(str(month))).count()
    plan = one._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(InvoiceMonth" in plan


def test_history_reopens_returned_values_and_reruns_alike(spark):
    def now(*rows):
        return spark.createDataFrame([("dim_movie", i, n, None) for i, n in rows],
                                     "table_name string, oltp_id long, name string, genre string")
    history = now().withColumns({"from_load": F.lit(0), "to_load": F.lit(0)})
    for load, rows in enumerate([[(1, "A"), (2, None)], [(1, "a"), (2, None)], [(1, "A"), (3, "C")]], 1):
        history = next_history(history, now(*rows), load)
        history = spark.createDataFrame(history.collect(), history.schema)
        again = next_history(history, now(*rows), load)
        assert bag(again.collect()) == bag(history.collect())
    assert {tuple(r)[1:3] + tuple(r)[4:] for r in history.collect()} == {
        (1, "A", 1, 1), (1, "a", 2, 2), (1, "A", 3, 3), (2, None, 1, 2), (3, "C", 3, 3)}


def test_orphans_of_each_dimension_are_found(spark):
    built = build_star_schema(golden(spark))
    assert dimension_orphans(fact_keys(built["fact_sales_revenue"]), built).count() == 0
    odd = spark.createDataFrame([("19000101000000", -5, -6, -7)], "InvoiceDateSK string, MovieSK long, CinemaSK long, ProductSK long")
    assert {tuple(r) for r in dimension_orphans(fact_keys(odd), built).collect()} == {
        ("dim_date", "19000101000000"), ("dim_movie", "-5"), ("dim_cinema", "-6"), ("dim_product", "-7")}


def test_text_invoices_are_read_or_set_aside(spark):
    good = [(1, " 2024-02-29 ", "1.5", ""), (2, "2024-01-01T23:59:59.123456", None, "-3"), (3, "0001-01-01 00:00:00", " ", "12345678.90")]
    bad = [(4, "2023-02-29", "1", "1"), (5, "2024-01-01 24:00:00", "1", "1"), (6, "2024-01-01Z", "1", "1"), (7, None, "1", "1"),
           (8, "2024-01-01", "1,000", "1"), (9, "2024-01-01", "1", "123456789"), (10, "2024-01-01\n", "1", "1"), (11, "0000-01-01", "1", "1")]
    rows = spark.createDataFrame([(*r, "CASH") for r in good + bad],
                                 "id long, createDate string, totalDiscount string, totalAmount string, paymentMethod string")
    typed, aside = split_text_invoices(rows)
    assert {r["id"] for r in typed.collect()} == {1, 2, 3}
    assert {tuple(r)[:4] for r in aside.collect()} == set(bad)


def test_a_merge_over_a_changed_table_is_refused(spark, tmp_path):
    rows = spark.createDataFrame([(1, "X")], "CinemaID_OLTP int, Name string")
    one, other = (LoggedWarehouse(spark, str(tmp_path / "shared")) for _ in range(2))
    merged = one.read("DimCinema").unionByName(rows)
    other.append(rows, "DimCinema")
    with pytest.raises(RuntimeError, match="changed since"):
        one.replace_stored(merged, "DimCinema")
    assert other.read("DimCinema").count() == 1
