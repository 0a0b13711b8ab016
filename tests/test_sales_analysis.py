"""Reports over actual sales, live totals and merged members, on hand-checked rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from conftest import plan_of
from golden import D, T, golden, golden_rows

from salesmart.operators import sales_analysis
from salesmart.plans.members import members, merge_duplicate_members
from salesmart.sinks.logged import LoggedWarehouse
from salesmart.streaming.cash_up import SCHEMA, read_cash_up, run_cash_up
from salesmart.streaming.fact_stream import read_stream


def test_sales_cube(spark):
    found = {tuple(r)[:6]: tuple(r)[6:] for r in sales_analysis.sales_cube(golden(spark)).collect()}
    # Invoice 1: two tickets share 45,000 + 75,000; invoice 4: one ticket with 50,000;
    # invoices 3 and 5 bought 45,000 and 135,000 without a ticket that counts.
    assert found[(False, False, False, None, None, None)] == (4, D(370000), 350000.0, 87500.0)
    assert found[(False, False, True, None, None, 100)] == (2, D(180000), 120000.0, 60000.0)
    assert found[(False, True, False, None, 2, None)] == (2, D(190000), 50000.0, 25000.0)
    assert found[(True, True, True, 202402, None, None)] == (0, D(0), 135000.0, None)
    assert found[(True, False, False, 202412, None, None)] == (1, D(100000), 95000.0, 95000.0)
    for axes in {k[:3] for k in found}:
        rows = [v for k, v in found.items() if k[:3] == axes]
        assert (sum(r[0] for r in rows), sum(r[1] for r in rows), round(sum(r[2] for r in rows))) == (4, D(370000), 350000)
    assert len({k[:3] for k in found}) == 8


def test_weekly_box_office(spark):
    rows = golden_rows()
    rows["invoice"] += [(7, T("2024-12-23 00:00:00"), D(0), D(0)), (8, T("2025-01-05 23:59:59"), D(0), D(0))]
    rows["ticket"] += [(20, 1000, 7, D(50000)), (21, 1001, 7, D(50000)), (22, 1000, 8, None)]
    found = {(r.week_start, r.MovieSK): tuple(r)[3:] for r in sales_analysis.weekly_box_office(golden(spark, **rows)).collect()}
    march, before, last = dt.date(2024, 3, 4), dt.date(2024, 12, 23), dt.date(2024, 12, 30)
    assert found == {
        (march, 100): (2, D(180000), 1, None, 1, D(180000)), (march, 101): (1, D(90000), 2, None, 1, D(90000)),
        (before, 100): (1, D(50000), 1, None, 2, D(230000)), (before, 101): (1, D(50000), 1, None, 2, D(140000)),
        (last, 101): (1, D(100000), 1, 1, 3, D(240000)), (last, 100): (1, D(0), 2, 1, 3, D(230000))}


def test_products_bought_together(spark):
    lines = [(1, 7, 1), (1, 8, 2), (1, 8, 2), (2, 7, 1), (2, 8, 1), (2, 9, 1), (3, 7, 1), (4, 9, 1), (4, 8, 0), (5, 8, None), (99, 7, 1), (99, 9, 1), (6, 99, 1)]
    found = {(r.ProductSK, r.OtherProductSK): (r.baskets, round(r.share, 6), round(r.lift, 6))
             for r in sales_analysis.products_bought_together(golden(spark, productusage=lines)).collect()}
    assert found == {(7, 8): (2, 0.666667, 1.333333), (8, 7): (2, 1.0, 1.333333), (7, 9): (1, 0.333333, 0.666667),
                     (9, 7): (1, 0.5, 0.666667), (8, 9): (1, 0.5, 1.0), (9, 8): (1, 0.5, 1.0)}


def test_cash_up_counts_each_invoice_once_across_stops(spark, tmp_path):
    schema = "id long, createDate timestamp_ntz, totalDiscount decimal(10,2), totalAmount decimal(10,2), paymentMethod string"
    day, source, sink, checkpoint = T("2024-05-01 23:59:59"), *(str(tmp_path / n) for n in ("in", "out", "checkpoint"))

    def arrive(*rows):
        spark.createDataFrame(list(rows), schema).write.mode("append").parquet(source)

    arrive((1, day, D(1), D(10), "cash "), (2, day, None, D(5), "CASH"), (3, day, None, None, "E-Wallet"))
    run_cash_up(read_stream(spark, source), sink, checkpoint)
    run_cash_up(read_stream(spark, source), sink, checkpoint)
    arrive((4, day - dt.timedelta(30), D(0), D(7), "-"), (5, day, D(2), D(1), "Cash"), (6, None, None, D(3), None))
    run_cash_up(read_stream(spark, source), sink, checkpoint)
    first = read_cash_up(spark, sink).collect()
    assert {tuple(r) for r in first} == {
        (day.date(), "CASH", 3, D(16), D(3)), (day.date(), "EWALLET", 1, None, None),
        (dt.date(2024, 4, 1), None, 1, D(7), D(0)), (None, None, 1, D(3), None)}
    # A batch whose totals were written just before a stop is written again after it.
    spark.createDataFrame(first, SCHEMA).write.mode("append").parquet(f"{sink}/batch=1")
    assert sorted(map(str, read_cash_up(spark, sink).collect())) == sorted(map(str, first))


def test_cash_up_keeps_its_state_in_many_tasks(spark, tmp_path, monkeypatch):
    plans = []
    frame = type(spark.range(1))
    write = frame.write.fget
    source, sink = str(tmp_path / "in"), str(tmp_path / "out")
    spark.sql("SELECT id, TIMESTAMP_NTZ '2024-05-01 10:00:00' + make_dt_interval(CAST(id AS int)) AS createDate, 0.00BD AS totalDiscount, "
              "1.00BD AS totalAmount, 'CASH' AS paymentMethod FROM range(50)").write.parquet(source)
    invoices = read_stream(spark, source)
    monkeypatch.setattr(frame, "write", property(lambda self: plans.append(plan_of(self)) or write(self)))
    run_cash_up(invoices, sink, str(tmp_path / "checkpoint"))
    assert len(plans) == 1 and "Coalesce" not in plans[0]
    assert len(list((tmp_path / "out" / "batch=0").glob("*.parquet"))) == 1
    assert read_cash_up(spark, sink).count() == 50


def test_members_merge_and_keep_every_fact_row(spark, tmp_path):
    names = [(5, "Phố  Đêm "), (3, "PHỐ đêm"), (4, "Pho Dem"), (6, None), (7, " "), (8, None)]
    found = {r.oltp_id: (r.merged_ids, r.name) for r in members(spark.createDataFrame(names, "id int, title string"), "title").collect()}
    assert found == {3: ([3, 5], "PHỐ đêm"), 4: ([4], "Pho Dem"), 6: ([6], None), 7: ([7], " "), 8: ([8], None)}
    warehouse = LoggedWarehouse(spark, str(tmp_path / "w"))
    src = golden(spark, movie=[(100, "Night  train", None), (101, "Night Train", None)], product=[(7, "Kẹo", D(1)), (8, "kẹo", D(2))])
    rows = {(r.table_name, r.oltp_id): r.fact_rows for r in merge_duplicate_members(src, warehouse).collect()}
    assert rows == {("dim_movie", 100): 6, ("dim_product", 7): 6}
    assert [r.MovieID_OLTP for r in warehouse.read("DimMovie").collect()] == [100]
    assert sorted(r.ProductID_OLTP for r in warehouse.read("DimProduct").collect()) == [-1, 7]
    assert {(r.MovieSK, r.ProductSK) for r in warehouse.read("FactSalesRevenue").collect()} == {(100, 7)}
