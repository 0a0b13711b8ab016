"""Warehouse loads on Parquet: typed appends, all-or-nothing, dimensions before the fact."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import bag
from golden import D, golden, golden_rows

from salesmart.operators.dimensions import TICKET_PRODUCT_NAME
from salesmart.plans.incremental import incremental_fact_load
from salesmart.plans.merge import refresh_warehouse_merge
from salesmart.plans.refresh import InvalidInvoiceDates, refresh_warehouse
from salesmart.plans.star_schema import build_star_schema
from salesmart.session import new_run_dir
from salesmart.sinks.logged import LoggedWarehouse
from salesmart.sinks.stored_types import FACT_TABLE, WAREHOUSE_TABLES
from salesmart.sinks.warehouse import ParquetWarehouse, warehouse_summary


def _warehouse(spark):
    return ParquetWarehouse(spark, f"{new_run_dir(spark, 'test-load')}/warehouse")


def _counts(warehouse):
    return {t: warehouse.read(t).count() for t in WAREHOUSE_TABLES}


def test_dim_date_stored_types(spark):
    wh = _warehouse(spark)
    wh.append(build_star_schema(golden(spark))["dim_date"], "DimDate")
    stored = wh.read("DimDate")
    assert dict(stored.dtypes) == {"FullDate": "date", "DateSK": "bigint", "DayNumberOfWeek": "int",
                                   "DayNameOfWeek": "string", "MonthName": "string",
                                   "MonthNumberOfYear": "int", "CalendarQuarter": "int",
                                   "CalendarYear": "int"}
    march = [r for r in stored.collect() if r["DateSK"] == 20240310023059]
    # Two timestamps in one second become two identical stored rows.
    assert len(march) == 2 and march[0] == march[1]
    assert march[0]["FullDate"] == dt.date(2024, 3, 10)


def test_refresh_loads_every_table_and_rerun_doubles(spark):
    wh = _warehouse(spark)
    src = golden(spark)
    refresh_warehouse(src, wh)
    once = _counts(wh)
    assert once == {"DimDate": 5, "DimMovie": 2, "DimCinema": 2, "DimProduct": 4, FACT_TABLE: 6}
    refresh_warehouse(src, wh)
    assert _counts(wh) == {t: 2 * n for t, n in once.items()}
    fact = wh.read(FACT_TABLE)
    assert dict(fact.dtypes)["ItemID_OLTP"] == "int"
    assert dict(fact.dtypes)["InvoiceDateSK"] == "bigint"
    assert dict(fact.dtypes)["ItemPrice"] == "decimal(10,2)"


def test_refresh_with_landing(spark):
    run = new_run_dir(spark, "test-landing")
    wh = ParquetWarehouse(spark, f"{run}/warehouse")
    refresh_warehouse(golden(spark), wh, landing=f"{run}/landed")
    got = {r["table_name"]: (r["row_count"], r["key_sum"]) for r in warehouse_summary(wh).collect()}
    assert got["FactSalesRevenue"] == (6, 14)
    assert got["DimProduct"] == (4, 23)


def test_null_date_stops_before_any_write(spark):
    invoices = golden_rows()["invoice"]
    invoices[5] = (6, None, D(0), D(0))
    wh = _warehouse(spark)
    with pytest.raises(InvalidInvoiceDates):
        refresh_warehouse(golden(spark, invoice=invoices), wh)
    assert _counts(wh) == {t: 0 for t in WAREHOUSE_TABLES}


def test_too_long_title_fails_dim_movie_and_withholds_fact(spark):
    movies = [(100, "x" * 256, "Hài"), (101, "Night Train", None)]
    wh = _warehouse(spark)
    with pytest.raises(Exception, match="DimMovie.Title"):
        refresh_warehouse(golden(spark, movie=movies), wh)
    counts = _counts(wh)
    assert counts["DimDate"] == 5
    assert counts["DimMovie"] == 0 and counts[FACT_TABLE] == 0


def test_failed_append_keeps_earlier_rows(spark):
    wh = _warehouse(spark)
    wh.append(build_star_schema(golden(spark))["dim_movie"], "DimMovie")
    # Many partitions, one bad row: the tasks that succeed must not leave rows behind.
    many = [(i, f"Movie {i}", None) for i in range(1, 400)] + [(500, "x" * 256, None)]
    bad = build_star_schema(golden(spark, movie=many))["dim_movie"].repartition(8)
    with pytest.raises(Exception):
        wh.append(bad, "DimMovie")
    assert wh.read("DimMovie").count() == 2


def test_money_overflow_fails_fact_only(spark):
    invoices = golden_rows()["invoice"]
    invoices[0] = (1, invoices[0][1], D(10000), D(100000000))
    src = golden(spark, invoice=invoices,
                 schemas={"invoice": "id int, createDate timestamp_ntz, totalDiscount decimal(12,2), "
                                     "totalAmount decimal(12,2)"})
    wh = _warehouse(spark)
    with pytest.raises(Exception, match="InvoiceFinalAmount_OLTP"):
        refresh_warehouse(src, wh)
    counts = _counts(wh)
    assert counts[FACT_TABLE] == 0 and counts["DimProduct"] == 4


def test_wide_ticket_id_fails_fact(spark):
    tickets = golden_rows()["ticket"]
    tickets[0] = (2147483648, 1000, 1, D(90000))
    src = golden(spark, ticket=tickets,
                 schemas={"ticket": "id bigint, showtime_id int, invoice_id int, price decimal(10,2)"})
    wh = _warehouse(spark)
    with pytest.raises(Exception, match="ItemID_OLTP"):
        refresh_warehouse(src, wh)
    assert _counts(wh)[FACT_TABLE] == 0


def test_resume_after_stop_between_dimensions_and_fact(spark):
    wh = _warehouse(spark)
    src = golden(spark)
    refresh_warehouse(src, wh, load_fact=False)
    refresh_warehouse(src, wh)
    assert _counts(wh) == {"DimDate": 10, "DimMovie": 4, "DimCinema": 4, "DimProduct": 8, FACT_TABLE: 6}


def test_merge_refresh_is_rerun_safe(spark):
    wh = LoggedWarehouse(spark, f"{new_run_dir(spark, 'test-merge')}/warehouse")
    src = golden(spark)
    refresh_warehouse_merge(src, wh, load_fact=False)
    refresh_warehouse_merge(src, wh)
    first = _counts(wh)
    assert first == {"DimDate": 4, "DimMovie": 2, "DimCinema": 2, "DimProduct": 4, FACT_TABLE: 6}
    refresh_warehouse_merge(src, wh)
    assert _counts(wh) == first
    products = wh.read("DimProduct").collect()
    assert [r["Name"] for r in products if r["ProductID_OLTP"] == -1] == [TICKET_PRODUCT_NAME]


def test_merge_takes_latest_values_and_keeps_vanished_rows(spark):
    wh = LoggedWarehouse(spark, f"{new_run_dir(spark, 'test-merge')}/warehouse")
    refresh_warehouse_merge(golden(spark), wh)
    movies = [(100, "Phố Đêm (bản mới)", "Hài"), (102, "New Movie", None)]
    invoices = [r for r in golden_rows()["invoice"] if r[0] != 4]
    refresh_warehouse_merge(golden(spark, movie=movies, invoice=invoices), wh)
    titles = {r["MovieID_OLTP"]: r["Title"] for r in wh.read("DimMovie").collect()}
    assert titles == {100: "Phố Đêm (bản mới)", 101: "Night Train", 102: "New Movie"}
    # Invoice 4 left the source: its two fact rows stay; invoice 1's rows were replaced.
    fact = wh.read(FACT_TABLE)
    assert bag((r["InvoiceID_OLTP"], r["ItemID_OLTP"]) for r in fact.collect()) == bag(
        [(1, 1), (1, 1), (1, 2), (1, 2), (4, 4), (4, 4)])


def test_merge_with_source_product_minus_one(spark):
    products = golden_rows()["product"] + [(-1, "Combo", D(1))]
    wh = LoggedWarehouse(spark, f"{new_run_dir(spark, 'test-merge')}/warehouse")
    refresh_warehouse_merge(golden(spark, product=products), wh)
    rows = [r for r in wh.read("DimProduct").collect() if r["ProductID_OLTP"] == -1]
    assert [r["Name"] for r in rows] == [TICKET_PRODUCT_NAME]


def _batch(rows, invoice_ids):
    return {
        "invoice": [r for r in rows["invoice"] if r[0] in invoice_ids],
        "ticket": [r for r in rows["ticket"] if r[2] in invoice_ids],
        "productusage": [r for r in rows["productusage"] if r[0] in invoice_ids],
    }


def test_incremental_load_by_invoice_id(spark):
    rows = golden_rows()
    wh = LoggedWarehouse(spark, f"{new_run_dir(spark, 'test-incremental')}/warehouse")
    first = golden(spark, **_batch(rows, {1, 2, 3}))
    assert incremental_fact_load(first, wh) == 3
    assert wh.read(FACT_TABLE).count() == 4
    # Running the same batch again adds nothing.
    assert incremental_fact_load(first, wh) == 3
    assert wh.read(FACT_TABLE).count() == 4
    # A late invoice: newer id, older timestamp than everything loaded so far.
    late = dict(_batch(rows, {4, 5, 6}))
    late["invoice"] = late["invoice"] + [(7, dt.datetime(2023, 1, 2, 9, 0), D(0), D(90000))]
    late["ticket"] = late["ticket"] + [(11, 1000, 7, D(90000))]
    late["productusage"] = late["productusage"] + [(7, 9, 1)]
    assert incremental_fact_load(golden(spark, **late), wh) == 7
    got = bag((r["InvoiceID_OLTP"], r["ItemID_OLTP"]) for r in wh.read(FACT_TABLE).collect())
    assert got == bag([(1, 1), (1, 1), (1, 2), (1, 2), (4, 4), (4, 4), (7, 11)])


class _StopsAt(LoggedWarehouse):
    """A warehouse whose first write of ``table`` lands its files and then stops.

    The files are written but the commit log never names them, as when a
    run is killed between the two steps.
    """

    def __init__(self, spark, root, table):
        super().__init__(spark, root)
        self.stop_table = table
        self.stopped = False

    def _write(self, stored, table, kind, high_water, **options):
        if table == self.stop_table and not self.stopped:
            self.stopped = True
            stored.write.parquet(f"{self.root}/{table}/unlisted")
            raise RuntimeError(f"stopped while writing {table}")
        return super()._write(stored, table, kind, high_water, **options)


@pytest.mark.parametrize("stop_table", ["DimMovie", FACT_TABLE])
def test_merge_refresh_restarts_after_a_stop_anywhere(spark, stop_table):
    root = f"{new_run_dir(spark, 'test-merge-stop')}/warehouse"
    src = golden(spark)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh_warehouse_merge(src, _StopsAt(spark, root, stop_table))
    wh = LoggedWarehouse(spark, root)
    refresh_warehouse_merge(src, wh)
    assert _counts(wh) == {"DimDate": 4, "DimMovie": 2, "DimCinema": 2, "DimProduct": 4, FACT_TABLE: 6}


def test_incremental_load_restarts_after_a_stop(spark):
    rows = golden_rows()
    root = f"{new_run_dir(spark, 'test-incremental-stop')}/warehouse"
    with pytest.raises(RuntimeError, match="stopped"):
        incremental_fact_load(golden(spark), _StopsAt(spark, root, FACT_TABLE))
    wh = LoggedWarehouse(spark, root)
    assert wh.high_water(FACT_TABLE) is None
    assert incremental_fact_load(golden(spark), wh) == max(r[0] for r in rows["invoice"])
    assert wh.read(FACT_TABLE).count() == 6


def test_incremental_load_after_a_merge_adds_nothing(spark, tmp_path):
    from salesmart.plans.incremental import incremental_fact_load
    from salesmart.plans.merge import refresh_warehouse_merge
    from salesmart.sinks.logged import LoggedWarehouse

    warehouse = LoggedWarehouse(spark, str(tmp_path / "merged"))
    refresh_warehouse_merge(golden(spark), warehouse)
    before = warehouse.read("FactSalesRevenue").count()
    incremental_fact_load(golden(spark), warehouse)
    assert warehouse.read("FactSalesRevenue").count() == before > 0
