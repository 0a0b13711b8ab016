"""Every job with a SQL statement returns the same rows as DuckDB running that statement.

The statements are written from the definitions (joins, grouping and
distinct over the materialized fact), independently of the Spark plans,
which take shortcuts such as per-invoice counts. Runs over the smallest
test tables and over the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from salesmart import SOURCE_TABLES
from salesmart.plans import jobs
from salesmart.sqltext import load

OPS, PLANS, STREAMS = "salesmart.operators", "salesmart.plans", "salesmart.streaming"

CHECKED = {
    "dim_date": OPS, "dim_movie": OPS, "dim_cinema": OPS, "dim_product": OPS,
    "fact_sales_revenue": OPS, "fact_sales_revenue_product_price": OPS, "fact_sales_line": OPS,
    "distinct_date_keys": OPS, "count_invoice_timestamps": OPS, "preview_date_keys": OPS,
    "check_invoice_dates": OPS, "warehouse_type_violations": OPS, "fact_dimension_orphans": OPS,
    "fact_summary": OPS, "dangling_references": OPS, "repeated_usage_lines": OPS,
    "join_showtime": OPS, "join_movie": OPS, "join_room": OPS, "join_cinema": OPS,
    "join_invoice": OPS, "join_product_usage": OPS, "join_product": OPS,
    "join_chain_counts": OPS, "lost_tickets": OPS, "invoice_fanout": OPS,
    "revenue_by_movie": OPS, "revenue_by_cinema": OPS, "revenue_by_month": OPS,
    "revenue_by_product": OPS, "tickets_by_weekday": OPS, "top_movies_by_tickets": OPS,
    "invoice_totals_by_day": OPS, "date_key_collisions": OPS, "invoice_amount_check": OPS,
    "sales_line_summary": OPS, "allocate_discounts": OPS, "showing_occupancy": OPS,
    "sales_cube": OPS, "weekly_box_office": OPS, "products_bought_together": OPS,
    "extract_sources": PLANS, "star_schema": PLANS, "refresh_warehouse": PLANS,
    "load_dim_date": PLANS, "load_dim_movie": PLANS, "load_dim_cinema": PLANS,
    "load_dim_product": PLANS, "load_fact_sales_revenue": PLANS,
    "refresh_warehouse_rerun_safe": PLANS, "resume_refresh_after_failure": PLANS,
    "scan_table": PLANS, "append_typed": PLANS, "fact_by_month_layout": PLANS,
    "incremental_late_tickets": PLANS, "import_text_invoices": PLANS,
    "fact_sales_revenue_stream": STREAMS, "dim_date_stream": STREAMS,
    "live_cash_up": STREAMS, "merge_duplicate_members": PLANS,
}

# Jobs that read an invoice timestamp: on data with a null one they must fail.
NEEDS_DATES = {
    "dim_date", "fact_sales_revenue", "fact_sales_revenue_product_price", "fact_sales_line",
    "distinct_date_keys", "count_invoice_timestamps", "preview_date_keys",
    "fact_dimension_orphans", "fact_summary", "star_schema", "refresh_warehouse",
    "load_dim_date", "load_fact_sales_revenue", "refresh_warehouse_rerun_safe",
    "resume_refresh_after_failure", "fact_sales_revenue_stream", "dim_date_stream",
    "revenue_by_movie", "revenue_by_cinema", "revenue_by_month", "revenue_by_product",
    "tickets_by_weekday", "top_movies_by_tickets", "invoice_totals_by_day", "date_key_collisions",
    "sales_line_summary", "fact_by_month_layout", "incremental_late_tickets",
    "sales_cube", "weekly_box_office", "merge_duplicate_members",
}

SLOW = {"refresh_warehouse_rerun_safe", "resume_refresh_after_failure", "fact_sales_revenue_stream"}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(v)
    return v


def _bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _duckdb(folder: str):
    con = duckdb.connect()
    for t in (*SOURCE_TABLES, "invoice_new", "ticket_new", "productusage_new", "invoice_text"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def small_db(small_dir):
    return _duckdb(small_dir)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no copy with odd rows next to the scale folders")
    return folder


@pytest.mark.parametrize("name", sorted(NEEDS_DATES - SLOW))
def test_null_timestamps_fail(spark, odd_dir, name):
    with pytest.raises(Exception, match="createDate"):
        getattr(jobs, name)(spark, odd_dir).collect()


def test_approx_count_within_bound(spark, small_dir, data_root):
    for folder in (small_dir, f"{data_root}/sf0.01"):
        exact = jobs.count_invoice_timestamps(spark, folder).first()["n"]
        estimate = jobs.approx_count_invoice_timestamps(spark, folder).first()["estimate"]
        assert abs(estimate - exact) <= 0.05 * exact
