"""Source readers, landing and the command line."""

from __future__ import annotations

from conftest import bag
from golden import golden

from salesmart import SOURCE_TABLES
from salesmart.cli import main
from salesmart.session import new_run_dir
from salesmart.sources.tables import (INVOICE_KEYS, land_live_sources, land_sources, read_catalog_sources, read_sources,
                                      source_summary)


def test_read_sources_opens_tables_on_use(spark, small_dir):
    src = read_sources(spark, small_dir)
    assert list(src) == list(SOURCE_TABLES)
    assert src["ticket"] is src["ticket"]
    assert "seat" in src["ticket"].columns


def test_catalog_sources(spark):
    for name, df in golden(spark).items():
        df.createOrReplaceTempView(name)
    src = read_catalog_sources(spark)
    assert src["ticket"].count() == 10


def test_landing_keeps_rows_and_types(spark):
    src = golden(spark)
    landed = land_sources(src, f"{new_run_dir(spark, 'test-land')}/landed")
    for name in SOURCE_TABLES:
        assert landed[name].schema == src[name].schema
        assert bag(landed[name].collect()) == bag(src[name].collect())
    got = {r["table_name"]: (r["row_count"], r["key_sum"]) for r in source_summary(landed).collect()}
    assert got["productusage"] == (8, 22)
    assert got["ticket"] == (10, 55)


def test_cli_job_and_build(spark, small_dir, capsys):
    out = new_run_dir(spark, "test-cli")
    main(["job", "revenue_by_cinema", "--sources", small_dir, "--out", f"{out}/by_cinema"])
    assert spark.read.parquet(f"{out}/by_cinema").count() > 0
    main(["build", "--sources", small_dir, "--out", f"{out}/built"])
    assert spark.read.parquet(f"{out}/built/dim_product").count() == 41


def test_partitioned_jdbc_read_needs_bounds(spark):
    import pytest

    from salesmart.sources.tables import read_jdbc_table
    # No connection is opened: the options are rejected before Spark is asked to read.
    with pytest.raises(ValueError, match="lower_bound"):
        read_jdbc_table(spark, "jdbc:example://nowhere", "Ticket", partition_column="id")


def test_cli_refresh_merge_and_incremental(spark, small_dir, capsys):
    from salesmart.sinks.logged import LoggedWarehouse
    from salesmart.sinks.warehouse import ParquetWarehouse

    run = new_run_dir(spark, "test-cli-refresh")
    main(["refresh", "--sources", small_dir, "--warehouse", f"{run}/plain", "--landing", f"{run}/land-1"])
    plain = ParquetWarehouse(spark, f"{run}/plain")
    fact_rows = plain.read("FactSalesRevenue").count()
    assert fact_rows > 0
    main(["refresh", "--merge", "--sources", small_dir, "--warehouse", f"{run}/merged",
          "--landing", f"{run}/land-2"])
    assert LoggedWarehouse(spark, f"{run}/merged").read("FactSalesRevenue").count() == fact_rows
    main(["incremental", "--sources", small_dir, "--warehouse", f"{run}/incremental"])
    assert LoggedWarehouse(spark, f"{run}/incremental").read("FactSalesRevenue").count() == fact_rows
    assert "loaded invoices up to id" in capsys.readouterr().out


def test_cli_lists_only_jobs():
    from salesmart.cli import job_names
    names = job_names()
    assert "fact_sales_revenue" in names and "refresh_warehouse" in names
    assert "land_sources" not in names and "read_table" not in names


def test_live_tables_are_cut_at_one_invoice(spark):
    """Every table grows each time it is opened; only whole invoices may be landed."""
    class Growing(dict):
        day = 3

        def __getitem__(self, name):
            self.day += 1  # one more made-up invoice, with its ticket and line, has come in
            rows = spark.range(self.day).selectExpr("id AS id", "id AS invoice_id", "id AS product_id")
            return rows.unionByName(rows.limit(1).selectExpr("99L AS id", "CAST(NULL AS long) AS invoice_id", "1L AS product_id")) if name == "ticket" else rows

    landed = land_live_sources(Growing.fromkeys(["movie", "productusage", "invoice", "ticket"]), f"{new_run_dir(spark, 'test-live')}/landed")
    ids = {n: sorted(str(r[0]) for r in landed[n].select(k).collect()) for n, k in INVOICE_KEYS.items()}
    assert ids == {"ticket": ["0", "1", "2", "3", "None"], "productusage": ["0", "1", "2", "3"], "invoice": ["0", "1", "2", "3"]}
    assert landed["movie"].count() > 4
