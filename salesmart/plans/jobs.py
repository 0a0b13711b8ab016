"""Ready-to-run jobs over a folder of source tables.

Every job takes a session and the folder holding the eight operational
tables as Parquet (``ticket.parquet``, ``showtime.parquet`` ...) and returns
a DataFrame. Jobs that write (landing, warehouse loads, streams) put their
files in a new folder under the shared ``spark.checkpoint.dir`` and return
what they read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import dimensions as dims
from salesmart.operators import facts, quality, reports, sales_analysis
from salesmart.operators.text_invoices import split_text_invoices
from salesmart.plans.arrivals import INVOICE_KEYS, load_arrivals
from salesmart.plans.incremental import incremental_fact_load
from salesmart.plans.members import merge_duplicate_members as merge_members
from salesmart.plans.merge import refresh_warehouse_merge
from salesmart.plans.monthly import MONTHLY_TABLE, append_by_month
from salesmart.plans.refresh import refresh_warehouse as run_refresh
from salesmart.plans.star_schema import build_output, build_star_schema, star_schema_summary
from salesmart.session import new_run_dir
from salesmart.sinks.stored_types import FACT_TABLE, as_built
from salesmart.sinks.logged import LoggedWarehouse
from salesmart.sinks.warehouse import ParquetWarehouse, warehouse_summary
from salesmart.sources.tables import land_sources, read_sources, read_table, source_summary
from salesmart.streaming.cash_up import read_cash_up, run_cash_up
from salesmart.streaming.fact_stream import (dim_date_from_stream, fact_from_streams, read_stream,
                                             run_to_parquet)


def _sources(spark: SparkSession, source_dir: str):
    return read_sources(spark, source_dir)


# ------------------------------------------------------------ dimensions

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: one row per distinct invoice timestamp."""
    return dims.dim_date(read_table(spark, source_dir, "invoice"))


def dim_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie dimension, values as stored."""
    return dims.dim_movie(read_table(spark, source_dir, "movie"))


def dim_cinema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cinema dimension, values as stored."""
    return dims.dim_cinema(read_table(spark, source_dir, "cinema"))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension plus the movie-ticket member."""
    return dims.dim_product(read_table(spark, source_dir, "product"))


def distinct_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct whole-second date keys."""
    return dims.distinct_date_keys(read_table(spark, source_dir, "invoice"))


def count_invoice_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct invoice timestamps."""
    return dims.count_invoice_timestamps(read_table(spark, source_dir, "invoice"))


def approx_count_invoice_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based estimate of the distinct invoice timestamps."""
    return dims.approx_count_invoice_timestamps(read_table(spark, source_dir, "invoice"))


def preview_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five smallest distinct date keys."""
    return dims.preview_date_keys(read_table(spark, source_dir, "invoice"))


# ------------------------------------------------------------ facts and joins

def fact_sales_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact at ticket x concession-line grain."""
    return facts.fact_sales_revenue(_sources(spark, source_dir))


def fact_sales_revenue_product_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact priced from the product table."""
    return facts.fact_sales_revenue(_sources(spark, source_dir), price_from="product")


def fact_sales_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with one row per ticket and one per concession line."""
    return facts.fact_sales_line(_sources(spark, source_dir))


def join_showtime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact step 1."""
    return facts.join_showtime(_sources(spark, source_dir))


def join_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact step 2."""
    return facts.join_movie(_sources(spark, source_dir))


def join_room(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact step 3."""
    return facts.join_room(_sources(spark, source_dir))


def join_cinema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact step 4."""
    return facts.join_cinema(_sources(spark, source_dir))


def join_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact step 5."""
    return facts.join_invoice(_sources(spark, source_dir))


def join_product_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact step 6."""
    return facts.join_product_usage(_sources(spark, source_dir))


def join_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact step 7."""
    return facts.join_product(_sources(spark, source_dir))


# ------------------------------------------------------------ checks

def check_invoice_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices without a usable timestamp."""
    return quality.check_invoice_dates(read_table(spark, source_dir, "invoice"))


def warehouse_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Built values the warehouse types would reject."""
    return quality.warehouse_type_violations(_sources(spark, source_dir))


def fact_dimension_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys missing from their dimension, fact and dimensions built from the same files."""
    return quality.fact_dimension_orphans(_sources(spark, source_dir))


def dangling_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and dangling keys per reference between source tables."""
    return quality.dangling_references(_sources(spark, source_dir))


def repeated_usage_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concession lines that occur more than once."""
    return quality.repeated_usage_lines(read_table(spark, source_dir, "productusage"))


def join_chain_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows after each fact join."""
    return quality.join_chain_counts(_sources(spark, source_dir))


def lost_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets without a fact row and where they are lost."""
    return quality.lost_tickets(_sources(spark, source_dir))


def invoice_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets, lines and fact rows per invoice."""
    return quality.invoice_fanout(_sources(spark, source_dir))


def date_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date keys shared by several invoice timestamps."""
    return quality.date_key_collisions(read_table(spark, source_dir, "invoice"))


def invoice_amount_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices whose paid amount does not add up."""
    return quality.invoice_amount_check(_sources(spark, source_dir))


# ------------------------------------------------------------ reports

def fact_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures of the sales fact."""
    return reports.fact_summary(_sources(spark, source_dir))


def sales_line_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money actually taken, tickets and concession lines apart."""
    return reports.sales_line_summary(_sources(spark, source_dir))


def revenue_by_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact totals per movie."""
    return reports.revenue_by_movie(_sources(spark, source_dir))


def revenue_by_cinema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact totals per cinema."""
    return reports.revenue_by_cinema(_sources(spark, source_dir))


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact totals per calendar month."""
    return reports.revenue_by_month(_sources(spark, source_dir))


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact totals per concession product."""
    return reports.revenue_by_product(_sources(spark, source_dir))


def tickets_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact tickets and invoices per weekday."""
    return reports.tickets_by_weekday(_sources(spark, source_dir))


def top_movies_by_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten movies with most tickets."""
    return reports.top_movies_by_tickets(_sources(spark, source_dir))


def invoice_totals_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice totals per day, each invoice once."""
    return reports.invoice_totals_by_day(_sources(spark, source_dir))


def allocate_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with its share of the invoice's discount."""
    return reports.allocate_discounts(_sources(spark, source_dir))


def showing_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets, capacity and double-booked seats of every showing."""
    return reports.showing_occupancy(_sources(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket takings and concession spending by month, cinema and movie, with all subtotals."""
    return sales_analysis.sales_cube(_sources(spark, source_dir))


def weekly_box_office(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each movie's takings and position per week, and its takings so far."""
    return sales_analysis.weekly_box_office(_sources(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of concession products on the same invoice, with share and lift."""
    return sales_analysis.products_bought_together(_sources(spark, source_dir))


# ------------------------------------------------------------ landing, building, loading

def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The invoice table read whole: every row and column, types as stored."""
    return read_table(spark, source_dir, "invoice")


def append_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """DimCinema after two appends to an empty target: the rows twice, ids stored as int."""
    warehouse = ParquetWarehouse(spark, f"{new_run_dir(spark, 'append')}/warehouse")
    built = dims.dim_cinema(read_table(spark, source_dir, "cinema"))
    warehouse.append(built, "DimCinema")
    warehouse.append(built, "DimCinema")
    return warehouse.read("DimCinema")


def extract_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the eight tables once; row count and key sum of each landed table."""
    landed = land_sources(_sources(spark, source_dir), f"{new_run_dir(spark, 'extract')}/landed")
    return source_summary(landed)


def star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """All five outputs from the same source files; row count and key sum of each.

    Parquet files are immutable, so the folder already is one copy; a live
    source would be landed first with :func:`salesmart.sources.tables.land_sources`.
    """
    return star_schema_summary(build_star_schema(_sources(spark, source_dir)))


def _load_one(spark: SparkSession, source_dir: str, built_key: str, table: str) -> DataFrame:
    warehouse = LoggedWarehouse(spark, f"{new_run_dir(spark, 'load')}/warehouse")
    built = build_output(_sources(spark, source_dir), built_key)
    warehouse.append(built, table)
    return warehouse.read(table)


def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """DimDate after one append to an empty warehouse."""
    return _load_one(spark, source_dir, "dim_date", "DimDate")


def load_dim_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """DimMovie after one append to an empty warehouse."""
    return _load_one(spark, source_dir, "dim_movie", "DimMovie")


def load_dim_cinema(spark: SparkSession, source_dir: str) -> DataFrame:
    """DimCinema after one append to an empty warehouse."""
    return _load_one(spark, source_dir, "dim_cinema", "DimCinema")


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """DimProduct after one append to an empty warehouse."""
    return _load_one(spark, source_dir, "dim_product", "DimProduct")


def load_fact_sales_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """FactSalesRevenue after the four dimension appends and its own, into an empty warehouse."""
    run = new_run_dir(spark, "load")
    warehouse = LoggedWarehouse(spark, f"{run}/warehouse")
    run_refresh(_sources(spark, source_dir), warehouse, landing=f"{run}/landed")
    return warehouse.read(FACT_TABLE)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """One full refresh into an empty warehouse; row count and key sum per table."""
    run = new_run_dir(spark, "refresh")
    warehouse = LoggedWarehouse(spark, f"{run}/warehouse")
    run_refresh(_sources(spark, source_dir), warehouse, landing=f"{run}/landed")
    return warehouse_summary(warehouse)


def resume_refresh_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refresh stopped after its dimension appends, then a full rerun."""
    run = new_run_dir(spark, "resume")
    warehouse = LoggedWarehouse(spark, f"{run}/warehouse")
    src = _sources(spark, source_dir)
    run_refresh(src, warehouse, landing=f"{run}/landed-1", load_fact=False)
    run_refresh(src, warehouse, landing=f"{run}/landed-2")
    return warehouse_summary(warehouse)


def refresh_warehouse_rerun_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """A merge refresh stopped after its dimensions, then a full merge refresh."""
    run = new_run_dir(spark, "merge")
    warehouse = LoggedWarehouse(spark, f"{run}/warehouse")
    src = _sources(spark, source_dir)
    refresh_warehouse_merge(src, warehouse, landing=f"{run}/landed-1", load_fact=False)
    refresh_warehouse_merge(src, warehouse, landing=f"{run}/landed-2")
    return warehouse_summary(warehouse)


def merge_duplicate_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies and products under one id each, after loading them and the fact into an empty warehouse."""
    return merge_members(_sources(spark, source_dir), LoggedWarehouse(spark, f"{new_run_dir(spark, 'members')}/warehouse"))


def fact_by_month_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact stored by invoice month after one load into an empty warehouse."""
    warehouse = LoggedWarehouse(spark, f"{new_run_dir(spark, 'monthly')}/warehouse")
    append_by_month(facts.fact_sales_revenue(_sources(spark, source_dir)), warehouse)
    return warehouse.read(MONTHLY_TABLE)


def incremental_late_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after a first load and a second one of the rows in the ``_new`` tables."""
    src = _sources(spark, source_dir)
    arrived = {name: read_table(spark, source_dir, f"{name}_new") for name in INVOICE_KEYS}
    warehouse = LoggedWarehouse(spark, f"{new_run_dir(spark, 'arrivals')}/warehouse")
    incremental_fact_load(src, warehouse)
    load_arrivals(src, arrived, warehouse, batch="second delivery")
    return as_built(warehouse.read(FACT_TABLE))


def import_text_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text export of invoices as a typed ``invoice`` table, beside one of the rows set aside."""
    out = new_run_dir(spark, "import")
    typed, set_aside = split_text_invoices(read_table(spark, source_dir, "invoice_text"))
    typed.write.parquet(f"{out}/invoice.parquet")
    set_aside.write.parquet(f"{out}/invoice_set_aside.parquet")
    return read_table(spark, out, "invoice")


# ------------------------------------------------------------ streaming
# A stream's path must be a folder or a pattern; the pattern finds a table
# stored as one file as well as one stored as a folder of part files.

def fact_sales_revenue_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact built by a streaming query over ticket, invoice and line streams."""
    run = new_run_dir(spark, "fact-stream")
    static = _sources(spark, source_dir)
    stream = fact_from_streams(read_stream(spark, f"{source_dir}/ticket.parque[t]"),
                               read_stream(spark, f"{source_dir}/invoice.parque[t]"),
                               read_stream(spark, f"{source_dir}/productusage.parque[t]"),
                               static)
    run_to_parquet(stream, f"{run}/sink", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/sink")


def dim_date_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension built by a streaming query over the invoice stream."""
    run = new_run_dir(spark, "date-stream")
    stream = dim_date_from_stream(read_stream(spark, f"{source_dir}/invoice.parque[t]"))
    run_to_parquet(stream, f"{run}/sink", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/sink")



def live_cash_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takings per day and payment method after streams of both deliveries of invoices."""
    run = new_run_dir(spark, "cash-up")
    run_cash_up(read_stream(spark, f"{source_dir}/{{invoice,invoice_new}}.parque[t]"), f"{run}/sink", f"{run}/checkpoint")
    return read_cash_up(spark, f"{run}/sink")
