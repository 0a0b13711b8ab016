"""Incremental fact load: add only invoices that were not loaded before.

Progress is the highest invoice id loaded, recorded with each added batch in
the warehouse's commit log. Ids are assigned in order of arrival at the
central database, so an invoice that reaches it late (with an old
``createDate``) still gets a new, higher id and is picked up; tracking by
timestamp would miss it. Rerunning a load whose invoices are all at or
below the mark adds nothing.

All three growing tables are filtered on the invoice id before they are
joined; the filter reaches the Parquet scans, which skip row groups whose
id range lies below the mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.facts import Sources, fact_sales_revenue
from salesmart.operators.joins import broadcast_if_small
from salesmart.sinks.logged import LoggedWarehouse
from salesmart.sinks.stored_types import FACT_TABLE


LOADED_KEY = "_loaded_invoice"


def above_mark(invoice_id: Column, warehouse: LoggedWarehouse) -> Column:
    """Whether an invoice id lies above the recorded progress; all do before the first load."""
    mark = warehouse.high_water(FACT_TABLE)
    return F.lit(True) if mark is None else invoice_id > mark


def loaded_ahead(warehouse: LoggedWarehouse) -> DataFrame:
    """Invoices above the mark whose fact rows came with a delivery (see ``load_arrivals``)."""
    keys = warehouse.batch_keys(FACT_TABLE, f"{LOADED_KEY} bigint")
    return keys.where(above_mark(F.col(LOADED_KEY), warehouse)).distinct()


def incremental_fact_load(sources: Sources, warehouse: LoggedWarehouse, price_from: str = "ticket",
                          fmt: str | None = None) -> int | None:
    """Add the fact rows of invoices above the recorded mark; returns the new mark.

    Invoices that a delivery has loaded already are skipped.
    """
    mark = warehouse.high_water(FACT_TABLE)
    ahead = broadcast_if_small(loaded_ahead(warehouse))
    src = dict(sources)
    for name, key in (("invoice", "id"), ("ticket", "invoice_id"), ("productusage", "invoice_id")):
        rows = sources[name] if mark is None else sources[name].where(F.col(key) > mark)
        src[name] = rows.join(ahead, F.col(key).cast("bigint") == F.col(LOADED_KEY), "left_anti")
    top = src["invoice"].agg(F.max("id").alias("top")).first()["top"]
    if top is None:
        return mark
    # Invoices that arrive after the mark was read are left for the next load.
    src["invoice"] = src["invoice"].where(F.col("id") <= top)
    warehouse.add(fact_sales_revenue(src, price_from=price_from, fmt=fmt), FACT_TABLE, high_water=top)
    return top
