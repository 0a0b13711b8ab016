"""Removal of sales whose invoice was voided and deleted at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.facts import Sources
from salesmart.session import shared_dir
from salesmart.sinks.logged import BLOCK_KEYS, Blocks, LoggedWarehouse, block_of
from salesmart.sinks.stored_types import FACT_TABLE


def remove_voided_sales(src: Sources, warehouse: LoggedWarehouse, width: int = BLOCK_KEYS) -> DataFrame:
    """Take the stored fact rows of invoices that ``src`` no longer holds out of the fact.

    Returns one row per invoice that lost rows: ``InvoiceID_OLTP``, ``removed_rows`` and
    ``removed_gross`` (nulls skipped, null if all are null). Voided invoices are told by
    their missing row in ``invoice``; their tickets and lines may still be there. Stored rows
    are counted per invoice before they meet the source's ids, and only blocks of
    invoice ids with something to remove are written again, in one commit. A second
    run finds nothing and writes nothing.
    """
    stored = warehouse.read(FACT_TABLE)
    invoice = F.col("InvoiceID_OLTP")
    held = src["invoice"].select(F.col("id").cast("bigint").alias("InvoiceID_OLTP"))
    shared_dir(stored.sparkSession)  # names a folder first where a local session has none
    removed = (stored.groupBy(invoice.cast("bigint").alias("InvoiceID_OLTP"))
               .agg(F.count(F.lit(1)).alias("removed_rows"), F.sum("LineRevenue_Gross").cast("decimal(20,2)").alias("removed_gross"))
               .join(held, "InvoiceID_OLTP", "left_anti").checkpoint(eager=True))
    touched = [r[0] for r in removed.select(block_of(invoice, width)).distinct().collect()]
    if touched:
        blocks = Blocks(width, touched)
        left = stored.where(blocks.hold(invoice)).join(removed.select("InvoiceID_OLTP"), "InvoiceID_OLTP", "left_anti")
        warehouse.replace_blocks(left.select(stored.columns), FACT_TABLE, blocks, high_water=warehouse.high_water(FACT_TABLE))
    return removed
