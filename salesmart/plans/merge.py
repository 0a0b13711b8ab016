"""Rerun-safe warehouse refresh: merge each run instead of appending it.

Dimension rows are matched on their OLTP id (``DimDate`` on ``DateSK``): a
matched row takes the latest values, a new id is inserted and no row is
deleted. The fact rows of every invoice present in the latest source copy
replace that invoice's earlier fact rows; rows of invoices that disappeared
from the source stay. Running it again over unchanged sources leaves the
tables as they are, and a run stopped at any point can simply be started
again, because every table's new state becomes visible in one commit (see
:class:`salesmart.sinks.logged.LoggedWarehouse`).

A dimension merge rewrites its table. The fact is merged in blocks of invoice
ids: each run sums up, per block, the rows that the fact is joined from, and
builds and replaces only the blocks whose sums differ from those that the last
merge noted. If something else has written to the fact since, all blocks are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.dimensions import TICKET_PRODUCT_ID, TICKET_PRODUCT_NAME
from salesmart.operators.facts import Sources, fact_inputs, fact_sales_revenue
from salesmart.plans.refresh import ensure_invoice_dates
from salesmart.plans.star_schema import build_star_schema
from salesmart.sinks.logged import BLOCK_KEYS, Blocks, LoggedWarehouse, block_of
from salesmart.sinks.stored_types import (DIMENSION_TABLES, FACT_TABLE, MERGE_KEYS, STORED_TABLES,
                                          to_stored)
from salesmart.sources.tables import INVOICE_KEYS, land_live_sources, land_sources


def one_per_key(stored: DataFrame, key: str, prefer: Column | None = None) -> DataFrame:
    """One row per ``key``: the row with the smallest ``prefer`` value, then the smallest values.

    A hash aggregation with a partial step on every task, so a key repeated
    very often is reduced before it is shuffled.
    """
    others = [c for c in stored.columns if c != key]
    rank = prefer if prefer is not None else F.lit(0)
    picked = stored.groupBy(key).agg(F.min(F.struct(rank.alias("_rank"), *others)).alias("_pick"))
    return picked.select(key, *[F.col(f"_pick.{c}").alias(c) for c in others])


def merge_on_key(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """``existing`` rows whose key is not in ``incoming``, plus all of ``incoming``."""
    kept = existing.join(incoming.select(key).distinct(), key, "left_anti")
    return kept.unionByName(incoming)


def _dimension_preference(table: str) -> Column | None:
    if table == "DimProduct":
        # The movie-ticket member wins over a source product that reuses its id.
        return F.when((F.col("ProductID_OLTP") == TICKET_PRODUCT_ID)
                      & (F.col("Name") == TICKET_PRODUCT_NAME), 0).otherwise(1)
    return None


def block_marks(src: Sources, price_from: str = "ticket", fmt: str | None = None, width: int = BLOCK_KEYS) -> list[tuple]:
    """Per block of invoice ids ``(block, rows, low, high)``: the number and hash sums of the fact's input rows."""
    half = (1 << 32) - 1
    content = F.xxhash64("content", F.lit(price_from), F.lit(width))
    sums = fact_inputs(src, price_from, fmt).groupBy(block_of(F.col("invoice_id"), width).alias("block")).agg(
        F.count(F.lit(1)), F.sum(content.bitwiseAND(half)), F.sum(F.shiftrightunsigned(content, 32)))
    return [tuple(r) for r in sums.collect()]


def merge_fact(src: Sources, warehouse: LoggedWarehouse, price_from: str = "ticket", fmt: str | None = None,
               width: int = BLOCK_KEYS) -> list[int] | None:
    """Merge the fact of ``src`` into the stored one; returns the blocks replaced, or None for all of them."""
    existing = warehouse.read(FACT_TABLE)
    noted, marks = warehouse.marks(FACT_TABLE), block_marks(src, price_from, fmt, width)
    high_water = max((m for m in (warehouse.high_water(FACT_TABLE), src["invoice"].agg(F.max("id")).first()[0]) if m is not None), default=None)
    changed = None if noted is None else sorted(m[0] for m in set(marks) - set(noted))
    if changed == []:
        return changed
    if changed:
        blocks = Blocks(width, changed)
        src = {**src, **{name: src[name].where(blocks.hold(F.col(key))) for name, key in INVOICE_KEYS.items()}}
        existing = existing.where(blocks.hold(F.col("InvoiceID_OLTP")))
    latest = src["invoice"].select(F.col("id").cast("bigint").alias("_invoice")).distinct()
    kept = existing.join(latest, existing["InvoiceID_OLTP"].cast("bigint") == latest["_invoice"], "left_anti")
    merged = kept.unionByName(to_stored(fact_sales_revenue(src, price_from=price_from, fmt=fmt), FACT_TABLE))
    if changed is None:
        warehouse.replace_stored(merged, FACT_TABLE, high_water=high_water, marks=marks)
    else:
        # Blocks that are no longer in the sources keep their rows and their marks.
        every = {m[0]: m for m in [*noted, *marks]}
        warehouse.replace_blocks(merged, FACT_TABLE, blocks, high_water=high_water, marks=list(every.values()))
    return changed


def refresh_warehouse_merge(sources: Sources, warehouse: LoggedWarehouse, landing: str | None = None,
                            load_fact: bool = True, price_from: str = "ticket",
                            fmt: str | None = None, live: bool = False) -> Sources:
    """Merge the five tables built from ``sources`` into ``warehouse``.

    ``live`` says that the sources grow while they are landed, which then stops at
    one invoice id. ``load_fact=False`` stops after the dimension merges. Returns the copy
    of the sources the tables were built from.
    """
    land = land_live_sources if live else land_sources
    src = land(sources, landing) if landing else sources
    ensure_invoice_dates(src, fmt)
    built = build_star_schema(src, price_from=price_from, fmt=fmt)
    for table in DIMENSION_TABLES:
        key = MERGE_KEYS[table]
        incoming = one_per_key(to_stored(built[STORED_TABLES[table][0]], table), key,
                               _dimension_preference(table))
        warehouse.replace_stored(merge_on_key(warehouse.read(table), incoming, key), table)
    if load_fact:
        merge_fact(src, warehouse, price_from, fmt)
    return src
