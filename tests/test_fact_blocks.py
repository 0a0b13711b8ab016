"""Merges and removals that replace only the blocks of invoice ids they concern."""

from __future__ import annotations

import pytest
from conftest import bag
from golden import D, golden, golden_rows

from salesmart.operators.facts import fact_sales_revenue
from salesmart.plans.merge import merge_fact
from salesmart.plans.voided import remove_voided_sales
from salesmart.sinks.logged import Blocks, LoggedWarehouse
from salesmart.sinks.stored_types import FACT_TABLE, to_stored


def _is_fact_of(warehouse, src):
    return bag(warehouse.read(FACT_TABLE).collect()) == bag(to_stored(fact_sales_revenue(src), FACT_TABLE).collect())


def test_merge_writes_only_changed_blocks(spark, tmp_path):
    warehouse, rows = LoggedWarehouse(spark, str(tmp_path)), golden_rows()
    assert merge_fact(golden(spark), warehouse, width=2) is None
    assert merge_fact(golden(spark), warehouse, width=2) == []
    first = set(warehouse.read(FACT_TABLE).inputFiles())
    rows["productusage"] += [(4, 7, 1)]
    assert merge_fact(golden(spark, **rows), warehouse, width=2) == [2]
    assert _is_fact_of(warehouse, golden(spark, **rows)) and first < set(warehouse.read(FACT_TABLE).inputFiles())
    # Swapping a null and a value, a new invoice and a vanished one each show up in their own block.
    rows["invoice"] = [(i, t, *((None, d) if i == 1 else (d, a))) for i, t, d, a in rows["invoice"]]
    rows["invoice"] += [(9, rows["invoice"][0][1], D(0), D(1))]
    rows["ticket"] += [(30, 1000, 9, D(7))]
    rows["productusage"] += [(9, 7, 1)]
    assert merge_fact(golden(spark, **rows), warehouse, width=2) == [0, 4]
    assert _is_fact_of(warehouse, golden(spark, **rows))
    # A write by another job leaves no marks, so everything is merged again.
    warehouse.append(fact_sales_revenue(golden(spark)), FACT_TABLE)
    assert merge_fact(golden(spark, **rows), warehouse, width=2) is None
    assert _is_fact_of(warehouse, golden(spark, **rows))


def test_voided_sales_leave_in_one_commit(spark, tmp_path):
    warehouse, rows = LoggedWarehouse(spark, str(tmp_path)), golden_rows()
    warehouse.append(fact_sales_revenue(golden(spark)), FACT_TABLE)
    rows["invoice"] = [r for r in rows["invoice"] if r[0] not in (4, 6)]
    left = golden(spark, **rows)
    assert [tuple(r) for r in remove_voided_sales(left, warehouse, width=3).collect()] == [(4, 2, D(200000))]
    assert _is_fact_of(warehouse, left)
    files = warehouse.read(FACT_TABLE).inputFiles()
    assert remove_voided_sales(left, warehouse, width=3).count() == 0 and warehouse.read(FACT_TABLE).inputFiles() == files


def test_replaced_blocks_nest_and_refuse_outdated_reads(spark, tmp_path):
    warehouse, other = LoggedWarehouse(spark, str(tmp_path)), LoggedWarehouse(spark, str(tmp_path))
    fact = to_stored(fact_sales_revenue(golden(spark)), FACT_TABLE)
    warehouse.append(fact_sales_revenue(golden(spark)), FACT_TABLE)
    other.read(FACT_TABLE)
    warehouse.replace_blocks(fact.where("InvoiceID_OLTP = 1").limit(1), FACT_TABLE, Blocks(2, [0]))
    assert warehouse.read(FACT_TABLE).count() == 3
    with pytest.raises(RuntimeError, match="changed since"):
        other.replace_blocks(fact.limit(0), FACT_TABLE, Blocks(2, [2]))
    warehouse.replace_blocks(fact.limit(0), FACT_TABLE, Blocks(2, [0, 1]))
    assert [r.InvoiceID_OLTP for r in warehouse.read(FACT_TABLE).collect()] == [4, 4]
    warehouse.append(fact_sales_revenue(golden(spark)), FACT_TABLE)
    assert warehouse.read(FACT_TABLE).count() == 8
