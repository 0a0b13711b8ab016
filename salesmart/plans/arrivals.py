"""Fact load for tickets and concession lines that arrive after their invoice was loaded.

A fact row joins a ticket, an invoice and a line. It is new exactly if one of
the three has just arrived, so the new rows are the sum of three disjoint
facts: arrived tickets with everything, earlier tickets with arrived invoices,
and earlier tickets and invoices with arrived lines. They are appended; stored
rows are neither read nor rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.facts import Sources, fact_sales_revenue
from salesmart.operators.joins import broadcast_if_small
from salesmart.plans.incremental import LOADED_KEY, above_mark, loaded_ahead
from salesmart.sinks.logged import LoggedWarehouse
from salesmart.sinks.stored_types import FACT_TABLE
from salesmart.sources.tables import INVOICE_KEYS

def touched_invoices(arrived: Sources) -> DataFrame:
    """The distinct invoice ids that any arrived row belongs to."""
    return reduce(DataFrame.unionByName, (arrived[name].select(F.col(key).cast("bigint").alias(LOADED_KEY))
                                          for name, key in INVOICE_KEYS.items())).where(F.col(LOADED_KEY).isNotNull()).distinct()


def fact_of_arrivals(before: Sources, arrived: Sources, fmt: str | None = None) -> DataFrame:
    """Fact rows that ``arrived`` adds to the fact over ``before``.

    ``arrived`` holds new rows of ``invoice``, ``ticket`` and ``productusage``; each
    counts, even one equal to an earlier row. Of the earlier rows only those of
    invoices with arrivals are joined.
    """
    touched = broadcast_if_small(touched_invoices(arrived))
    old = {name: before[name].join(touched, F.col(key).cast("bigint") == F.col(LOADED_KEY), "left_semi")
           for name, key in INVOICE_KEYS.items()}
    both = {name: old[name].unionByName(arrived[name]) for name in INVOICE_KEYS}
    parts = [{"ticket": arrived["ticket"], "invoice": both["invoice"], "productusage": both["productusage"]},
             {"ticket": old["ticket"], "invoice": arrived["invoice"], "productusage": both["productusage"]},
             {"ticket": old["ticket"], "invoice": old["invoice"], "productusage": arrived["productusage"]}]
    return reduce(DataFrame.unionByName, (fact_sales_revenue({**before, **part}, fmt=fmt) for part in parts))


def load_arrivals(before: Sources, arrived: Sources, warehouse: LoggedWarehouse, batch: str,
                  fmt: str | None = None) -> bool:
    """Append the fact rows that ``arrived`` brings; false if this batch was loaded before.

    ``batch`` names the delivery, so that running its load again, even at the same
    moment, adds nothing. The progress mark of loads by invoice id stays where it is:
    invoices above it that are in ``before`` may not be loaded yet. Those of them that the
    delivery touches are loaded whole now, and all touched invoices above the mark
    are kept with the batch, so that :func:`incremental_fact_load` skips them.
    """
    if warehouse.has_batch(FACT_TABLE, batch):
        return False
    touched = touched_invoices(arrived)
    ahead = touched.where(above_mark(F.col(LOADED_KEY), warehouse))
    waiting = broadcast_if_small(ahead.join(loaded_ahead(warehouse), LOADED_KEY, "left_anti"))
    new, old = dict(arrived), dict(before)
    for name, key in INVOICE_KEYS.items():
        same = F.col(key).cast("bigint") == F.col(LOADED_KEY)
        new[name] = arrived[name].unionByName(before[name].join(waiting, same, "left_semi"))
        old[name] = before[name].join(waiting, same, "left_anti")
    return warehouse.add(fact_of_arrivals(old, new, fmt), FACT_TABLE, high_water=None, batch=batch, batch_keys=ahead)
