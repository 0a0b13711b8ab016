"""The warehouse refresh: land, check, build, append dimensions, then the fact.

The refresh reads each source table once into a landed copy, so every
output is built from the same rows. It checks the invoice timestamps before
it writes anything, appends the four dimensions, and appends the fact only
after all four succeeded. Each append commits as a whole or not at all, so
a failure leaves whole tables behind: the dimensions appended so far stay,
and the fact is either complete or absent.

Appends keep existing rows, so running the refresh twice doubles every
table; :mod:`salesmart.plans.merge` is the rerun-safe variant.
"""

from __future__ import annotations

from salesmart.operators.facts import Sources
from salesmart.operators.quality import check_invoice_dates
from salesmart.plans.concurrent import run_together
from salesmart.plans.star_schema import build_star_schema
from salesmart.sinks.stored_types import DIMENSION_TABLES, FACT_TABLE, STORED_TABLES
from salesmart.sources.tables import land_live_sources, land_sources


class InvalidInvoiceDates(ValueError):
    """Raised when invoices lack a usable timestamp; nothing has been written."""


def ensure_invoice_dates(src: Sources, fmt: str | None = None) -> None:
    """Fail if any invoice has a null (or unparsable) ``createDate``."""
    bad = check_invoice_dates(src["invoice"], fmt).limit(5).collect()
    if bad:
        ids = ", ".join(str(r["invoice_id"]) for r in bad)
        raise InvalidInvoiceDates(f"invoices without a valid createDate (for example {ids}); "
                                  "the refresh stopped before writing")


def refresh_warehouse(sources: Sources, warehouse, landing: str | None = None,
                      load_fact: bool = True, price_from: str = "ticket",
                      fmt: str | None = None, live: bool = False) -> Sources:
    """Append the five warehouse tables built from ``sources`` to ``warehouse``.

    ``landing`` is a new folder on shared storage where the sources are
    landed first; pass None when ``sources`` already is a landed copy.
    ``live`` says that the sources grow while they are landed, which then stops at
    one invoice id. ``load_fact=False`` stops after the dimension appends. Returns the copy
    of the sources the tables were built from.
    """
    land = land_live_sources if live else land_sources
    src = land(sources, landing) if landing else sources
    ensure_invoice_dates(src, fmt)
    built = build_star_schema(src, price_from=price_from, fmt=fmt)

    def append(table: str):
        return lambda: warehouse.append(built[STORED_TABLES[table][0]], table)

    # The four dimensions are independent; the fact waits for all of them.
    run_together([append(table) for table in DIMENSION_TABLES])
    if load_fact:
        warehouse.append(built["fact_sales_revenue"], FACT_TABLE)
    return src
