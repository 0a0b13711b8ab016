"""The sales fact stored in one folder per calendar month of the invoice date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sinks.logged import LoggedWarehouse
from salesmart.sinks.stored_types import FACT_TABLE, to_stored

MONTHLY_TABLE = "FactSalesByMonth"


def append_by_month(fact: DataFrame, warehouse: LoggedWarehouse) -> None:
    """Append ``fact`` with its stored types and ``InvoiceMonth``, the number yyyyMM.

    A filter on ``InvoiceMonth`` then reads only that month's folder. Rows are
    gathered by month before the write, so a month gets few files; the rebalance
    hint lets a large month fill several tasks.
    """
    stored = to_stored(fact, FACT_TABLE).withColumn("InvoiceMonth", F.expr("CAST(InvoiceDateSK DIV 100000000 AS int)"))
    warehouse.append_stored(stored.hint("rebalance", "InvoiceMonth"), MONTHLY_TABLE, ("InvoiceMonth",))
