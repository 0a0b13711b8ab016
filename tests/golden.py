"""A small hand-made cinema dataset in which every fact join loses a row.

All names, prices and dates are made up for the tests. Each row has a
purpose: dangling keys for every join, an invoice with two tickets and two
lines (the fan-out), an invoice with tickets only, one with lines only, a
repeated line, an unknown product, two invoices in one second and two at
the same instant, a leap day and a daylight-saving gap in US time zones.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "cinema": "id int, name string",
    "room": "id int, cinema_id int",
    "movie": "id int, title string, genre string",
    "showtime": "id int, movie_id int, room_id int",
    "product": "id int, name string, price decimal(10,2)",
    "invoice": "id int, createDate timestamp_ntz, totalDiscount decimal(10,2), totalAmount decimal(10,2)",
    "ticket": "id int, showtime_id int, invoice_id int, price decimal(10,2)",
    "productusage": "invoice_id int, product_id int, quantity int",
}


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def golden_rows() -> dict[str, list[tuple]]:
    return {
        "cinema": [(1, "Rạp Một"), (2, "Rạp Hai")],
        "room": [(10, 1), (20, 2), (30, 9)],
        "movie": [(100, "Phố Đêm", "Hài"), (101, "Night Train", None)],
        "showtime": [(1000, 100, 10), (1001, 101, 20),
                     (1002, 999, 10), (1003, 100, 30), (1004, 100, 99)],
        "product": [(7, "Bắp rang", D(45000)), (8, "Nước ngọt", D(25000)), (9, "Kẹo", D(10000))],
        "invoice": [
            (1, T("2024-03-10 02:30:59.250"), D(10000), D(290000)),
            (2, T("2024-03-10 02:30:59.750"), D(0), D(90000)),
            (3, T("2024-12-30 23:59:59"), D(0), D(45000)),
            (4, T("2024-12-30 23:59:59"), D(5000), D(145000)),
            (5, T("2024-02-29 00:00:00"), D(0), D(455000)),
            (6, T("2024-09-04 18:05:00"), D(0), D(0)),
        ],
        "ticket": [
            (1, 1000, 1, D(90000)), (2, 1000, 1, D(90000)),
            (3, 1001, 2, D(90000)),
            (4, 1001, 4, D(100000)),
            (5, 9999, 5, D(80000)), (6, 1002, 5, D(80000)), (7, 1004, 5, D(80000)),
            (8, 1003, 5, D(80000)),
            (9, 1000, None, D(90000)), (10, 1000, 77, D(90000)),
        ],
        "productusage": [
            (1, 7, 1), (1, 8, 3),
            (3, 7, 1), (5, 7, 3), (None, 7, 1),
            (4, 8, 1), (4, 8, 1), (4, 99, 1),
        ],
    }


def frames(spark: SparkSession, rows: dict[str, list[tuple]],
           schemas: dict[str, str] | None = None) -> dict[str, DataFrame]:
    schemas = {**SCHEMAS, **(schemas or {})}
    return {name: spark.createDataFrame(data, schemas[name]) for name, data in rows.items()}


def golden(spark: SparkSession, schemas: dict[str, str] | None = None, **changes) -> dict[str, DataFrame]:
    """The golden tables; ``changes`` replace whole tables' rows by name."""
    rows = golden_rows()
    rows.update(changes)
    return frames(spark, rows, schemas)


# Expected fact rows, in fact column order.
FACT_ROWS = [
    (1, 1, "20240310023059", 100, 1, 7, 1, D(90000), D(90000), D(10000), D(290000)),
    (1, 1, "20240310023059", 100, 1, 8, 1, D(90000), D(90000), D(10000), D(290000)),
    (1, 2, "20240310023059", 100, 1, 7, 1, D(90000), D(90000), D(10000), D(290000)),
    (1, 2, "20240310023059", 100, 1, 8, 1, D(90000), D(90000), D(10000), D(290000)),
    (4, 4, "20241230235959", 101, 2, 8, 1, D(100000), D(100000), D(5000), D(145000)),
    (4, 4, "20241230235959", 101, 2, 8, 1, D(100000), D(100000), D(5000), D(145000)),
]

DIM_DATE_ROWS = [
    (T("2024-02-29 00:00:00"), "20240229000000", 4, "Thursday", "February", 2, 1, 2024),
    (T("2024-03-10 02:30:59.250"), "20240310023059", 7, "Sunday", "March", 3, 1, 2024),
    (T("2024-03-10 02:30:59.750"), "20240310023059", 7, "Sunday", "March", 3, 1, 2024),
    (T("2024-09-04 18:05:00"), "20240904180500", 3, "Wednesday", "September", 9, 3, 2024),
    (T("2024-12-30 23:59:59"), "20241230235959", 1, "Monday", "December", 12, 4, 2024),
]

CHAIN_COUNTS = [9, 8, 7, 6, 4, 7, 6]

LOST_TICKETS = [(3, "productusage"), (5, "showtime"), (6, "movie"), (7, "room"), (8, "cinema"),
                (9, "invoice"), (10, "invoice")]
