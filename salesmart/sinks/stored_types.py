"""Stored column types of the five warehouse tables.

A built table is converted to its stored types with :func:`to_stored`
right before it is appended. Every conversion is strict: a text longer than
its ``NVARCHAR`` limit (in UTF-16 code units), an id outside the 32-bit
range or money outside ``decimal(10,2)`` fails the write job, and a failed
job commits nothing. Date keys are stored as ``bigint`` in both the
dimension and the fact: fourteen digits do not fit 32 bits, and the two
columns must join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.checks import (strict_bigint, strict_date, strict_decimal, strict_int,
                                        strict_text)

Convert = Callable[[Column, str], Column]


def _int(col: Column, what: str) -> Column:
    return strict_int(col, what)


def _bigint(col: Column, what: str) -> Column:
    return strict_bigint(col, what)


def _money(col: Column, what: str) -> Column:
    return strict_decimal(col, what, 10, 2)


def _date(col: Column, what: str) -> Column:
    return strict_date(col, what)


def _text(max_units: int) -> Convert:
    def convert(col: Column, what: str) -> Column:
        return strict_text(col, max_units, what).cast("string")
    return convert


# Warehouse table -> (built table key, [(column, conversion to stored type)]).
STORED_TABLES: dict[str, tuple[str, list[tuple[str, Convert]]]] = {
    "DimDate": ("dim_date", [
        ("FullDate", _date),
        ("DateSK", _bigint),
        ("DayNumberOfWeek", _int),
        ("DayNameOfWeek", _text(10)),
        ("MonthName", _text(10)),
        ("MonthNumberOfYear", _int),
        ("CalendarQuarter", _int),
        ("CalendarYear", _int),
    ]),
    "DimMovie": ("dim_movie", [
        ("MovieID_OLTP", _int),
        ("Title", _text(255)),
        ("Genre", _text(100)),
    ]),
    "DimCinema": ("dim_cinema", [
        ("CinemaID_OLTP", _int),
        ("Name", _text(100)),
    ]),
    "DimProduct": ("dim_product", [
        ("ProductID_OLTP", _int),
        ("Name", _text(100)),
    ]),
    "FactSalesRevenue": ("fact_sales_revenue", [
        ("InvoiceID_OLTP", _int),
        ("ItemID_OLTP", _int),
        ("InvoiceDateSK", _bigint),
        ("MovieSK", _int),
        ("CinemaSK", _int),
        ("ProductSK", _int),
        ("QuantitySold", _int),
        ("ItemPrice", _money),
        ("LineRevenue_Gross", _money),
        ("InvoiceTotalDiscount_OLTP", _money),
        ("InvoiceFinalAmount_OLTP", _money),
    ]),
}

DIMENSION_TABLES = ("DimDate", "DimMovie", "DimCinema", "DimProduct")
FACT_TABLE = "FactSalesRevenue"
WAREHOUSE_TABLES = DIMENSION_TABLES + (FACT_TABLE,)

# The column each warehouse table's key sum adds up.
KEY_SUM_COLUMNS = {
    "DimDate": "DateSK",
    "DimMovie": "MovieID_OLTP",
    "DimCinema": "CinemaID_OLTP",
    "DimProduct": "ProductID_OLTP",
    "FactSalesRevenue": "ItemID_OLTP",
}

# The key each table is matched on when runs are merged instead of appended.
MERGE_KEYS = {
    "DimDate": "DateSK",
    "DimMovie": "MovieID_OLTP",
    "DimCinema": "CinemaID_OLTP",
    "DimProduct": "ProductID_OLTP",
    "FactSalesRevenue": "InvoiceID_OLTP",
}


def to_stored(df: DataFrame, table: str) -> DataFrame:
    """``df`` with exactly the stored columns of ``table``, converted strictly."""
    _, columns = STORED_TABLES[table]
    return df.select(*[convert(F.col(name), f"{table}.{name}").alias(name)
                       for name, convert in columns])


# Stored schemas, for reading a table that has not been written yet.
STORED_SCHEMAS = {
    "DimDate": ("FullDate date, DateSK bigint, DayNumberOfWeek int, DayNameOfWeek string, "
                "MonthName string, MonthNumberOfYear int, CalendarQuarter int, CalendarYear int"),
    "DimMovie": "MovieID_OLTP int, Title string, Genre string",
    "DimCinema": "CinemaID_OLTP int, Name string",
    "DimProduct": "ProductID_OLTP int, Name string",
    "FactSalesRevenue": ("InvoiceID_OLTP int, ItemID_OLTP int, InvoiceDateSK bigint, MovieSK int, "
                         "CinemaSK int, ProductSK int, QuantitySold int, ItemPrice decimal(10,2), "
                         "LineRevenue_Gross decimal(10,2), InvoiceTotalDiscount_OLTP decimal(10,2), "
                         "InvoiceFinalAmount_OLTP decimal(10,2)"),
    "DimensionHistory": ("table_name string, oltp_id bigint, name string, genre string, "
                         "from_load int, to_load int"),
}
STORED_SCHEMAS["FactSalesByMonth"] = STORED_SCHEMAS[FACT_TABLE] + ", InvoiceMonth int"


def as_built(stored: DataFrame) -> DataFrame:
    """Stored fact rows with the column types that the fact is built with."""
    types = {"InvoiceDateSK": "string", **dict.fromkeys(
        ("InvoiceID_OLTP", "ItemID_OLTP", "MovieSK", "CinemaSK", "ProductSK"), "bigint")}
    return stored.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in stored.columns])
