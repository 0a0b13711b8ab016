"""Calendar expressions over zone-less timestamps.

Every expression here reads the wall-clock fields of a ``timestamp_ntz``
value directly (``year``, ``hour``, ``weekday`` ...), so results do not
depend on ``spark.sql.session.timeZone``. ``date_format`` is avoided on
purpose: it renders through the session zone and would shift keys that fall
into a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Full English day names, Monday first (ISO weekday order).
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Full English month names, January first.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")


def require_not_null(col: Column, message: str) -> Column:
    """Pass ``col`` through, failing the Spark job on the first null."""
    return F.when(col.isNull(), F.raise_error(F.lit(message))).otherwise(col)


def timestamp_column(df: DataFrame, name: str, fmt: str | None = None) -> Column:
    """``df[name]`` as ``timestamp_ntz``, whatever type it is stored as.

    Timestamps and dates are converted directly. Text is parsed strictly,
    with ``fmt`` if given and ISO forms otherwise, and a non-null value that
    does not parse fails the job instead of turning into a null.
    """
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return col
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return col.cast("timestamp_ntz")
    if isinstance(dtype, T.StringType):
        if fmt is None:
            parsed = col.try_cast("timestamp_ntz")
        else:
            # The zoned parse only finds junk; its value would depend on the session's zone.
            parsed = F.when(F.try_to_timestamp(col, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(col, F.lit(fmt)))
        return F.when(col.isNotNull() & parsed.isNull(),
                      F.raise_error(F.concat(F.lit(f"unparsable {name}: "), col))
                      ).otherwise(parsed)
    raise TypeError(f"{name} has type {dtype.simpleString()}, expected a timestamp, date or string")


def date_key_number(ts: Column) -> Column:
    """The ``yyyyMMddHHmmss`` digits of ``ts`` as a bigint; fractions are dropped."""
    return (F.year(ts).cast("bigint") * 10_000_000_000
            + F.month(ts).cast("bigint") * 100_000_000
            + F.dayofmonth(ts).cast("bigint") * 1_000_000
            + F.hour(ts).cast("bigint") * 10_000
            + F.minute(ts).cast("bigint") * 100
            + F.second(ts).cast("bigint"))


def date_key(ts: Column) -> Column:
    """The date key as text: the digits of :func:`date_key_number`."""
    return date_key_number(ts).cast("string")


def iso_weekday(ts: Column) -> Column:
    """Day of week, Monday = 1 ... Sunday = 7."""
    return (F.weekday(ts) + 1).cast("int")


def day_name(ts: Column) -> Column:
    """Full English day name."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.weekday(ts) + 1)


def month_name(ts: Column) -> Column:
    """Full English month name."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(ts))


def calendar_columns(ts: Column) -> list[Column]:
    """The calendar attributes of the date dimension, derived from ``ts``."""
    return [
        iso_weekday(ts).alias("DayNumberOfWeek"),
        day_name(ts).alias("DayNameOfWeek"),
        month_name(ts).alias("MonthName"),
        F.month(ts).cast("int").alias("MonthNumberOfYear"),
        F.quarter(ts).cast("int").alias("CalendarQuarter"),
        F.year(ts).cast("int").alias("CalendarYear"),
    ]
