"""Strict conversions to warehouse column types.

Each ``strict_*`` expression converts a value to its stored type or fails
the Spark job that evaluates it. Used inside a write, the failure aborts the
write job, so nothing is committed. ``try_cast`` plus ``raise_error`` is
used instead of a plain cast so that no session setting can turn a bad
value into a silent null.

Each ``*_problem`` expression names the problem a value would cause, or is
null, for reporting violations before loading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def utf16_units(col: Column) -> Column:
    """Length in UTF-16 code units, the measure of an ``NVARCHAR(n)`` column."""
    return (F.octet_length(F.encode(col, "UTF-16LE")) / 2).cast("bigint")


def int_problem(col: Column) -> Column:
    """``'out_of_range'`` when ``col`` does not fit a 32-bit signed integer."""
    return F.when(col.isNotNull() & ((col < INT32_MIN) | (col > INT32_MAX)),
                  F.lit("out_of_range"))


def decimal_problem(col: Column, precision: int = 10, scale: int = 2) -> Column:
    """``'out_of_range'`` when ``col`` does not fit ``decimal(precision, scale)``."""
    converted = col.try_cast(f"decimal({precision},{scale})")
    return F.when(col.isNotNull() & converted.isNull(), F.lit("out_of_range"))


def length_problem(col: Column, max_units: int) -> Column:
    """``'too_long'`` when ``col`` has more than ``max_units`` UTF-16 code units."""
    return F.when(col.isNotNull() & (utf16_units(col) > max_units), F.lit("too_long"))


def _fail_when(problem: Column, value: Column, what: str) -> Column:
    return F.when(problem.isNotNull(),
                  F.raise_error(F.concat(F.lit(f"{what}: "), problem, F.lit(" value "),
                                         value.cast("string")))).otherwise(value)


def strict_int(col: Column, what: str) -> Column:
    """``col`` as ``int``, failing on values outside the 32-bit range."""
    return _fail_when(int_problem(col), col, what).cast("int")


def strict_bigint(col: Column, what: str) -> Column:
    """``col`` as ``bigint``, failing on values that do not convert."""
    converted = col.try_cast("bigint")
    problem = F.when(col.isNotNull() & converted.isNull(), F.lit("out_of_range"))
    return _fail_when(problem, col, what).cast("bigint")


def strict_decimal(col: Column, what: str, precision: int = 10, scale: int = 2) -> Column:
    """``col`` as ``decimal(precision, scale)``, failing on overflow."""
    return _fail_when(decimal_problem(col, precision, scale), col, what).cast(
        f"decimal({precision},{scale})")


def strict_text(col: Column, max_units: int, what: str) -> Column:
    """``col`` unchanged, failing when longer than ``max_units`` UTF-16 code units."""
    return _fail_when(length_problem(col, max_units), col, what)


def strict_date(col: Column, what: str) -> Column:
    """A timestamp cut to its calendar date; the value must not be null."""
    return F.when(col.isNull(), F.raise_error(F.lit(f"{what}: null"))).otherwise(col).cast("date")
