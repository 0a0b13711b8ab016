"""Typed invoice rows from an export whose values are text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: yyyy-MM-dd, alone or followed by T or a space and HH:mm:ss with up to six fraction digits.
DATE_TEXT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
#: An amount that fits decimal(10,2).
AMOUNT_TEXT = r"\A-?[0-9]{1,8}(\.[0-9]{1,2})?\z"


def _timestamp(name: str) -> Column:
    text = F.trim(name)
    return F.when(text.rlike(DATE_TEXT), text.try_cast("timestamp_ntz"))


def _amount(name: str) -> Column:
    text = F.trim(name)
    return F.when(text.rlike(AMOUNT_TEXT), text.try_cast("decimal(10,2)"))


def _amount_readable(name: str) -> Column:
    return F.coalesce(F.trim(name), F.lit("")).rlike(AMOUNT_TEXT + r"|\A\z")


def split_text_invoices(exported: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``exported`` as typed invoice rows, and the rows that cannot be read, unchanged.

    Spaces around the date and the amounts are ignored. A missing or blank amount
    is null; a missing date cannot be read. Every row is in exactly one result.
    """
    readable = (_timestamp("createDate").isNotNull() & _amount_readable("totalDiscount")
                & _amount_readable("totalAmount"))
    typed = exported.where(readable).select(
        F.col("id").cast("bigint").alias("id"), _timestamp("createDate").alias("createDate"),
        _amount("totalDiscount").alias("totalDiscount"), _amount("totalAmount").alias("totalAmount"), "paymentMethod")
    return typed, exported.where(~readable)
