"""Conversations as training text, written and read back with Spark expressions only.

A run of turns by one role is written as ``[INST] role [/INST] text [NEXT] text </s>``
and runs follow one another without a gap. Where a role or text holds one of these
marks itself, a backslash is put before it, and reading takes that one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = r"(\[INST\]|\[/INST\]|\[NEXT\]|</s>)"
TRAINED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, MARKS, r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + MARKS, "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    read. Turns are sorted by ``turn``, ties by role and text, a null turn first.
    Neighbours of one role share a run. ``loss_spans`` gives ``start`` (from 0) and
    ``length`` in code points of every assistant text, without the marks around it.
    Null roles and texts count as empty, repeated rows are repeated turns, and rows
    without a ``conv_id`` form one conversation without an id.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turn = F.struct(F.col("turn").alias("turn"), role.alias("role"), text.alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))

    def parts(x: Column, i: Column) -> Column:
        opening = F.concat(F.lit("[INST] "), _escape(x["role"]), F.lit(" [/INST] "))
        mark = (F.when(i == 0, opening).when(F.get("t", i - 1)["role"] == x["role"], F.lit(" [NEXT] "))
                .otherwise(F.concat(F.lit(" </s>"), opening)))
        return F.struct(mark.alias("mark"), _escape(x["text"]).alias("text"), (x["role"] == TRAINED_ROLE).alias("trained"))

    def add(seen: Column, part: Column) -> Column:
        start, length = seen["end"] + F.length(part["mark"]), F.length(part["text"])
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct((start + length).alias("end"),
                        F.when(part["trained"], F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("end"), F.expr("CAST(array() AS array<struct<start: int, length: int>>)").alias("spans"))
    return (grouped.select("conv_id", F.transform("t", parts).alias("p"))
            .select("conv_id",
                    F.concat(F.array_join(F.transform("p", lambda p: F.concat(p["mark"], p["text"])), ""), F.lit(" </s>")).alias("formatted"),
                    F.aggregate("p", none, add)["spans"].alias("loss_spans")))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns and trained text held in rows made by :func:`format_conversations`.

    Returns ``conv_id``, ``turns`` (an array of ``role`` and ``text`` in order),
    ``loss_text`` (all text under the loss spans) and ``formatted_chars``.
    """
    runs = F.filter(F.split("formatted", r" </s>"), lambda run: run != "")

    def turns(run: Column) -> Column:
        halves = F.split(run, r" \[/INST\] ", 2)
        role = _unescape(F.substring(halves[0], F.lit(len("[INST] ") + 1), F.length(halves[0])))
        return F.transform(F.split(halves[1], r" \[NEXT\] "), lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")))

    trained = F.transform("loss_spans", lambda s: _unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.select("conv_id", F.flatten(F.transform(runs, turns)).alias("turns"),
                            F.array_join(trained, "").alias("loss_text"), F.length("formatted").cast("long").alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return digests of what was read.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line
    feed of each turn), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.
    """
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
