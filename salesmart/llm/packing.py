"""Packing tokenised documents into training sequences by cutting-stock column generation."""

from __future__ import annotations

import json
import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.bpe import byte_letters, load_bpe, tokenizer_file
from salesmart.llm.tables import cut, rank_within, read_table

SEQUENCE_TOKENS = 1024
GRAIN = 8  # lengths are rounded up to multiples of this when patterns are chosen
END_ID = 0  # id that closes every document
#: How byte-level vocabularies split a text, written so that a match never backs up.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

#: On longer runs of white space the fast encoder takes time by the square of their length, and in the end runs out of stack.
LONG_BLANK = 5_000
LONG_BLANKS = re.compile(rf"\s{{{LONG_BLANK}}}")


@lru_cache(maxsize=2)
def _encoder(source: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of the ``tokenizers`` library for a byte-level BPE file.

    It merges by id, so the file must number its tokens in the order of their merges.
    """
    data, letters = json.loads(source), byte_letters()
    special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
    vocab = {t: i for t, i in data["model"]["vocab"].items() if t not in special}
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in data["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary does not number its tokens in merge order")
    return tiktoken.Encoding("documents", pat_str=SPLIT, special_tokens=special,
                             mergeable_ranks={bytes(letters[c] for c in t): i for t, i in vocab.items()})


def encode(text: str | None, source: str) -> bytes:
    """Token ids of a whole text, each as 4 bytes, low byte first. Null counts as empty."""
    encoder, text = _encoder(source), text or ""
    if len(text) >= LONG_BLANK and LONG_BLANKS.search(text):
        return load_bpe(source).encode(text)
    # As an array: a list of a number object per id takes a quarter of the time.
    return encoder.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


def cut_documents(docs: DataFrame, source: str, size: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Each document's ids and the closing id, cut after every ``size`` ids.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``, one
    row per piece, and with ``keep_ids`` the piece's ``ids`` in binary form.
    """
    fields = "start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids

    @F.pandas_udf(f"array<struct<{fields.replace(' ', ':')}>>".replace(",:", ","))
    def pieces(texts: pd.Series) -> pd.Series:
        end, found = np.array([END_ID], "<u4").tobytes(), []
        for text in texts:
            ids = encode(text, source) + end
            rows = []
            for start in range(0, len(ids), 4 * size):
                piece = ids[start:start + 4 * size]
                rows.append({"start": start // 4, "length": len(piece) // 4, "ids_crc32": zlib.crc32(piece),
                             "doc_tokens": len(ids) // 4} | ({"ids": piece} if keep_ids else {}))
            found.append(rows)
        return pd.Series(found)

    return docs.select("doc_id", F.explode(pieces("text")).alias("p")).select("doc_id", "p.*")


def _best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable choice of items that fits, by dynamic programming over the room used."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        best[space] = best[space - 1]
        fits = sizes <= space
        if fits.any():
            gain = np.where(fits, best[space - np.minimum(sizes, space)] + values, -1)
            at = int(gain.argmax())
            if gain[at] > best[space] + 1e-12:
                best[space], last[space] = gain[at], at
    pattern, space = np.zeros(len(sizes)), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= sizes[last[space]]
    return float(best[room]), pattern


def choose_patterns(counts: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """Which mixes of piece sizes to fill sequences with, and how often.

    ``counts`` says how many pieces of each size there are. A linear program
    covers them with the fewest sequences. It starts with patterns of one size;
    its dual prices value the sizes, and the best-paying pattern joins as a new
    column until none pays. Column counts are rounded down and the few pieces
    left over are filled in by falling size. The result places every piece once.
    """
    sizes = np.array(sorted((s for s, n in counts.items() if n), reverse=True), dtype=np.int64)
    need = np.array([counts[s] for s in sizes], dtype=float)
    m = len(sizes)
    columns, costs = np.diag(room // sizes).astype(float), np.ones(m)
    for _ in range(50 * m):
        amounts = np.linalg.solve(columns, need)
        prices = np.linalg.solve(columns.T, costs)
        spare = int(prices.argmin()) if m else 0
        if prices[spare] < -1e-9:  # more pieces than needed of this size do no harm
            enter, cost = -np.eye(m)[spare], 0.0
        else:
            value, enter = _best_pattern(prices, sizes, room)
            cost = 1.0
            if value <= 1 + 1e-9:
                break
        change = np.linalg.solve(columns, enter)
        ratio = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        leave = int(ratio.argmin())
        columns[:, leave], costs[leave] = enter, cost
    left, chosen = need.astype(np.int64), []

    def take(pattern: np.ndarray, most: int | None = None) -> None:
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        times = times if most is None else min(times, most)
        if times > 0:
            left[:] -= times * pattern
            chosen.append((times, {int(s): int(n) for s, n in zip(sizes[used], pattern[used])}))

    if m:
        amounts = np.linalg.solve(columns, need)
        for at in np.argsort(-amounts):
            if costs[at] and amounts[at] >= 1:
                take(columns[:, at].round().astype(np.int64), int(amounts[at] + 1e-6))
    while left.any():
        pattern, space = np.zeros(m, np.int64), room
        for at, size in enumerate(sizes):
            pattern[at] = min(left[at], space // size)
            space -= pattern[at] * size
        take(pattern)
    return chosen


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and ``offset`` for every row.

    ``pieces`` has a ``length`` of 1 to ``size`` ids. The driver sees one count per
    rounded length and picks patterns (:func:`choose_patterns`). Pieces ranked
    within their length then take the places their patterns offer, which is
    arithmetic on the rank. Offsets are gapless from 0 within a sequence.
    """
    grain = max(1, GRAIN * size // SEQUENCE_TOKENS)
    sized = cut(pieces.withColumn("_size", F.ceil(F.col("length") / grain).cast("int")))
    counts = {r["_size"]: r["count"] for r in sized.groupBy("_size").count().collect()}
    places, given, first = [], dict.fromkeys(counts, 0), 0
    for times, pattern in choose_patterns(counts, size // grain):
        for item, n in pattern.items():
            places.append((item, given[item], given[item] + times * n, n, first))
            given[item] += times * n
        first += times
    spark = pieces.sparkSession
    table = spark.createDataFrame(places, "_size int, _from long, _to long, _each int, _first long")
    ranked = rank_within(sized, "_size", list(order)).alias("r")
    placed = (ranked.join(F.broadcast(table).alias("t"), F.expr("r._size = t._size AND rank >= _from AND rank < _to"))
              .withColumn("sequence_id", F.expr("_first + (rank - _from) DIV _each")))
    row = Window.partitionBy("sequence_id").orderBy(F.desc("r._size"), "rank")
    return placed.withColumn("offset", F.sum("length").over(row.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).select(
        *(F.col(f"r.{c}") for c in pieces.columns), "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE_TOKENS,
                   keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document tokenised, cut and packed into sequences of at most ``size`` ids.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``, and with ``keep_ids`` the piece's
    ``ids``. Documents longer than a sequence are cut into full sequences and a
    rest. A null or empty text is its closing id alone; repeated rows are packed
    each. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = cut_documents(texts, tokenizer_file(tokenizer_path), size, keep_ids)
    return pack_pieces(pieces, size, ("doc_id", "start", "ids_crc32", "doc_tokens"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`pack_documents` of the whole ``documents`` table."""
    return pack_documents(read_table(spark, folder, "documents"))
