"""Ranked word search over whole tables by bit-sliced signatures and exact rescoring."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import cut, read_table
from salesmart.operators.joins import broadcast_if_small
from salesmart.session import new_run_dir

#: ASCII characters that are no letter or digit end a term; all others belong to it.
TERM_ENDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: A signature tells these numbers of occurrences apart; a count in between is taken for the highest it could be.
COUNT_STEPS = np.array([1, 2, 3, 4, 5, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 1024, 4096, 1 << 20])
PROBES = 5  # bits set for an entry
BITS_PER_ENTRY = 16
BLOCK_BITS = 1 << 24  # bits of one block of signatures
BLOCK_DOCS = 2048
FIRST_LOOK = 5  # times as many documents as wanted are scored to find the floor
QUERY_TERMS = 20_000  # terms of the queries that are searched for at a time
FULL = 1_000_000  # a term's score never reaches this times its weight

INDEX_FIELDS = "doc_ids array<long>, lengths array<long>, width int, slices binary"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text in order: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().translate(TERM_ENDS).split()


def _places(hashes: np.ndarray, step: int, width: int) -> np.ndarray:
    """The ``PROBES`` bits, one row each, that stand for "at least the ``step``-th count" of some terms."""
    first = (hashes + np.uint64(2 * step + 1)) * np.uint64(0x9E3779B97F4A7C15)
    second = (first ^ first >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1)
    probes = np.arange(PROBES, dtype=np.uint64)[:, None]
    return ((first + probes * second) >> np.uint64(40) & np.uint64(width - 1)).astype(np.int64)


def _slices(entries: list[tuple[np.ndarray, np.ndarray]], width: int) -> bytes:
    """Signatures of a block turned into slices: row b holds bit b of every document, eight documents to a byte."""
    bits = np.zeros((width, -(-len(entries) // 8) * 8), bool)
    hashes, counts = (np.concatenate(side) for side in zip(*entries))
    owner = np.repeat(np.arange(len(entries)), [len(h) for h, _ in entries])
    for step, least in enumerate(COUNT_STEPS):
        held = counts >= least
        if not held.any():
            break
        bits[_places(hashes[held], step, width), owner[held]] = True
    return np.packbits(bits, axis=1).tobytes()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Signatures of all documents, saved in the shared folder as blocks of bit slices.

    A document's signature is a Bloom filter of its terms and of how often each occurs.
    Documents with a like number of entries share a block, whose filters are as wide as
    they need, so that a text of any length gives few false alarms. Documents without
    an id or without a term are left out.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = defaultdict(list)

        def block(width: int) -> tuple:
            ids, lengths, entries = zip(*waiting.pop(width))
            return list(ids), list(lengths), width, _slices(list(entries), width)

        for batch in batches:
            blocks = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = Counter(terms_of(text))
                if not found:
                    continue
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
                counts = np.fromiter(found.values(), np.int64, len(found))
                entries = int(np.searchsorted(COUNT_STEPS, counts, "right").sum())
                width = BITS_PER_ENTRY << max(4, (entries - 1).bit_length())
                waiting[width].append((doc_id, int(counts.sum()), (hashes, counts)))
                if len(waiting[width]) >= min(BLOCK_DOCS, max(8, BLOCK_BITS // width)):
                    blocks.append(block(width))
            yield pd.DataFrame(blocks, columns=["doc_ids", "lengths", "width", "slices"])
        yield pd.DataFrame([block(width) for width in list(waiting)], columns=["doc_ids", "lengths", "width", "slices"])

    path = new_run_dir(docs.sparkSession, "search-index")
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
     .mapInPandas(build, INDEX_FIELDS).write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


def term_statistics(docs: DataFrame, wanted: set[bytes], text_col: str = "text") -> tuple[int, int, dict[bytes, int]]:
    """Over all documents: how many have a term, how many terms they have, and how many hold each wanted term."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders, filled, total = Counter(), 0, 0
        for batch in batches:
            for terms in map(terms_of, batch["text"]):
                holders.update(wanted.intersection(terms))
                filled, total = filled + bool(terms), total + len(terms)
        yield pd.DataFrame({"term": [b"", b" ", *holders], "n": [filled, total, *holders.values()]})

    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {bytes(r["term"]): r["n"] for r in counts.toLocalIterator()}  # a row per wanted term
    return found.pop(b"", 0), found.pop(b" ", 0), found


@dataclass
class Queries:
    """A bounded set of queries with the weights of their terms."""

    terms: list[set[bytes]]  # of each query
    weight: dict[bytes, int]
    filled: int  # documents that have a term
    total: int  # terms of all documents

    def norm(self, length: int) -> int:
        """How long a document is against the average, which counts 100."""
        return 50 + 50 * length * self.filled // max(1, self.total)

    def scores(self, text: str | None, chosen: list[int]) -> list[dict[str, int]]:
        """The exact scores of a whole text for some queries."""
        terms = terms_of(text)
        counts, scale = Counter(t for t in terms if t in self.weight), 20 * self.norm(len(terms))
        worth = {t: self.weight[t] * (1000 * FULL * n // (1000 * n + scale)) for t, n in counts.items()}
        return [{"query": q, "score": sum(worth[t] for t in self.terms[q] & worth.keys())} for q in chosen]


def _bounds(queries: Queries, rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every block the ids and an upper bound of each query's score (rows) for each document (columns).

    The slices of a term's bits are combined into one bitmap of the documents that seem
    to hold it that often. Each bitmap adds what the higher count is worth at most, given
    the document's length, times the term's weight.
    """
    names = sorted(queries.weight)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))
    at = {t: i for i, t in enumerate(names)}
    weights = np.zeros((len(queries.terms), len(names)))
    for query, terms in enumerate(queries.terms):
        for term in terms:
            weights[query, at[term]] = queries.weight[term]
    for ids, lengths, width, slices in rows.itertuples(index=False):
        slices = np.frombuffer(slices, np.uint8).reshape(width, -1)
        scale = np.array([20 * queries.norm(int(n)) for n in lengths])
        held, worth = np.arange(len(names)), np.zeros((len(names), len(ids)), np.int32)
        for step in range(len(COUNT_STEPS)):
            places = _places(hashes[held], step, width)
            seen = reduce(np.bitwise_and, (slices[row] for row in places))
            some = seen.any(axis=1)
            held, seen = held[some], seen[some]
            if not len(held):
                break
            most = COUNT_STEPS[step + 1] - 1 if step + 1 < len(COUNT_STEPS) else None
            gain = np.full(len(ids), FULL) if most is None else 1000 * FULL * most // (1000 * most + scale)
            seen = np.unpackbits(seen, axis=1, count=len(ids)).astype(bool)
            worth[held] = np.where(seen, gain, worth[held])
        used = worth.any(axis=1)
        yield np.asarray(ids), (weights[:, used] @ worth[used].astype(float)).astype(np.int64)


def _best(found: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` highest scores of every query, equal scores by ascending id."""
    found = found.sort_values(["query", "score", "doc_id"], ascending=[True, False, True])
    return found[found.groupby("query").cumcount() < most]


def _highest_bounds(index: DataFrame, queries: Queries, most: int) -> DataFrame:
    """The documents with the highest upper bounds for each query: ``query``, ``doc_id``, ``score``."""
    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"query": np.array([], np.int64), "doc_id": np.array([], np.int64), "score": np.array([], np.int64)})
        least = np.ones((len(queries.terms), 1), np.int64)
        for batch in batches:
            for ids, bounds in _bounds(queries, batch):
                query, column = np.nonzero(bounds >= least)
                best = _best(pd.concat([best, pd.DataFrame({"query": query, "doc_id": ids[column], "score": bounds[query, column]})]), most)
                full = best.groupby("query")["score"].agg(["size", "min"])
                full = full[full["size"] == most]
                least[full.index, 0] = full["min"]
        yield best

    return _top(index.mapInPandas(highest, "query long, doc_id long, score long"), most)


def _top(scores: DataFrame, most: int) -> DataFrame:
    row = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(row)).where(F.col("rank") <= most)


def _not_excluded(index: DataFrame, queries: Queries, floor: dict[int, tuple[int, int]]) -> DataFrame:
    """All documents whose upper bound does not prove that they rank behind ``floor``, as ``query``, ``doc_id``."""
    def survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score, last = (np.array([floor.get(q, (1, np.iinfo(np.int64).max))[side] for q in range(len(queries.terms))])[:, None] for side in (0, 1))
        for batch in batches:
            for ids, bounds in _bounds(queries, batch):
                query, column = np.nonzero((bounds > score) | (bounds == score) & (ids[None] <= last))
                yield pd.DataFrame({"query": query, "doc_id": ids[column]})

    return index.mapInPandas(survivors, "query long, doc_id long")


def _rescore(docs: DataFrame, pairs: DataFrame, queries: Queries) -> DataFrame:
    """Exact positive scores of (query, document) pairs: ``query``, ``doc_id``, ``score``."""
    @F.pandas_udf("array<struct<query:long, score:long>>")
    def scores(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        return pd.Series([*map(queries.scores, texts, wanted)])

    wanted = pairs.groupBy("doc_id").agg(F.collect_set("query").alias("wanted"))  # no more entries than queries
    return (docs.join(broadcast_if_small(wanted, size_of=pairs), "doc_id")
            .select("doc_id", F.explode(scores("text", "wanted")).alias("s")).select("s.query", "doc_id", "s.score").where("score > 0"))


def _blocks(queries: DataFrame) -> Iterator[tuple[list, list[set[bytes]]]]:
    """The queries' ids and terms, so many at a time that their terms stay below ``QUERY_TERMS``."""
    ids, terms, held = [], [], 0
    for item_id, texts in queries.groupBy("item_id").agg(F.collect_list("text")).orderBy("item_id").toLocalIterator():
        ids.append(item_id)
        terms.append({t for text in texts for t in terms_of(text)})
        held += len(terms[-1])
        if held >= QUERY_TERMS:
            yield ids, terms
            ids, terms, held = [], [], 0
    if ids:
        yield ids, terms


def ranked_search(docs: DataFrame, queries: DataFrame, most: int = 50, index: DataFrame | None = None) -> DataFrame:
    """The ``most`` best documents for every query, by how often they hold its rarer terms.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other
    columns are not read. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``;
    equal scores are ranked by ascending id, and only scores above 0 are returned.
    ``index`` is what :func:`build_index` made of the same documents; it can be kept for
    later searches and is built anew by default.

    Upper bounds come from the index alone. The documents with the highest ones are scored
    exactly, and the last of the best ``most`` sets the floor: a document whose bound lies
    below it cannot be among the results. All others are scored exactly from their whole
    text. Nothing else is left out, so the result equals scoring every document.

    Null texts have no terms. Queries that share an id count as one with the terms of all.
    Documents without an id count in the statistics but cannot be results. Repeated
    documents are ranked each; rows that share an id and differ are all scored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = build_index(docs) if index is None else index
    results = []
    for ids, terms in _blocks(queries.select("item_id", "text")):
        every = set().union(*terms)
        filled, total, holders = term_statistics(docs, every)
        weight = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * holders.get(t, 0) + 1))) for t in every}
        asked = Queries(terms, weight, filled, total)
        first = _top(_rescore(docs, cut(_highest_bounds(index, asked, FIRST_LOOK * most).select("query", "doc_id")), asked), most)
        floor = {r["query"]: (r["score"], r["doc_id"]) for r in first.where(F.col("rank") == most).collect()}  # a row per query
        best = _top(_rescore(docs, cut(_not_excluded(index, asked, floor)), asked), most)
        names = spark.createDataFrame([(n, i) for n, i in enumerate(ids)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        results.append(cut(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")))  # names: a row per query of the block
    if not results:
        return queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.union, results)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`ranked_search` of the whole ``documents`` table for every ``benchmark`` item."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
