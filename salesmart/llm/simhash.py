"""Near-duplicate documents by SimHash fingerprints and ball hashing."""

from __future__ import annotations

import math
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.tables import cut, read_table

HASH_SEED = 42
BUCKET_ROWS = 4096  # fingerprints of one bucket that a task compares on average
VARIANTS_AT_ONCE = 1 << 20  # variants held in memory at a time


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of one text's word shingles, as an unsigned number.

    A-Z are lower-cased and words split at ASCII white space. A bit is set if it
    is set in over half the shingle hashes, repeats counted. A text with fewer
    words than a shingle counts as one shingle; without a word the value is zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends)]
    spans = zip(starts, ends[shingle_words - 1:]) if len(words) >= shingle_words else [(0, len(joined))]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans]), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 15):
        counts += np.unpackbits(hashes[i:i + (1 << 15)], axis=1).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprint_column(text, shingle_words: int = 4):
    """A long column holding the bits of :func:`fingerprint` for a text column."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts)).view(np.int64))
    return simhash(text)


def _digits(prints):
    return F.lower(F.lpad(F.hex(prints), 16, "0"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(bits: list[int], most: int) -> list[tuple[int, int]]:
    """Every mask over at most ``most`` of these bit positions, with its number of bits."""
    return [(sum(1 << b for b in chosen), n) for n in range(most + 1) for chosen in combinations(bits, n)]


def _collisions(prints: np.ndarray, left: np.ndarray, free: list[int], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Index pairs whose variants over the ``free`` bits coincide.

    ``left`` holds how many bits each fingerprint may still flip. Where all
    variants would not fit in memory, one more bit is fixed to 0 and to 1 in
    turn, which cuts the variants in two without losing any.
    """
    if len(prints) < 2:
        return []
    if free and sum(math.comb(len(free), n) * int((left >= n).sum()) for n in range(most + 1)) > VARIANTS_AT_ONCE:
        bit, found = np.uint64(1 << free[0]), []
        for value in (np.uint64(0), bit):
            cost = left - ((prints & bit) != value)
            at = np.flatnonzero(cost >= 0)
            found += [(at[a], at[b]) for a, b in _collisions(prints[at] & ~bit | value, cost[at], free[1:], most)]
        return found
    variants, owners = [], []
    for n in range(most + 1):
        at = np.flatnonzero(left >= n)
        masks = np.array([m for m, k in _flips(free, n) if k == n], np.uint64)
        variants.append((prints[at, None] ^ masks).ravel())
        owners.append(np.repeat(at, len(masks)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    ordered = np.sort(variants)
    shared = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(shared):
        return []
    low = np.uint64((1 << 22) - 1)
    mix = lambda v: (v ^ v >> np.uint64(22) ^ v >> np.uint64(44)) & low
    maybe = np.zeros(1 << 22, bool)
    maybe[mix(shared)] = True
    at = np.flatnonzero(maybe[mix(variants)])
    order = at[np.lexsort((owners[at], variants[at]))]
    variants, owners = variants[order], owners[order]
    first = np.r_[True, variants[1:] != variants[:-1]]
    centre = owners[first][np.cumsum(first) - 1]
    linked = np.unique(np.stack([owners, centre])[:, owners != centre], axis=1)
    return [(linked[0], linked[1])]


def _bucket_links(most: int, order: list[int], fixed: int):
    """A function for one bucket: every fingerprint with the first of its group there."""
    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        prints, nodes = rows["fp"].to_numpy().view(np.uint64), rows["node"].to_numpy()
        free = order[fixed + int(key[1]):]
        inside = np.uint64(sum(1 << b for b in free))
        pairs = _collisions(prints & inside, most - rows["cost"].to_numpy(), free, most)
        label = np.arange(len(rows))
        if pairs:
            a, b = (np.concatenate(side) for side in zip(*pairs))
            while True:
                low, before = np.minimum(label[a], label[b]), label.copy()
                np.minimum.at(label, a, low)
                np.minimum.at(label, b, low)
                label = label[label]
                if (label == before).all():
                    break
        own = label != np.arange(len(rows))
        return pd.DataFrame({"a": nodes[own], "b": nodes[label[own]]})
    return links


def link_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links between fingerprints that differ in at most ``max_distance`` bits (an even number).

    ``prints`` has distinct long values ``fp`` and a long ``node`` naming each.
    Returns pairs ``a``, ``b`` of nodes that connect all such fingerprints; a
    group of close fingerprints is joined through its smallest node and not by
    all its pairs.

    Two fingerprints are this close exactly if some 64-bit value lies within half
    the distance of both. So every fingerprint stands for all variants within half
    the distance, and equal variants are a verified link. The variants are dealt
    to buckets by their most even bits, and a fingerprint is sent once to every
    bucket that holds any of its variants; they are written out there. Buckets
    that hold many fingerprints are divided by further bits.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even and not negative")
    most = max_distance // 2
    bits = [F.sum(F.expr(f"shiftrightunsigned(fp, {b}) & 1")).alias(f"b{b}") for b in range(64)]
    total, *ones = prints.agg(F.count("*"), *bits).first()
    if not total:
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b"))
    order = sorted(range(64), key=lambda b: (abs(2 * ones[b] - total), b))
    fixed = min(40, max(0, math.ceil(math.log2(total / BUCKET_ROWS))))
    extra = 16
    masks = [_signed(sum(1 << b for b in order[:fixed + n])) for n in range(extra + 1)]

    def flips(bits: list[int]) -> str:
        return "array(" + ", ".join(f"struct({_signed(m)}L AS flip, {n} AS cost)" for m, n in _flips(bits, most)) + ")"

    sent = (prints.select("fp", "node", F.explode(F.expr(flips(order[:fixed]))).alias("f"))
            .select("fp", "node", "f.cost", F.expr(f"(fp ^ f.flip) & {masks[0]}L").alias("bucket")))
    full = (prints.groupBy(F.expr(f"fp & {masks[0]}L").alias("bucket")).count()
            .where(F.col("count") > 4 * BUCKET_ROWS)
            .select("bucket", F.least(F.lit(extra), F.ceil(F.log2(F.col("count") / BUCKET_ROWS))).cast("int").alias("more")))
    if full.isEmpty():
        sent = sent.withColumn("more", F.lit(0))
    else:
        finer = ", ".join(flips(order[fixed:fixed + n]) for n in range(extra + 1))
        sent = (sent.join(full, "bucket", "left").withColumn("more", F.coalesce("more", F.lit(0)))
                .withColumn("f", F.explode(F.expr(f"element_at(array({finer}), more + 1)")))
                .where(F.col("cost") + F.col("f.cost") <= most)
                .select("fp", "node", (F.col("cost") + F.col("f.cost")).alias("cost"), "more",
                        F.expr(f"bucket | ((fp ^ f.flip) & element_at(array({', '.join(f'{m}L' for m in masks)}), more + 1) & {_signed(~sum(1 << b for b in order[:fixed]) & (1 << 64) - 1)}L)").alias("bucket")))
    return sent.groupBy("bucket", "more").applyInPandas(_bucket_links(most, order, fixed), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that the document reaches over links of at most ``max_distance``
    differing bits. Null and empty texts have fingerprint zero and link like any
    other. Repeated rows stay repeated. A document without an id joins the group
    of its fingerprint but links no groups; its group is null if nobody there has
    an id. Other columns of ``docs`` are not read.
    """
    prints = cut(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                             fingerprint_column(F.col(text_col), shingle_words).alias("fp")))
    nodes = cut(prints.groupBy("fp").agg(F.min("doc_id").alias("node")))
    groups = connected_components(link_fingerprints(nodes.where("node IS NOT NULL"), max_distance))
    named = (nodes.join(groups, "node", "left")
             .select("fp", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fp").select(
        "doc_id", _digits(F.col("fp")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One document of every group of near duplicates, with all its columns.

    The document with the smallest id stays. Rows that share an id count as one
    document, of which one row stays. A text that only documents without an id
    have stays once.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    alone = groups.where("component_id IS NULL").select("fingerprint").distinct()
    unnamed = (docs.where("doc_id IS NULL").select(F.struct("*").alias("row"), _digits(fingerprint_column(F.col("text"), shingle_words)).alias("fingerprint"))
               .join(alone, "fingerprint", "left_semi").dropDuplicates(["fingerprint"]).select("row.*"))
    return named.unionByName(unnamed)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`near_duplicates` of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
