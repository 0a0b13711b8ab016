"""Document fingerprints by one-permutation MinHash, with Spark expressions only.

Five-word shingles are hashed once. The top bits of a hash name one of ``BINS``
bins, and each bin keeps its least hash. An empty bin borrows the value of the
first filled one in an order that depends on the bin alone, so that two texts
fill it alike as often as they agree. The low byte of each value is kept, eight to
a long number.
"""

from __future__ import annotations

from functools import reduce

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 128
BIN_BITS = 7
VALUE_BITS = 8
SPACE = r"[\x20\x09-\x0D]+"


def _borrowing_order() -> str:
    """For each bin the order in which it looks for a filled one, as an SQL array."""
    def looked_up(at: int) -> list[int]:
        return sorted(range(BINS), key=lambda other: xxhash.xxh64_intdigest(f"{at} {other}"))
    return "array(" + ", ".join(f"array({', '.join(map(str, looked_up(at)))})" for at in range(BINS)) + ")"


def with_fingerprint(rows: DataFrame, text_col: str, out: str) -> DataFrame:
    """``rows`` with a column ``out``: the fingerprint of a text column as an array of longs.

    Letters are lower-cased and words split at ASCII white space. A text of fewer
    words than a shingle is one shingle; a null text or one without words has an
    empty array. Equal texts have equal fingerprints. A column that is already
    named ``out`` is replaced.
    """
    rest = [F.col(f"`{c}`") for c in rows.columns if c != out]
    inside = (1 << 64 - BIN_BITS) - 1
    ceilings = F.expr("array(" + ", ".join(f"{(b << 64 - BIN_BITS | inside) - (1 << 64 if b >= BINS // 2 else 0)}L".replace(
        "-9223372036854775808L", "(-9223372036854775807L - 1L)") for b in range(BINS)) + ")")
    text = F.btrim(F.lower(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    words = F.when(text != "", F.transform(F.split(text, SPACE), lambda w: F.xxhash64(w)))
    bin_of = lambda value: F.shiftrightunsigned(value, 64 - BIN_BITS)

    def hashed(first: Column, at: Column) -> Column:
        return F.xxhash64(first, *(F.get("_w", at + n) for n in range(1, SHINGLE_WORDS)))

    steps = rows.select("*", words.alias("_w"))
    shingles = (F.when(F.size("_w") >= SHINGLE_WORDS, F.transform(F.slice("_w", F.lit(1), F.size("_w") - (SHINGLE_WORDS - 1)), hashed))
                .when(F.col("_w").isNotNull(), F.array(F.xxhash64("_w"))))
    # A ceiling per bin keeps every bin in the sorted list; where it comes first, the bin is empty.
    steps = steps.select(*rest, F.sort_array(F.concat(shingles, ceilings)).alias("_s"))
    least = F.filter("_s", lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get("_s", i - 1))))
    steps = steps.select(*rest, F.transform(least, lambda x: F.when(x.bitwiseAND(inside) != inside, x.bitwiseAND((1 << VALUE_BITS) - 1))).alias("_v"))
    order = F.expr(_borrowing_order())

    def borrowed(value: Column, at: Column) -> Column:
        filled = F.filter(F.get(order, at), lambda other: F.get("_v", other).isNotNull())
        return F.coalesce(value, F.get("_v", F.get(filled, F.lit(0))))

    steps = steps.select(*rest, F.when(F.exists("_v", lambda v: v.isNull()), F.transform("_v", borrowed)).otherwise(F.col("_v")).alias("_d"))
    each = 64 // VALUE_BITS
    packed = F.transform(F.sequence(F.lit(0), F.lit(BINS - each), F.lit(each)), lambda at: reduce(
        Column.bitwiseOR, (F.shiftleft(F.get("_d", at + n), VALUE_BITS * n) for n in range(each))))
    return steps.select(*rest, F.when(F.size("_d") > 0, packed).otherwise(F.expr("CAST(array() AS array<bigint>)")).alias(out))


def likeness(a: Column, b: Column) -> Column:
    """The share of shingles that two fingerprints' texts have in common, 0 to 1.

    Equal bytes are counted and the share that agrees by chance is taken off. Two
    empty fingerprints are alike, an empty and a filled one are not.
    """
    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for shift in (4, 2, 1):  # gather each byte in its lowest bit
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(0x0101010101010101))

    unlike = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    chance = 2.0 ** -VALUE_BITS
    return (F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double"))
            .otherwise(F.greatest(F.lit(0.0), (1 - unlike / BINS - chance) / (1 - chance))))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hex digits, 16 per long number."""
    return F.array_join(F.transform(fingerprint, lambda part: F.lower(F.lpad(F.hex(part), 16, "0"))), "")
