from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from salesmart.llm import packing, tables
from salesmart.llm.bpe import tokenizer_file
from salesmart.llm.packing import choose_patterns, pack_documents, pack_pieces


def test_patterns_place_every_piece_with_little_waste():
    rng = random.Random(6)
    for room, sizes in ((128, range(1, 129)), (10, (3, 4, 7)), (128, (1,)), (128, (128,))):
        counts = {s: rng.randrange(0, 900) for s in sizes}
        used = defaultdict(int)
        for times, pattern in choose_patterns(counts, room):
            assert sum(s * n for s, n in pattern.items()) <= room
            for s, n in pattern.items():
                used[s] += times * n
        assert dict(used) == {s: n for s, n in counts.items() if n}
    counts = {s: rng.randrange(200, 900) for s in range(1, 129)}
    bins = sum(t for t, _ in choose_patterns(counts, 128))
    assert bins <= 1.01 * sum(s * n for s, n in counts.items()) / 128
    assert choose_patterns({}, 128) == []


def check_layout(rows, size):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return len(sequences)


def test_ids_equal_the_tokenizers_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng, source = random.Random(2), tokenizer_file()
    parts = ["the", " the", "'s", "'ll", "'S", "It", "é", "12", "²", "Ⅷ", "一", "🙂", " ", "  ", "   ", "\n", "\n\n", "\t", "\r\n",
             "\x1c", "\x85", "\xa0", "\u2028", "\u3000", "_", "...", "<|endoftext|>", "\x00", "a\u0301"]
    texts = ["", " ", "x" * 5000] + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(1500)]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packing.encode(text, source), "<u4").tolist() == expected, repr(text)[:200]


def test_encoding_makes_no_number_object_per_id():
    source, text = tokenizer_file(), "one two, three\n" * 50_000
    packing.encode("", source)  # loads the vocabulary
    tracemalloc.start()
    try:
        ids = packing.encode(text, source)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 3 * len(ids)


def test_pieces_rebuild_the_documents(spark, monkeypatch):
    monkeypatch.setattr(tables, "RANK_ROWS", 20)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["one", "two", "three,", "vier", "x\ny", "<|endoftext|>", " "]) for _ in range(rng.choice([0, 3, 40, 900, 2500])))
             for _ in range(80)] + [None, "", "word " * 60_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 AS length", "'x' AS ids", "1 AS _size")
    rows = pack_documents(docs, keep_ids=True).collect()
    parts = defaultdict(dict)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        parts[r.doc_id][r.start] = r
    for i, text in enumerate(texts):
        ids = [n for start in sorted(parts[i]) for n in np.frombuffer(parts[i][start].ids, "<u4").tolist()]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert {r.doc_tokens for r in parts[i].values()} == {len(ids)}
    check_layout(rows, 1024)


def test_equal_rows_and_short_sequences(spark):
    rows = [(1, 0, 5), (1, 0, 5), (1, 0, 5), (None, 0, 3), (None, None, 3), (2, 0, 8)]
    packed = pack_pieces(spark.createDataFrame(rows, "doc_id long, start long, length long"), 8).collect()
    assert sorted(r.length for r in packed) == sorted(r[2] for r in rows)
    assert check_layout(packed, 8) == 4
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_long_white_space_keeps_the_ids_of_the_tokenizers_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    source = tokenizer_file()
    for text in (" " * 2_000_000 + "end", "a\n" + "\n" * 2_000_000 + "b c", "x" + " \n" * 1_000_000, "\t" * 5_000 + "z" + " " * 4_999 + "y"):
        ids = np.frombuffer(packing.encode(text, source), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
