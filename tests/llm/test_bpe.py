from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm.bpe import ByteBpe, bpe_round_trip, decode_column, encode_documents, tokenizer_file

PARTS = ["the", " the", "idea", "'s", "'ll", "It", "é", "ß", "ño", "12", "²", "Ⅷ", "½", "一", "ไทย", "🙂", "👩‍💻", " ", "  ", "   ", "\n", "\n\n",
         "\t", "\r\n", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", " ", "​", "　", "_", ".", "...", "#$%", "<|endoftext|>", "\x00", "á", "٣"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def texts():
    rng = random.Random(2)
    yield from [None, "", " ", "  ", "\n ", "a ", "a  ", "a  b", "a   b", " \n b", "\n \nb", "x" * 3000, "ab" * 400 + "é" * 300, "!" * 500]
    for _ in range(1500):
        yield "".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 14)))
    yield "".join(rng.choice("aehinost") for _ in range(20_000))


def test_ids_equal_the_tokenizers_library(library):
    bpe = ByteBpe(tokenizer_file())
    for text in texts():
        expected = library.encode(text or "", add_special_tokens=False).ids
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text)[:200]
        assert bpe.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_remembered_pieces_are_bounded():
    bpe = ByteBpe(tokenizer_file())
    bpe.pieces.most = bpe.words.most = 10
    text = " ".join(f"w{i}" for i in range(200)) + " " + "x" * 100
    assert bpe.encode(text) == ByteBpe(tokenizer_file()).encode_whole(text)
    assert len(bpe.pieces) <= 10 and len(bpe.words) <= 10


def test_round_trip_over_a_table(spark, library):
    rows = [(1, "Hello world, hello  world\n", "x"), (1, "Hello world, hello  world\n", "x"), (2, None, None), (3, "", "y"), (None, "long " * 50_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    source = tokenizer_file()
    decoded = encode_documents(docs).select("doc_id", decode_column("ids", source).alias("t")).collect()
    assert sorted((r.doc_id or 0, r.t) for r in decoded) == sorted((i or 0, t or "") for i, t, _ in rows)
    found = sorted(tuple(r) for r in bpe_round_trip(docs.where("doc_id IS NOT NULL")).collect())
    digest = lambda b: hashlib.sha256(b).hexdigest()
    assert found == sorted((i, len(e := library.encode(t or "", add_special_tokens=False).ids), digest(np.array(e, "<u4").tobytes()), digest((t or "").encode()))
                           for i, t, _ in rows if i)
    assert bpe_round_trip(docs.limit(0)).count() == 0
