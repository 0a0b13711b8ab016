from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from salesmart.llm.byte_tokens import ByteTokens, decode_column, encode_documents, rank_file, token_round_trip

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["the", " the", "idea", "'s", "'ll", "It", "é", "ß", "12", "²", "Ⅷ", "一", "ไทย", "🙂", "👩‍💻", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x1c",
         "\x85", "\xa0", " ", "​", "...", "....", "!!!", "ooo", "ㅋㅋㅋ", "#$%", "<|endoftext|>", "\x00", "́"]


@pytest.fixture(scope="module")
def tokens():
    return ByteTokens(rank_file())


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("expected", pat_str=PATTERN, mergeable_ranks=tokens.ranks, special_tokens={})


def test_ids_and_bytes_equal_the_tiktoken_library(tokens, library):
    rng = random.Random(3)
    texts = ["", " ", "  ", "a ", " a", "a  b", "." * 999, "o" * 77, "x" * 3000, "\n" * 5000 + "a", " " * 50_000]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    for text, ids in zip(texts, tokens.encode_batch(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)[:200]
        assert tokens.decode(ids) == text.encode()


def test_spans_cover_the_characters_that_tokens_share(tokens):
    for text in ("a 👩‍💻 naïve ไทย", "𝔘", "plain words"):
        ids, starts, ends = tokens.encode_with_offsets(text)
        assert starts[0] == 0 and ends[-1] == len(text) and all(a < b for a, b in zip(starts, ends))
        for one, a, b in zip(ids, starts, ends):
            assert tokens.token_bytes[one] in text[a:b].encode()


def test_a_table_with_odd_rows(spark, library):
    rows = [(1, "Hello  world\n", "x"), (1, "Hello  world\n", "x"), (2, None, None), (3, "", "y"), (None, "long é " * 50_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    digest = lambda b: hashlib.sha256(b).hexdigest()
    expected = [(i, len(e := library.encode_ordinary(t or "")), digest(np.array(e, "<u4").tobytes()), digest((t or "").encode())) for i, t, _ in rows]
    assert sorted(map(tuple, token_round_trip(docs).collect()), key=str) == sorted(expected, key=str)
    back = encode_documents(docs).select("doc_id", decode_column("ids").alias("t")).collect()
    assert sorted(map(tuple, back), key=str) == sorted(((i, t or "") for i, t, _ in rows), key=str)
    assert token_round_trip(docs.limit(0)).count() == 0


def test_decoding_half_a_character(spark, tokens):
    (ids,) = tokens.encode_batch(["🙂"])
    half = np.frombuffer(ids, "<u4").tolist()[:1]
    if len(ids) > 4:
        frame = spark.createDataFrame([(half,), (None,)], "ids array<int>")
        assert [r.t for r in frame.select(decode_column("ids").alias("t")).collect()] == ["�", None]


def test_ranks_must_cover_all_bytes():
    with pytest.raises(ValueError):
        ByteTokens("IQ== 0\n")


def test_file_is_found_through_the_folder_variable():
    assert rank_file() == rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
