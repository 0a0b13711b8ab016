"""Byte-level tokens from a file of ranks: ids with character offsets, and texts back from ids."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from salesmart.llm.bpe import byte_letters
from salesmart.llm.tables import read_table

#: A blank between two other characters opens a new word in the split pattern,
#: so that a text can be cut there without changing its tokens.
WORD_BLANK = re.compile(r"(?<!\s) (?!\s)")
MOST_WORDS = 300_000  # words remembered by one worker
LONGEST_WORD = 64  # longer words are encoded anew each time
TEXTS_AT_ONCE = 256


class ByteTokens:
    """Encoder and decoder for one file of ranks, given as its text.

    Every line holds a token's bytes in base 64 and its rank, which is also its id.
    The tokenizers library works on characters, so each byte is written as the
    printable letter that stands for it. Of all pairs of neighbours the one that
    forms the token of least rank is merged first, however that token is divided;
    so every division of a token into two others is a merge.
    """

    def __init__(self, source: str):
        lines = (line.split() for line in source.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([b]) not in self.ranks for b in range(256)):
            raise ValueError("the file lacks a rank for some single byte")
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        letter = {byte: c for c, byte in byte_letters().items()}
        written = {token: "".join(map(letter.__getitem__, token)) for token in self.ranks}
        merges = [(written[token[:at]], written[token[at:]]) for _, token in sorted(self.token_bytes.items())
                  for at in range(1, len(token)) if token[:at] in self.ranks and token[at:] in self.ranks]
        self.library = Tokenizer(models.BPE(vocab={written[t]: r for t, r in self.ranks.items()}, merges=merges, ignore_merges=True))
        self.library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.known: dict[str, bytes] = {}  # ids of words with a blank before them

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text, each id as 4 bytes, low byte first. Null counts as empty.

        Texts are cut into words and the library gets every word once; ids of short
        words are remembered between batches, up to a bound.
        """
        cut = [WORD_BLANK.split(text or "") for text in texts]
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        new = list(set().union(*(words[1:] for words in cut)).difference(self.known))
        self.known.update(zip(new, self._library_ids([" " + word for word in new])))
        firsts = self._library_ids([words[0] for words in cut])
        ids = [first + b"".join(map(self.known.__getitem__, words[1:])) for first, words in zip(firsts, cut)]
        for word in new:
            if len(word) > LONGEST_WORD:
                del self.known[word]
        return ids

    def _library_ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_with_offsets(self, text: str | None) -> tuple[list[int], list[int], list[int]]:
        """Ids of one text, and the first and last-but-one character that each id touches.

        A token may hold only some bytes of a character; its span is then the whole
        character, and the tokens that share the character share the span.
        """
        found = self.library.encode(text or "", add_special_tokens=False)
        return found.ids, [a for a, _ in found.offsets], [b for _, b in found.offsets]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that encoded ids stand for; characters split between tokens are whole again."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load_tokens(source: str) -> ByteTokens:
    """The encoder for a file's text, kept for later tasks of a worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return ByteTokens(source)


def rank_file(path: str | None = None) -> str:
    """The text of a file of ranks, by default the multilingual one in ``TOKENIZER_DIR``.

    It is read where the job is planned and travels with the tasks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def _encode_in_parts(tokens: ByteTokens, texts: pd.Series):
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        yield from tokens.encode_batch(texts.iloc[start:start + TEXTS_AT_ONCE].tolist())


def encode_documents(docs: DataFrame, rank_path: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` with ``ids``, ``starts`` and ``ends``: every token and its span of characters.

    Spans count code points from 0, the end not included. Null and empty texts have
    empty arrays; repeated rows stay repeated. Other columns of ``docs`` are not read.
    """
    source = rank_file(rank_path)

    @F.pandas_udf("ids array<int>, starts array<int>, ends array<int>")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(load_tokens(source).encode_with_offsets, texts), columns=["ids", "starts", "ends"])

    return docs.select(F.col(id_col).alias("doc_id"), encoded(F.col(text_col)).alias("e")).select("doc_id", "e.*")


def decode_column(ids, rank_path: str | None = None):
    """A string column: the texts of a column of id arrays, null for null.

    Bytes are joined before they are read as characters. Where the ids begin or end
    inside a character, a replacement character stands for its loose bytes.
    """
    source = rank_file(rank_path)

    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        tokens = load_tokens(source)
        return column.map(lambda ids: None if ids is None else tokens.decode(np.asarray(ids, "<u4").tobytes()).decode("utf-8", "replace"))
    return decoded(ids)


def token_round_trip(docs: DataFrame, rank_path: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of every document's ids and of the bytes decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit numbers) and ``decoded_sha256``. Null counts as an empty text; repeated
    rows stay repeated. One pass encodes and decodes, so ids never leave the worker.
    """
    source = rank_file(rank_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        tokens = load_tokens(source)
        return pd.DataFrame([(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(tokens.decode(ids)).hexdigest())
                             for ids in _encode_in_parts(tokens, texts)], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col).alias("doc_id"), digests(F.col(text_col)).alias("d")).select("doc_id", "d.*")


def document_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`token_round_trip` of the whole ``documents`` table."""
    return token_round_trip(read_table(spark, folder, "documents"))
