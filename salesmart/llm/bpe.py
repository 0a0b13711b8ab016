"""Byte-level BPE encoding and decoding from a published vocabulary file."""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.pieces import PieceEncoder
from salesmart.llm.tables import read_table

NO_MERGE = 1 << 60
SHORT_WORD = 64  # parts up to which scanning for the least rank beats a heap


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class ByteBpe(PieceEncoder):
    """Encoder and decoder for one tokenizer file's JSON text."""

    def __init__(self, source: str):
        data = json.loads(source)
        model, letters = data["model"], byte_letters()
        if model["type"] != "BPE" or data.get("normalizer") or model.get("ignore_merges") or (data.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        added = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        super().__init__(added)
        vocab = model["vocab"]
        self.token_bytes = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in added}
        self.token_bytes |= {i: t.encode() for t, i in added.items()}
        self.byte_id = [0] * 256
        for letter, byte in letters.items():
            self.byte_id[byte] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {vocab[a] << 32 | vocab[b]: r for r, (a, b) in reversed(list(enumerate(pairs)))}
        self.merged = [vocab[a + b] for a, b in pairs]

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word.

        The word starts as one part per byte. ``ranks[i]`` is the merge rank of
        parts i and i + 1; the first least one is merged by deleting the boundary
        behind it, and the two neighbouring ranks are looked up anew.
        """
        parts = [self.byte_id[b] for b in word.encode("utf-8", "replace")]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank, merged = self.rank.get, self.merged
        ranks = [rank(a << 32 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NO_MERGE:
            at = ranks.index(least)
            parts[at] = merged[least]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] << 32 | parts[at], NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank(parts[at] << 32 | parts[at + 1], NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges with a heap over linked parts, for words of any length."""
        rank, end = self.rank.get, len(parts)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            least, at, a, b = heapq.heappop(heap)
            gone = after[at]
            if parts[at] != a or gone == end or parts[gone] != b:
                continue
            parts[at], parts[gone] = self.merged[least], -1
            after[at] = after[gone]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end and (r := rank(parts[left] << 32 | parts[after[left]])) is not None:
                    heapq.heappush(heap, (r, left, parts[left], parts[after[left]]))
        return [p for p in parts if p >= 0]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(source: str) -> ByteBpe:
    """The encoder for a tokenizer file's text, kept for later tasks of a worker."""
    return ByteBpe(source)


def tokenizer_file(path: str | None = None) -> str:
    """The text of a tokenizer file, by default the byte-level one in ``TOKENIZER_DIR``.

    It is read where the job is planned and travels with the tasks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_column(text, source: str):
    """A binary column: the ids of a text column, each as 4 bytes, low byte first."""
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(load_bpe(source).encode)
    return encoded(text)


def decode_column(ids, source: str):
    """A string column: the texts of a column made by :func:`encode_column`."""
    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        return column.map(load_bpe(source).decode)
    return decoded(ids)


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every whole text in binary form.

    Null and empty texts have no ids. Repeated rows stay repeated. Other columns
    of ``docs`` are not read.
    """
    return docs.select(F.col(id_col).alias("doc_id"), encode_column(F.col(text_col), tokenizer_file(tokenizer_path)).alias("ids"))


def bpe_round_trip(docs: DataFrame, tokenizer_path: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of every document's ids and of the text decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``; one
    pass encodes and decodes, so that ids never leave the worker.
    """
    source = tokenizer_file(tokenizer_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = load_bpe(source), []
        for text in texts:
            ids = bpe.encode(text)
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col).alias("doc_id"), digests(F.col(text_col)).alias("d")).select("doc_id", "d.*")


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`bpe_round_trip` of the whole ``documents`` table."""
    return bpe_round_trip(read_table(spark, folder, "documents"))
