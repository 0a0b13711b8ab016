"""Encoding texts blank by blank, so that repeated words are encoded once."""

from __future__ import annotations

import re
import sys
from abc import ABC, abstractmethod
from array import array

import regex

#: How byte-level vocabularies split a text: contractions, words, numbers, other signs, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A blank inside or at the end of a longer run of white space: there the text
#: cannot be cut at blanks without changing how the run is split.
BLANK_IN_RUN = re.compile(r"\s (?:\s|\Z)")


class Memo(dict):
    """Results of a function on strings; forgets them all when it holds ``most``."""

    def __init__(self, function, most: int, longest: int = 64):
        super().__init__()
        self.function, self.most, self.longest = function, most, longest

    def __missing__(self, text: str) -> bytes:
        found = self.function(text)
        if len(text) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[text] = found
        return found


class PieceEncoder(ABC):
    """Token ids of texts as little-endian unsigned 32-bit numbers in bytes.

    ``special`` maps strings that are one token wherever they stand to their ids.
    The split pattern ties one blank to the word behind it, so a text can be
    encoded from blank to blank. Ids of pieces and of the words in them are
    remembered, up to a bound.
    """

    def __init__(self, special: dict[str, int], most: int = 400_000):
        self.special = special
        self.parts = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        self.words = Memo(self._pack_word, most)
        self.pieces = Memo(lambda piece: self.encode_whole(" " + piece), most)

    @abstractmethod
    def word_ids(self, word: str) -> list[int]:
        """Ids of one word as the split pattern gives it."""

    def _pack_word(self, word: str) -> bytes:
        ids = array("I", self.word_ids(word))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def encode_whole(self, text: str) -> bytes:
        """Ids of a text without a cut at blanks."""
        if not any(s in text for s in self.special):
            return b"".join(map(self.words.__getitem__, SPLIT.findall(text)))
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self.encode_whole(part)
                        for part in self.parts.split(text))

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if BLANK_IN_RUN.search(text) or any(s in text for s in self.special):
            return self.encode_whole(text)
        first, *pieces = text.split(" ")
        return self.encode_whole(first) + b"".join(map(self.pieces.__getitem__, pieces))
