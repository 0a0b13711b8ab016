"""Document quality rules run as a short-circuit cascade."""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Characters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3001-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]")
SAMPLE_ROWS = 500  # documents on which cost and selectivity are estimated


class TextFacts:
    """Counts of one whole text, each worked out when first asked for.

    Words are runs without ASCII white space; a null text has none.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "replace").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def spaced(self) -> bool:
        """Whether at least half of the text is in scripts that put spaces between words."""
        return 2 * len(UNSPACED.findall(self.text)) <= self.word_chars

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a three-word window that occurs twice or more."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        seen, total, covered = Counter(windows), 0, 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                total += at + 3 - max(at, covered)
                covered = at + 3
        return total

    @cached_property
    def upper_chars(self) -> int:
        """Code points of words written wholly in capitals, of two letters or more."""
        return sum(map(len, (w for w in self.text.split() if w.isupper() and len(w) > 1)))


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` is true for texts that break the rule."""

    name: str
    rejects: Callable[[TextFacts], bool]


#: Few words or mostly repeated windows: no text that reads as a document.
BASE_RULES = (
    Rule("too_few_words", lambda t: t.n_words < 50),
    Rule("repeated_windows", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)
#: Further rules against tables, symbol noise, shouting and boilerplate lines.
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("word_length", lambda t: t.word_chars < 2 * t.n_words or t.word_chars > 15 * t.n_words and t.spaced),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("capitals", lambda t: 2 * t.upper_chars > t.word_chars),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS,
                text_col: str = "text") -> tuple[Rule, ...]:
    """The rules by falling rejections per second, as measured on a sample.

    The first ``sample_rows`` documents are fetched, which reads as few files as
    that takes, and timed. The order never changes a verdict, only how soon a bad
    text is dropped. Rules that reject nothing in the sample come last, the
    cheapest first.
    """
    spent, hits = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
    for (text,) in docs.select(text_col).head(sample_rows):
        for rule in rules:
            facts, start = TextFacts(text), time.perf_counter()
            hits[rule] += rule.rejects(facts)
            spent[rule] += time.perf_counter() - start
    return tuple(sorted(rules, key=lambda r: (-hits[r] / max(spent[r], 1e-9), spent[r])))


def first_broken_rule(text, rules: Sequence[Rule]):
    """A string column: the first rule in this order that the text breaks, else null.

    Rules after it are not evaluated.
    """
    @F.pandas_udf("string")
    def broken(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            facts = TextFacts(text)
            found.append(next((r.name for r in rules if r.rejects(facts)), None))
        return pd.Series(found, dtype=object)
    return broken(text)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The documents that break no rule, with all their columns.

    Null and empty texts have no words and are rejected. Repeated rows are
    judged alike. An empty table stays empty.
    """
    ordered = order_rules(docs, rules, text_col=text_col)
    return docs.where(first_broken_rule(F.col(text_col), ordered).isNull())


def quality_report(docs: DataFrame, rules: Sequence[Rule] = RULES,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its text counts and the cascade's verdict.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (a base rule is broken),
    ``kept`` (no rule is) and ``broken_rule``, the first one that the cascade met.
    A null text counts as empty. Other columns of ``docs`` are not read.
    """
    ordered = order_rules(docs, rules, text_col=text_col)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{c} long" for c in counts) + ", base_failed boolean, kept boolean, broken_rule string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            facts = TextFacts(text)
            broken = next((r.name for r in ordered if r.rejects(facts)), None)
            rows.append((*(getattr(facts, c) for c in counts), any(r.rejects(facts) for r in BASE_RULES), broken is None, broken))
        return pd.DataFrame(rows, columns=[*counts, "base_failed", "kept", "broken_rule"])

    return docs.select(F.col(id_col).alias("doc_id"), judge(F.col(text_col)).alias("q")).select("doc_id", "q.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`quality_report` of the whole ``documents`` table."""
    return quality_report(read_table(spark, folder, "documents"))
