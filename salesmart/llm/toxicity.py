"""Toxic documents and passages, tagged by a linear-chain conditional random field."""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table

TRAINING_DOCS = 1500  # toxic documents that a model is fitted on at most, with up to three times as many clean ones
THRESHOLD = 0.3
WORD = re.compile(r"\w+")
STEMS = range(3, 9)
CHAIN = 80  # words per training chain
PASSAGE = 100  # words in the stretch of text that a document is scored by
CHANCE = 0.2  # toxic words that a text must show more for each e-fold of its length in passages
KNOWN_WORDS = 100_000  # words whose features or evidence are remembered at a time


def features(word: str) -> list[str]:
    """The word itself and its first letters, so that inflected forms are known."""
    word = word.lower()
    return [word + "$", *(word[:n] for n in STEMS if len(word) >= n)]


@dataclass
class Tagger:
    """A chain over words with two states, clean and toxic.

    A word adds the weights of its features to the toxic state; ``moves[a, b]`` is
    the score of going from state a to b. ``scale`` turns the evidence of a
    document's densest passage into its score.
    """

    weights: dict[str, float]
    moves: np.ndarray
    scale: tuple[float, float] = (-4.0, 4.0)
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word(self, word: str) -> float:
        """The word's own evidence; zero for most words. Remembered up to a bound."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            found = self.known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return found

    def marginals(self, evidence: Sequence[float]) -> list[float]:
        """The chance of the toxic state at each word of a chain, by forward-backward."""
        (cc, ct), (tc, tt) = np.exp(self.moves).tolist()
        toxic = [math.exp(min(e, 50.0)) for e in evidence]
        ahead, a, b = [], 1.0, 0.0
        for e in toxic:
            a, b = a * cc + b * tc, (a * ct + b * tt) * e
            total = a + b
            a, b = a / total, b / total
            ahead.append(b)
        found, a, b = [0.0] * len(toxic), 1.0, 1.0
        for at in range(len(toxic) - 1, -1, -1):
            clean, bad = (1 - ahead[at]) * a, ahead[at] * b
            found[at] = bad / (clean + bad)
            a, b = cc * a + ct * toxic[at] * b, tc * a + tt * toxic[at] * b
            a, b = a / (a + b), b / (a + b)
        return found

    def read(self, text: str | None) -> tuple[float, list[tuple[int, int]]]:
        """The evidence of the densest passage, and the toxic spans.

        That is the expected number of toxic words in the ``PASSAGE`` words in a row
        that hold most of them, so stray words far apart do not add up. A longer text
        has more places where a few meet by chance, so a little is taken off for length.
        """
        text = text or ""
        words = WORD.findall(text)
        if not any(map(self.word, words)):
            return 0.0, []
        densest, total, passage, at = 0.0, 0.0, deque(), 0
        spans, start = [], 0
        for line in text.split("\n"):
            evidence = [self.word(w) for w in WORD.findall(line)]
            if any(evidence):
                chances = self.marginals(evidence)
                for place, (p, e) in enumerate(zip(chances, evidence), at):
                    if e:
                        passage.append((place, p))
                        total += p
                        while passage[0][0] <= place - PASSAGE:
                            total -= passage.popleft()[1]
                        densest = max(densest, total)
                last = False
                for found, p in zip(WORD.finditer(line), chances):
                    if p >= 0.5:
                        begin = spans.pop()[0] if last else start + found.start()
                        spans.append((begin, start + found.end()))
                    last = p >= 0.5
            start += len(line) + 1
            at += len(evidence)
        return max(0.0, densest - CHANCE * math.log(max(1.0, len(words) / PASSAGE))), spans

    def score(self, evidence: float) -> float:
        """A document's chance of being toxic."""
        a, b = self.scale
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * evidence))))


def telling_features(docs: Sequence[tuple[str, int]], features: Callable[[str], list[str]] = features) -> set[str]:
    """Features found in more toxic documents than chance explains, over all features tried."""
    seen = Counter(), Counter()
    for text, toxic in docs:
        seen[toxic].update({f for w in set(WORD.findall(text)) for f in features(w)})
    share = sum(t for _, t in docs) / max(1, len(docs))
    if not 0 < share < 1:
        return set()
    least = math.log(100 * len(seen[0].keys() | seen[1].keys()))

    def surprise(bad: int, good: int) -> float:
        p = bad / (bad + good)
        return bad * math.log(p / share) + (good * math.log((1 - p) / (1 - share)) if good else 0.0) if p > share else 0.0

    return {f for f, n in seen[1].items() if n > 4 * seen[0][f] and surprise(n, seen[0][f]) > least}


def _chains(docs: Sequence[tuple[str, int]], number: dict[str, int], features: Callable[[str], list[str]]) -> Iterator[tuple[list[list[int]], int]]:
    for text, toxic in docs:
        for line in text.split("\n"):
            words = [[number[f] for f in features(w) if f in number] for w in WORD.findall(line)]
            for at in range(0, len(words), CHAIN):
                yield words[at:at + CHAIN], toxic


def fit_tagger(docs: Sequence[tuple[str, int]], steps: int = 40) -> Tagger:
    """Fit on ``(text, toxic)`` pairs.

    Words of toxic documents that have a telling feature are labelled toxic, all
    others clean. Weights and moves climb the likelihood of these labels, whose
    gradient is observed less expected counts. Every third document is kept back
    to scale document scores. Without both labels every score is low.
    """
    fit, held = [d for i, d in enumerate(docs) if i % 3], docs[::3]
    remembered = lru_cache(maxsize=KNOWN_WORDS)(features)  # gone after the fit
    number = {f: i for i, f in enumerate(sorted(telling_features(fit, remembered)))}
    moves, theta = np.array([[0.0, -4.0], [0.0, -2.0]]), np.full(len(number), 1.0)
    chains = [c for c in _chains(fit, number, remembered) if any(c[0])]
    if not chains:
        return Tagger({}, moves)
    n, width = len(chains), max(len(c) for c, _ in chains)
    row, col, feature = (np.array(x) for x in zip(*((i, t, f) for i, (c, _) in enumerate(chains) for t, fs in enumerate(c) for f in fs)))
    inside = np.arange(width) < np.array([len(c) for c, _ in chains])[:, None]
    label = np.zeros((n, width), np.int64)
    label[row, col] = np.array([toxic for _, toxic in chains])[row]
    before = np.concatenate([np.zeros((n, 1), np.int64), label[:, :-1]], 1)
    observed_moves = np.array([[((before == a) & (label == b) & inside).sum() for b in (0, 1)] for a in (0, 1)], float)
    observed = np.bincount(feature, label[row, col], len(theta))
    speed = np.full(len(theta) + 4, 1e-8)
    for _ in range(steps):
        evidence = np.zeros((n, width))
        np.add.at(evidence, (row, col), theta[feature])
        emit = np.stack([np.ones((n, width)), np.exp(np.clip(evidence, -30, 30))], 2)
        move, ahead, back = np.exp(moves), np.zeros((width + 1, n, 2)), np.ones((width + 1, n, 2))
        ahead[0, :, 0] = 1
        for t in range(width):
            step = ahead[t] @ move * emit[:, t]
            ahead[t + 1] = np.where(inside[:, t, None], step / step.sum(1, keepdims=True), ahead[t])
        expected_moves, chance = np.zeros((2, 2)), np.zeros((n, width))
        for t in range(width - 1, -1, -1):
            onward = emit[:, t] * back[t + 1]
            joint = ahead[t][:, :, None] * move * onward[:, None, :] * inside[:, t, None, None]
            joint /= np.maximum(joint.sum((1, 2), keepdims=True), 1e-300)
            expected_moves += joint.sum(0)
            chance[:, t] = joint[:, :, 1].sum(1)
            step = onward @ move.T
            back[t] = np.where(inside[:, t, None], step / step.sum(1, keepdims=True), back[t + 1])
        slope = np.r_[observed - np.bincount(feature, chance[row, col], len(theta)) - 0.1 * theta, (observed_moves - expected_moves).ravel() - 0.1 * moves.ravel()]
        speed += slope ** 2
        change = 0.5 * slope / np.sqrt(speed)
        theta, moves = theta + change[:-4], moves + change[-4:].reshape(2, 2)
    tagger = Tagger({f: float(theta[i]) for f, i in number.items()}, moves)
    counts = np.array([tagger.read(text)[0] for text, _ in held])
    truth = np.array([toxic for _, toxic in held], float)
    a, b = -4.0, 4.0
    for _ in range(2000):  # two parameters with a mild pull, so that separable classes stay finite
        gap = truth - 1 / (1 + np.exp(-np.clip(a + b * counts, -30, 30)))
        a += 0.5 * (gap.mean() - 0.001 * (a + 4))
        b += 0.5 * ((gap * np.minimum(counts, 5)).mean() - 0.001 * (b - 4))
    tagger.scale = (float(a), float(max(b, 0.1)))
    tagger.known.clear()  # does not travel with the tasks
    return tagger


def training_rows(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> list[tuple[str, int]]:
    """Texts and labels to fit on: ``most`` toxic documents and three times as many clean ones at most.

    They are picked by a hash of the id.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = known.where("toxic = 1").orderBy(*order).limit(most).union(known.where("toxic = 0").orderBy(*order).limit(3 * most))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").collect()  # four times ``most`` rows at most
    return [(r.text or "", r.toxic) for r in sorted(rows, key=lambda r: (r.doc_id, r.text or ""))]


def toxicity_column(text, tagger: Tagger):
    """A struct column of a text column: ``score`` and ``spans`` (``start``, ``end`` in code points)."""
    @F.pandas_udf("score double, spans array<struct<start:int, end:int>>")
    def tagged(texts: pd.Series) -> pd.DataFrame:
        found = [tagger.read(text) for text in texts]
        return pd.DataFrame({"score": [tagger.score(n) for n, _ in found],
                             "spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in found]})
    return tagged(text)


def for_learning(doc_id):
    """True where a row's label may be learned from; the other quarter is held out."""
    return F.crc32(doc_id.cast("string")) % 4 != 2


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every document with its toxicity.

    Returns ``doc_id``, ``held_out`` (the label was not learned from), ``score`` (0 to
    1), ``predicted`` (1 from ``threshold``) and ``spans``, the offending passages as
    offsets. Null and empty texts get the lowest score. Nothing but the text
    enters a score. Repeated rows score alike; rows without an id are held out.
    """
    tagger = fit_tagger(training_rows(docs, labels.where(for_learning(F.col("doc_id")))))
    return docs.select("doc_id", toxicity_column(F.col("text"), tagger).alias("t")).select(
        "doc_id", F.coalesce(~for_learning(F.col("doc_id")), F.lit(True)).alias("held_out"), "t.score",
        (F.col("t.score") >= threshold).cast("int").alias("predicted"), "t.spans")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns.

    Labels of documents that are not in ``docs`` are not used.
    """
    tagger = fit_tagger(training_rows(docs, labels.where(for_learning(F.col("doc_id")))))
    return docs.where(toxicity_column(F.col("text"), tagger)["score"] < threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`score_toxicity` of the whole ``documents`` table, learned from ``labels``."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
