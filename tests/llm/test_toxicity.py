from __future__ import annotations

import itertools
import math
import random
import zlib

import numpy as np
import pytest

from salesmart.llm.toxicity import THRESHOLD, Tagger, drop_toxic, fit_tagger, score_toxicity


def test_marginals_equal_a_sum_over_all_paths():
    rng = random.Random(1)
    tagger = Tagger({}, np.array([[0.3, -1.5], [-0.2, 0.9]]))
    for n in range(1, 8):
        evidence = [rng.choice([0.0, 2.0, -1.0, 4.0]) for _ in range(n)]
        total, bad = 0.0, [0.0] * n
        for path in itertools.product((0, 1), repeat=n):
            weight = math.exp(sum(tagger.moves[a, b] for a, b in zip((0, *path), path)) + sum(e for e, s in zip(evidence, path) if s))
            total += weight
            bad = [x + weight * s for x, s in zip(bad, path)]
        assert tagger.marginals(evidence) == pytest.approx([x / total for x in bad])


def made_up_documents(n, seed=2):
    """Invented words; toxic documents also hold forms of two invented insults."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choice(["ka", "lo", "mi", "ne", "su", "ta"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(20, 200))]
        toxic = int(i % 5 == 0)
        if toxic:
            for at in rng.sample(range(len(words)), 4):
                words[at] = rng.choice(["Zorgul", "zorgulen", "brixo", "brixo"])
        rows.append((i, " ".join(words) + ".\nend", toxic))
    return rows


def test_held_out_documents_and_spans(spark):
    rows = made_up_documents(900)
    docs = spark.createDataFrame([(i, t, 1 - x) for i, t, x in rows], "doc_id long, text string, score int").selectExpr("*", "'en' AS toxic")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int")
    extra = spark.createDataFrame([(None, None), (5000, ""), (5001, "zorgul " * 40_000), (5002, "ka lo " * 40_000), (5002, "ka lo " * 40_000)],
                                  "doc_id long, text string")
    found = score_toxicity(docs.unionByName(extra, allowMissingColumns=True), labels).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 905 and all(0 <= r.score <= 1 for r in found)
    held = [(by_id[i].predicted, x) for i, _, x in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all(by_id[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, _, _ in rows)
    assert len(held) > 150 and sum(p == x for p, x in held) >= 0.98 * len(held)
    assert (by_id[5000].predicted, by_id[5001].predicted, by_id[5002].predicted, by_id[None].predicted) == (0, 1, 0, 0)
    i, text, _ = rows[0]
    assert by_id[i].spans and all("zorgul" in text[s.start:s.end].lower() or "brixo" in text[s.start:s.end] for s in by_id[i].spans)
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _ in rows if not by_id[i].predicted}


def test_stray_words_do_not_add_up_over_a_long_text():
    tagger = fit_tagger([(t, x) for _, t, x in made_up_documents(900)])
    clean = ["ka", "lo", "mi ne", "su.\n"] * 5_000
    stray, passage = list(clean), list(clean)
    stray[::1000] = ["brixo"] * 20
    passage[9_000:9_080:20] = ["brixo", "zorgulen", "Zorgul", "brixo"]
    scores = [tagger.score(tagger.read(" ".join(words))[0]) for words in (clean, stray, passage)]
    assert scores[0] <= scores[1] < THRESHOLD <= scores[2]
    assert len(tagger.read(" ".join(stray))[1]) == 20


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (7, 1)], "doc_id long, toxic int")
    assert [r.predicted for r in score_toxicity(docs, labels).collect()] == [0, 0]
    assert score_toxicity(docs.limit(0), labels.limit(0)).count() == 0
    assert fit_tagger([]).read("a b") == (0.0, [])
