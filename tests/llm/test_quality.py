from __future__ import annotations

import random
import re

from salesmart.llm.quality import RULES, TextFacts, keep_good, order_rules, quality_report


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_counts_match_the_definitions():
    rng = random.Random(3)
    texts = [None, "", " ", "a", "a b c"] + [
        "".join(rng.choice(["a", "b", "é", " ", " ", "\n", "\t", "#", "|", "\x1c"]) for _ in range(rng.randrange(200)))
        for _ in range(300)]
    for text in texts:
        f = TextFacts(text)
        assert (f.n_words, f.word_chars, f.n_symbols, f.n_dup_lines, f.n_repeat_words) == slow_counts(text)


def made_up_text(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 7))) for _ in range(words))


def test_verdicts_do_not_depend_on_the_order(spark):
    rng = random.Random(4)
    good = [made_up_text(rng, n) for n in (50, 80, 30_000)]
    bad = {"too_few_words": made_up_text(rng, 49), "repeated_windows": "one two three " * 40,
           "symbols": made_up_text(rng, 60) + " ####### | |", "capitals": made_up_text(rng, 70).upper(),
           "repeated_lines": "\n".join([made_up_text(rng, 90), *["the same short line"] * 9]), "word_length": " ".join("abcdefghijklmnopqrstuvwxyzäöüßéèêàùçñíóúABCDEFGHIJ")}
    rows = [(i, t) for i, t in enumerate([*good, *bad.values(), None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS kept", "'y' AS q")
    report = {r.doc_id: r for r in quality_report(docs).collect()}
    assert [i for i in report if report[i].kept] == [0, 1, 2]
    assert sorted(r.doc_id for r in keep_good(docs).collect()) == [0, 1, 2]
    assert keep_good(docs).columns == docs.columns
    for i, name in enumerate(bad, 3):
        assert next(r for r in RULES if r.name == name).rejects(TextFacts(rows[i][1]))
        assert report[i].base_failed == (name in ("too_few_words", "repeated_windows"))
    backwards = {r.doc_id: r.kept for r in quality_report(docs, RULES[::-1]).collect()}
    assert backwards == {i: r.kept for i, r in report.items()}


def test_costly_rules_that_reject_little_come_late(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c d e " * 3000)], "doc_id long, text string")
    ordered = [r.name for r in order_rules(docs)]
    assert sorted(ordered) == sorted(r.name for r in RULES)
    assert ordered.index("too_few_words") < ordered.index("symbols")
    assert len(order_rules(docs.limit(0))) == len(RULES)
    assert keep_good(docs.limit(0)).count() == quality_report(docs.limit(0)).count() == 0


def test_long_runs_are_words_only_in_scripts_with_spaces():
    rng = random.Random(4)
    for letters, broken in (("あいうえおかきくけこ日本語", []), ("中文字句天地人山水火", []), ("กขคงจฉชซ", []), ("abcdefgh", ["word_length"])):
        text = "\n".join("".join(rng.choice(letters) for _ in range(30)) for _ in range(60))  # made up
        assert [r.name for r in RULES if r.rejects(TextFacts(text))] == broken
