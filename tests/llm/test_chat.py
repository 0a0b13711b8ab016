from __future__ import annotations

import hashlib
import random
from itertools import groupby

from salesmart.llm.chat import conversation_digests, format_conversations, read_conversations

# Chat turns below are made up for the tests.
PARTS = ["</s>", "[INST]", "[/INST]", "[NEXT]", "\\", " ", "", "a", "é🙂", "\n", "[", "INST]", "$1", " </s>", " [NEXT] ", "\\[INST]"]


def test_layout(spark):
    rows = [(1, 2, "assistant", "Hi"), (1, 1, "user", "there"), (1, 0, "user", "Hello"), (1, 3, "assistant", "again [NEXT]")]
    out = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert out.formatted == "[INST] user [/INST] Hello [NEXT] there </s>[INST] assistant [/INST] Hi [NEXT] again \\[NEXT] </s>"
    assert [out.formatted[s.start:s.start + s.length] for s in out.loss_spans] == ["Hi", "again \\[NEXT]"]


def test_reading_back_gives_every_turn(spark):
    rng, rows = random.Random(8), []
    for conv in range(300):
        for turn in range(rng.randrange(1, 7)):
            text = None if rng.random() < 0.05 else "".join(rng.choice(PARTS) for _ in range(rng.randrange(6)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "system", None, "</s>x [/INST] "]), text))
    rows += [(900, t, "user" if t % 2 else "assistant", f"turn {t}") for t in range(2000)] + [(901, 0, "assistant", "long " * 200_000)]
    rows += [(902, 5, "user", "twice"), (902, 5, "user", "twice"), (902, None, "system", "first"), (None, 0, "user", "no id")]
    shuffled = rng.sample(rows, len(rows))
    turns = spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS t", "2 AS p")
    expected = {}
    clean = [(c, -1 if t is None else t, r or "", x or "") for c, t, r, x in rows]
    for conv, group in groupby(sorted(clean, key=lambda r: (r[0] is None, r[0] or 0, r[1:])), lambda r: r[0]):
        expected[conv] = [(r, x) for _, _, r, x in group]
    found = {r.conv_id: r for r in read_conversations(format_conversations(turns)).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in found.items()} == expected
    assert {c: r.loss_text for c, r in found.items()} == {c: "".join(x for r, x in t if r == "assistant") for c, t in expected.items()}
    digest = {r.conv_id: r for r in conversation_digests(turns).collect()}
    for conv, parts in expected.items():
        assert digest[conv].n_turns == len(parts)
        assert digest[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in parts).encode()).hexdigest()
    assert conversation_digests(turns.limit(0)).count() == 0
