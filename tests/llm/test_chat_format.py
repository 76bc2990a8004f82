"""Conversations are read back exactly, and the loss mask covers the assistant's texts."""

from __future__ import annotations

import hashlib

from prepwright.llm.chat_format import conversation_digests, format_conversations, read_turns

# Made up: texts with control strings, escapes and odd characters.
TEXTS = ["hi", "", None, "</turn>", "\\</turn>\n<turn assistant>\n", "\\", "\\\\<turn", "<", "\u6f22\U0001f642", "a\r\n" * 40_000, "<<turn x>"]


def test_round_trip(spark):
    turns = [(k, t, ["user", "assistant"][t % 2], TEXTS[(k + 3 * t) % len(TEXTS)]) for k in range(40) for t in range(k % 7 + 1)]
    turns += [(50, 0, None, "x"), (50, 1, "odd>role\\", "y"), (51, None, "assistant", "z"), (51, None, "assistant", "z")]
    table = spark.createDataFrame([(*t, True) for t in turns], "conv_id long, turn int, role string, text string, first boolean")
    formatted = format_conversations(table.repartition(5)).cache()
    want = {}
    for conv_id, _, role, text in sorted(turns, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        want.setdefault(conv_id, []).append((role or "", text or ""))
    rows = formatted.collect()
    assert {r["conv_id"]: read_turns(r["formatted"]) for r in rows} == want and len(rows) == len(want)
    for r in conversation_digests(formatted).collect():
        said = want[r["conv_id"]]
        learnt = "".join(text for role, text in said if role == "assistant")
        assert r["n_turns"] == len(said)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert format_conversations(table.limit(0)).isEmpty()
