"""The trie equals one built from every prefix of every conversation."""

from __future__ import annotations

import hashlib
import random
import re

from prepwright.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, name string"


def _table(spark, convs):
    """Turns in mixed order, with extra columns whose names the operator uses itself."""
    rows = [(c, k, role, text, 5, "extra") for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def _expected(convs):
    convs = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in convs.items()}
    members, below = {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = []
    for p in sorted(members, key=len, reverse=True):
        children = [q for q in below if len(q) == len(p) + 1 and q[:-1] == p]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        below[p] = (sum(below[q][0] for q in children) or 1, (len(members[p]) - 1) * words + sum(below[q][1] for q in children))
        ends = ",".join(str(c) for c in sorted(members[p]) if convs[c] == p)
        out.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children), *below[p],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _got(turns, conversations=None):
    return sorted(map(tuple, prefix_trie(turns, conversations).collect()), key=str)


def test_equals_all_prefixes(spark, monkeypatch):
    monkeypatch.setattr("prepwright.llm.prefix_trie.JOINED_IDS", 3)
    rng = random.Random(5)
    # Made-up turns from a small stock, so that many conversations share starts of every length.
    stock = [("user", "hello there"), ("assistant", "one two  three\n"), ("user", ""), (None, None), ("system", "é b c")]
    convs = {c: rng.choices(stock[:2] if c % 3 else stock, k=rng.choice([1, 2, 3, 4, 5, 7, 11])) for c in range(300)}
    convs |= {1000 + c: [stock[0]] * 21 for c in range(40)}  # equal conversations
    convs[2000] = [stock[1]] * 70  # much deeper than the others
    assert _got(_table(spark, convs)) == _expected(convs)


def test_conversations_without_turns(spark):
    convs = {3: [("user", "a b")], 2: [], 9: []}
    ids = spark.createDataFrame([(2,), (3,), (9,), (9,), (None,)], "conv_id long")
    assert _got(_table(spark, convs), ids) == _expected(convs)
    assert _got(_table(spark, {2: [], 9: []}), ids.where("conv_id <> 3")) == _expected({2: [], 9: []})


def test_odd_rows_and_empty_table(spark):
    # Equal places are taken in order of role and text, a missing place comes first; a row without conversation is left out.
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, "user", "first"), (1, 0, "user", "a"), (None, 0, "user", "a"),
            (2, 5, "user", "first"), (2, 6, "user", "word " * 50_000), (3, 0, "user:", "x"), (4, 0, "user", ":x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    convs = {1: [("user", t) for t in ("first", "a", "a", "b")], 2: [("user", "first"), ("user", "word " * 50_000)],
             3: [("user:", "x")], 4: [("user", ":x")]}
    assert _got(turns) == _expected(convs)
    assert _got(turns.limit(0)) == []
