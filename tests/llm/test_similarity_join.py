"""The similarity join finds the same groups as comparing all pairs of documents."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from prepwright.llm.similarity_join import similarity_groups

from .odd_rows import documents, odd


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k: k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def _expected(rows):
    sets = [_shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and 100 * len(a & b) >= 85 * len(a | b):
            root[find(i)] = find(j)
    groups = {}
    for i, (doc, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc)
    smallest = {i: min((d for d in docs if d is not None), default=None) for i, docs in groups.items()}
    return sorted([(doc, len(sets[i]), smallest[find(i)]) for i, (doc, _) in enumerate(rows)], key=str)


def _got(docs):
    return sorted(map(tuple, similarity_groups(docs).collect()), key=str)


def _edited(rng, words, n):
    words = list(words)
    for k in rng.sample(range(len(words)), n):
        words[k] = f"new{rng.random()}"
    return words


def test_families_of_copies_and_shared_passages(spark):
    rng = random.Random(11)
    stock = [f"w{k}" for k in range(3000)]
    passage = rng.choices(stock, k=60)  # stands in many texts that are not similar otherwise
    texts = []
    for size in (5, 20, 90, 90, 400):
        original = rng.choices(stock, k=size)
        texts += [_edited(rng, original, rng.randint(0, 1 + size // 25)) for _ in range(40)]
        texts += [original[: rng.randint(size * 3 // 4, size)] for _ in range(10)]
    texts += [passage + rng.choices(stock, k=rng.randint(0, 30)) for _ in range(60)]
    chain = rng.choices(stock, k=100)
    for _ in range(30):  # each is similar to the one before, the last is not to the first
        chain = _edited(rng, chain, 1)
        texts.append(chain)
    rng.shuffle(texts)
    rows = [(5000 - k, " ".join(words)) for k, words in enumerate(texts)]
    got = _got(documents(spark, rows))
    assert got == _expected(rows)
    assert 20 < len({r[2] for r in got}) < len(rows) - 100


def test_exactly_at_the_limit(spark):
    # 17 of 20 shingles in common is 85%; 16 of 19 is less.
    words = [f"w{k}" for k in range(23)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(["x", *words[4:22]])), (4, " ".join(words[:3])), (5, "W0 w1\tW2")]
    got = _got(documents(spark, rows))
    assert got == _expected(rows)
    assert [r[2] for r in got] == [1, 1, 3, 4, 4]


@pytest.mark.parametrize("sent", [0, 500_000])
def test_odd_rows_and_empty_table(spark, monkeypatch, sent):
    monkeypatch.setattr("prepwright.llm.similarity_join.BROADCAST_ROWS", sent)
    rows = odd() + [(6, "another text under a used id"), (7, "ANOTHER text under a  used id"), (None, None)]
    assert _got(documents(spark, rows)) == _expected(rows)
    assert _got(documents(spark, [])) == []
