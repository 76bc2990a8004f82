"""Spelling variants equal those found by trying every edit of every word."""

from __future__ import annotations

import random
import re
from collections import Counter

from prepwright.llm.spelling import neighbours, spelling_variants

from .odd_rows import documents, odd


def _edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in letters)


def _expected(texts):
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in found.items() if len(w) >= 7 and c >= 2}
    letters, form, near = {c for w in n for c in w}, {}, {}
    for w in n:
        near[w] = {x for x in _edits(w, letters) if x in n and x != w}
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (w, form[w], root(w), c, len(near[w]), n.get(form[w])) for w, c in n.items()}


def _got(docs):
    rows = [tuple(r) for r in spelling_variants(docs).collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r for r in rows}


def test_equals_trying_every_edit(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(700)}  # made-up words, most of them near others
    texts = [" ".join([w] * rng.choice([1, 2, 3, 30, 400])) for w in sorted(words)]
    got = _got(documents(spark, list(enumerate(texts))))
    assert got == _expected(texts)
    assert sum(r[1] is not None for r in got.values()) > 50


def test_chains_ties_and_double_letters(spark):
    counts = {"possible": 1000, "posible": 90, "posibl": 50, "posiblé": 5, "lettter": 2, "letters": 30, "letterz": 30, "lettera": 2}
    texts = [f"{w} " * n for w, n in counts.items()]
    got = _got(documents(spark, list(enumerate(texts))))
    assert got == _expected(texts)
    assert got["posiblé"][1:3] == ("posible", "possible")  # its form has a form of its own
    assert got["lettera"][1] == "letters"  # two words are as frequent: the first one in order
    assert got["possible"][4] == 1  # dropping either s gives the same word


def test_odd_rows_and_empty_table(spark):
    rows = odd("Variant") + [(9, "varian× varian× STRASSEN Strassen naïvely NAïVELY")]
    assert _got(documents(spark, rows)) == _expected([t for _, t in rows])
    assert spelling_variants(documents(spark, [])).count() == 0
    assert neighbours(spark.createDataFrame([("lonely word", 3)], "word string, n long")).count() == 0
