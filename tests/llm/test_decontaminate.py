"""Benchmark passages are found word for word, whatever stands between the words."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from prepwright.llm.decontaminate import passage_matches, without_contaminated

from .odd_rows import documents, odd

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(text, items):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        own = _words(item)
        n = min(13, len(own))
        windows = {tuple(own[k: k + n]) for k in range(len(own) - n + 1)} if n else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k: k + n]) in windows:
                found.add(item_id)
                hit.update(range(k, k + n))
    return len(words), len(hit), sorted(found)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["a", "B", "c9", "\u00e9"]) + rng.choice(["", ",", "!"]) for _ in range(n))
    items = [("q10", say(20)), ("q2", say(14)), ("q3", "a, b"), ("q3", "a, b"), ("q4", None), ("q5", "?!"), (None, "a a")]
    texts = [(k, say(rng.randrange(60))) for k in range(60)] + [(99, items[0][1].upper()), (98, f"x {items[1][1]} y")]
    texts += [(100 + k, t) for k, (_, t) in enumerate(odd("b"))]
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: r for r in documents(spark, texts).select("doc_id", "text", passage_matches(table, F.col("text")).alias("m")).collect()}
    sound = [(i, t) for i, t in items if i and t]
    for doc_id, text in texts:
        match = got[doc_id]["m"]
        assert (match["n_words"], match["n_hit"], match["item_ids"]) == _brute(text, sound), text
        marked = [w for s in match["spans"] for w in _words(text[s["start"]: s["end"]])]
        assert len(marked) == match["n_hit"]


def test_filter_keeps_columns_and_small_overlaps(spark):
    items = spark.createDataFrame([("q", " ".join(map(str, range(13))))], "item_id string, text string")
    passage = "0 1 2 3 4 5 6 7 8 9 10 11 12"
    docs = documents(spark, [(20, passage + " x" * 247), (21, passage + " x" * 248), *odd()])
    left = without_contaminated(docs, items)
    assert left.columns == docs.columns
    assert left.count() == docs.count() - 1 and left.where("doc_id = 20").isEmpty()
    assert without_contaminated(docs, items.limit(0)).count() == docs.count()
    assert without_contaminated(docs.limit(0), items).isEmpty()


def test_too_large_benchmark_is_refused(spark, monkeypatch):
    monkeypatch.setattr("prepwright.llm.decontaminate.MAX_ITEM_CHARS", 3)
    with pytest.raises(ValueError, match="characters"):
        passage_matches(spark.createDataFrame([("q", "four")], "item_id string, text string"), F.col("text"))
