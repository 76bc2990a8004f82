"""Near-duplicate groups equal those of comparing all pairs of shingle sets."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from prepwright.llm.near_duplicates import connected_components, near_duplicate_groups, without_near_duplicates

from .odd_rows import documents, odd


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _smallest(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def _expected(texts):
    """Groups over links between sets that share at least 75% of their shingles; only sets with a common shingle are compared."""
    sets, owners, links = {i: _shingles(t) for i, t in texts}, {}, set()
    distinct = {}
    for i, s in sets.items():
        if s:
            links.add((distinct.setdefault(frozenset(s), i), i))
    kept = {i: s for s, i in distinct.items()}
    for i, s in kept.items():
        for x in s:
            owners.setdefault(x, []).append(i)
    checked = set()
    for i, s in kept.items():  # a similar set holds one of the rarest quarter of the shingles
        rare = sorted(s, key=lambda x: (len(owners[x]), x))[: len(s) - -(-3 * len(s) // 4) + 1]
        checked |= {(min(i, j), max(i, j)) for x in rare for j in owners[x] if i != j}
    for i, j in checked:
        both = len(kept[i] & kept[j])
        if 100 * both >= 75 * (len(kept[i]) + len(kept[j]) - both):
            links.add((i, j))
    return _smallest(sets, links)


def test_copies_and_odd_rows(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(500)]
    texts = [(20, "one two"), (21, "ONE  two"), (22, "one two three")]
    for family in range(30):
        base = rng.choices(words, k=rng.randrange(5, 200))
        for copy in range(rng.randrange(1, 40)):
            own = list(base)
            for _ in range(rng.randrange(0, 1 + len(own) // 30)):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append((1000 * family + copy + 100, " ".join(own)))
    texts += odd()
    docs = documents(spark, texts)
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(texts)
    want = _expected([t for t in texts if t[0] is not None])
    sizes = {i: len(_shingles(t)) for i, t in texts}
    for r in got:
        assert r["n_shingles"] == sizes[r["doc_id"]]
        if r["doc_id"] is not None:
            assert (r["component_id"], r["kept"]) == (want[r["doc_id"]], want[r["doc_id"]] == r["doc_id"])
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect() if r["doc_id"] is not None} == set(want.values())
    assert near_duplicate_groups(docs.limit(0)).isEmpty()


def test_repeated_rows_and_shared_ids(spark):
    long = " ".join(f"w{k}" for k in range(100))
    texts = [(1, "delivered twice"), (1, "delivered twice"), (2, long), (3, f"{long} more"), (3, "a text of its own"), (4, "the first under this id"),
             (4, "the second under this id"), (5, "the second under this id"), (None, "no id"), (None, "no id"), (6, ""), (6, "")]
    left = [(r["doc_id"], r["text"]) for r in without_near_duplicates(documents(spark, texts)).collect()]
    want = [texts[0], texts[2], *texts[4:7], texts[8], *texts[10:]]
    assert sorted(left, key=str) == sorted(want, key=str)


def test_pairs_inside_one_large_bucket(spark):
    """Many texts share most of a passage without being similar; each has one partner that is."""
    rng = random.Random(5)
    shared = [f"s{k}" for k in range(320)]
    texts = []
    for pair in range(150):
        own = [f"p{pair}w{k}" for k in range(90)]
        texts.append((2 * pair, " ".join(shared + own)))
        own[rng.randrange(90)] = "changed"
        texts.append((2 * pair + 1, " ".join(shared + own)))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i, _ in texts}


@pytest.mark.parametrize("table", ["sf0.01", "sf0.1"])
def test_all_documents(spark, table):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], table, "documents.parquet"))
    want = _expected([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert {i for i in want if got[i] != want[i]} == set()


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(1000, 2000), (2000, 1500)], "a long, b long"))
    found = {r["doc_id"]: r["label"] for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 301)} | {1000: 1000, 1500: 1000, 2000: 1000}
