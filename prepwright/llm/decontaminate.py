"""Find benchmark passages in documents with one Aho-Corasick automaton over word ids.

Every run of 13 consecutive words of a benchmark item is a window; an item of fewer
words is one window.  The automaton holds all windows as sequences of word numbers,
so one pass over a document's words finds every occurrence, whatever its case,
punctuation and spacing, and word positions lead back to the original characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.llm.common import load, word_list

WINDOW = 13
#: A document is contaminated from this share of hit words on: one word in 20.
WORDS_PER_HIT = 20
#: Characters of benchmark text that one automaton may hold; each executor keeps a copy.
MAX_ITEM_CHARS = 64_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_RESULT = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start:int,end:int>>"


class PassageFinder:
    """The automaton over all windows, built once in each Python worker."""

    _built: dict[str, PassageFinder] = {}

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in word_list(text)]
            for k in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[k: k + window]), set()).add(item_id)
        self.automaton = None
        if owners:
            self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
            for words, ids in owners.items():
                self.automaton.add_word(words, (len(words), ids))
            self.automaton.make_automaton()

    @classmethod
    def shared(cls, key: str, items: list[tuple[str, str]], window: int) -> PassageFinder:
        if key not in cls._built:
            cls._built.clear()
            cls._built[key] = cls(items, window)
        return cls._built[key]

    def find(self, text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
        """Words, hit words, ids of the items found, and the hit passages as character ranges of ``text``."""
        words = word_list(text)
        if self.automaton is None or not words:
            return len(words), 0, [], []
        number = self.numbers.get
        found = list(self.automaton.iter(tuple([number(w, 0) for w in words])))
        if not found:
            return len(words), 0, [], []
        edge = np.zeros(len(words) + 1, dtype=np.int64)
        ids: set[str] = set()
        for last, (length, owners) in found:
            edge[last - length + 1] += 1
            edge[last + 1] -= 1
            ids |= owners
        hit = np.cumsum(edge[:-1]) > 0
        turns = np.flatnonzero(np.diff(hit, prepend=False, append=False))
        places = [m.span() for m in _WORD.finditer(text)]
        spans = [(places[a][0], places[b - 1][1]) for a, b in zip(turns[::2], turns[1::2])]
        return len(words), int(hit.sum()), sorted(ids), spans


def passage_matches(items: DataFrame, text: Column, item_id: str = "item_id", item_text: str = "text",
                    window: int = WINDOW) -> Column:
    """A struct column for ``text``: n_words, n_hit, item_ids (sorted as strings) and spans.

    A word inside any occurrence of a window is hit; spans are character ranges of the
    original text.  Null and empty texts have no words and no hits.  Items without an id
    or without words are ignored, repeated items count once.  Raises ValueError when the
    benchmark is too large to be copied to every executor: split it and join the results.
    """
    spark = items.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).dropna().distinct()
    size = items.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0
    if size > MAX_ITEM_CHARS:
        raise ValueError(f"the benchmark holds {size} characters; one automaton takes {MAX_ITEM_CHARS}")
    shared = spark.sparkContext.broadcast([(r["id"], r["text"]) for r in items.collect()])
    key = f"{spark.sparkContext.applicationId}-{shared._jbroadcast.id()}-{window}"

    @F.pandas_udf(_RESULT)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = PassageFinder.shared(key, shared.value, window)
        for texts in batches:
            rows = [finder.find(t) for t in texts]
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "item_ids", "spans"])

    return match.asNondeterministic()(text)


def is_contaminated(match: str) -> Column:
    """Whether the hit words of a match struct are at least one in 20 of the document's words."""
    return (F.col(f"{match}.n_hit") > 0) & (WORDS_PER_HIT * F.col(f"{match}.n_hit") >= F.col(f"{match}.n_words"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that are not contaminated, with their columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), passage_matches(items, F.col("text")).alias("match"))
    return rows.where(~is_contaminated("match")).select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, the items found and the verdict."""
    docs = load(spark, folder, "documents")
    rows = docs.select("doc_id", passage_matches(load(spark, folder, "benchmark"), F.col("text")).alias("match"))
    return rows.select(
        "doc_id", "match.n_words", "match.n_hit",
        F.size("match.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("match.item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated("match").alias("contaminated"),
        F.col("match.spans").alias("spans"),
    )
