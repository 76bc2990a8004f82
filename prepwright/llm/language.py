"""Identify a text's language by compression.

Each language has a raw-content dictionary for zstandard, made of sample texts.  A text is compressed with every
dictionary; the language whose dictionary makes it smallest wins.  A close race means an unsure answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.llm.common import hashed_share, id_remainder, load

UNKNOWN = "und"
#: Sample texts per language, and bytes that a language's dictionary takes from them.
SAMPLE_TEXTS = 400
DICTIONARY_BYTES = 48_000
#: A text is compressed in frames of so many bytes, so that its own repetitions don't replace the dictionary.
FRAME_BYTES = 4_000
#: Answers under this score are rejected.
LEAST_SCORE = 0.05
#: Short matches matter most in short words, so the compressor looks for matches from three bytes on.
_SETTINGS = zstandard.ZstdCompressionParameters.from_level(
    3, source_size=FRAME_BYTES, dict_size=DICTIONARY_BYTES, min_match=3, strategy=zstandard.STRATEGY_LAZY,
    write_content_size=False, write_dict_id=False)

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def plain(text: str | None) -> bytes:
    """Distinct lower-case words of a text in order of appearance, without digits and punctuation, in UTF-8."""
    if not text:
        return b""
    return b" ".join(dict.fromkeys(text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()))


class Compressors:
    """One compressor per language, built once in each Python worker."""

    _built: dict[str, Compressors] = {}

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.languages = sorted(dictionaries)
        self.each = []
        for name in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=_SETTINGS)
            self.each.append(zstandard.ZstdCompressor(dict_data=content, compression_params=_SETTINGS))

    @classmethod
    def shared(cls, key: str, dictionaries: dict[str, bytes]) -> Compressors:
        if key not in cls._built:
            cls._built.clear()
            cls._built[key] = cls(dictionaries)
        return cls._built[key]

    def guess(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1: its lead over the second in bits, against the text's size."""
        data = plain(text)
        if not self.languages or not any(c.isalpha() for c in text or ""):
            return UNKNOWN, 0.0
        frames = [data[k: k + FRAME_BYTES] for k in range(0, len(data), FRAME_BYTES)]
        sizes = np.array([sum(len(c.compress(f)) for f in frames) for c in self.each], dtype=float)
        best = int(sizes.argmin())
        if len(sizes) == 1:
            return self.languages[0], 1.0
        lead = np.partition(sizes, 1)[1] - sizes[best]
        return self.languages[best], float(1 - np.exp(-12 * lead / (sizes[best] + 8)))


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary per language from a repeatable random sample of documents (doc_id, text, lang).

    At most about SAMPLE_TEXTS texts of each language are read to the driver; rows without a text or lang don't count.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    chosen = F.lit(False)
    for name, n in counts.items():
        chosen |= (F.col("lang") == name) & hashed_share("doc_id", SAMPLE_TEXTS / n)
    found: dict[str, list[bytes]] = {name: [] for name in counts}
    for row in docs.where(chosen).select("lang", F.col("text"), F.xxhash64("doc_id").alias("h")).orderBy("h").toLocalIterator():
        if sum(map(len, found[row["lang"]])) < DICTIONARY_BYTES:
            found[row["lang"]].append(plain(row["text"])[: DICTIONARY_BYTES // 12])
    return {name: b" ".join(parts)[:DICTIONARY_BYTES] for name, parts in found.items() if b"".join(parts)}


def language_of(dictionaries: dict[str, bytes], spark: SparkSession, text: Column) -> Column:
    """A struct column: lang (``und`` for null text or text without a letter) and score."""
    shared = spark.sparkContext.broadcast(dictionaries)
    key = f"{spark.sparkContext.applicationId}-{shared._jbroadcast.id()}"

    @F.pandas_udf("lang string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = Compressors.shared(key, shared.value)
        for texts in batches:
            yield pd.DataFrame([compressors.guess(t) for t in texts], columns=["lang", "score"])

    return guess.asNondeterministic()(text)


def with_known_language(docs: DataFrame) -> DataFrame:
    """Documents whose language is clear, with their columns unchanged.

    If no document has both a text and a language, there is nothing to learn from and all documents stay.
    """
    dictionaries = learn_dictionaries(docs)
    if not dictionaries:
        return docs
    guess = language_of(dictionaries, docs.sparkSession, F.col("text"))
    rows = docs.select(F.struct("*").alias("row"), guess.alias("guess"))
    return rows.where((F.col("guess.lang") != UNKNOWN) & (F.col("guess.score") >= LEAST_SCORE)).select("row.*")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    docs = load(spark, folder, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    guess = language_of(learn_dictionaries(docs.where(~held_out)), spark, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")
