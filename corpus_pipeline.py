"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns documents in their own columns, but for the last, which
returns packed token sequences.  ``run`` writes every stage's result to the shared work folder and reads it
back, so a lost executor or a restart never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepwright.llm.common import load, stored
from prepwright.llm.decontaminate import without_contaminated
from prepwright.llm.language import with_known_language
from prepwright.llm.near_duplicates import without_near_duplicates
from prepwright.llm.pack import pack
from prepwright.llm.toxicity import without_toxic


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language is unclear."""
    return with_known_language(docs)


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return without_toxic(docs, load(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return without_contaminated(docs, load(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack(docs, cached_words=CACHED_WORDS)


#: The workers that pack still hold the models of the stages before, so they keep fewer encoded words than usual.
CACHED_WORDS = 60_000


STAGES = [
    ("language", language),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
