"""Small document tables with every kind of odd row: nulls, empty and long texts, repeats, clashing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, row string, digest string, label long"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "kept", "kept", 7) for i, t in texts], SCHEMA)


def odd(word: str = "word") -> list[tuple[int | None, str | None]]:
    return [(1, None), (2, ""), (3, " \n\t "), (4, "..."), (5, f"{word} " * 30_000), (6, f"One {word}."), (6, f"One {word}."),
            (None, f"no id {word}"), (8, "\u6f22\u5b57 \u00e9t\u00e9 \U0001f642")]
