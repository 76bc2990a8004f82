"""Parse CSV that arrives as a table of text lines, keeping what does not parse.

Spark's CSV reader either drops a malformed line or fills it with NULLs.  Here a line is split by one regular
expression inside the scan, so each line keeps its row, and broken ones keep their text and get a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING = ["", "NA", "N/A", "NULL", "null", "NaN"]
# A field is plain text without comma and quote, or quoted text with inner quotes doubled.
_FIELD = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def split_line(line: Column | str) -> Column:
    """Fields of a CSV line, without their quotes.  The part of a broken line after its fault is not split rightly."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)
    return F.transform(fields, lambda f: F.when(
        f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def parse_lines(lines: DataFrame, columns: Sequence[str], text: str = "line", missing: Sequence[str] = tuple(MISSING)) -> DataFrame:
    """Split the lines of a CSV export whose first column is its key.

    Keeps all columns of ``lines`` and adds ``kind`` (header, record or rejected), ``reason`` (of rejected lines) and
    ``record``, a struct of the trimmed fields as text in which missing-value tokens are NULL.  A line is a header if its
    first field is the name of the first column.  It is rejected if its quoting is broken, if it has more or fewer fields
    than ``columns``, or if its key is missing.
    """
    fields = F.transform(split_line(F.col(text)), lambda f: F.trim(f))
    split = lines.withColumn("_fields", F.transform(fields, lambda f: F.when(~f.isin(list(missing)), f)))
    key = F.get("_fields", F.lit(0))
    reason = (F.when(F.col(text).isNull(), "no text")
              .when(~F.col(text).rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), "broken quoting")
              .when(F.size("_fields") != len(columns), F.concat(F.size("_fields").cast("string"), F.lit(f" fields instead of {len(columns)}")))
              .when(key.isNull(), f"no {columns[0]}"))
    header = F.coalesce(key == columns[0], F.lit(False))
    kind = F.when(header, "header").when(reason.isNotNull(), "rejected").otherwise("record")
    record = F.struct(*[F.get("_fields", F.lit(i)).alias(c) for i, c in enumerate(columns)])
    return split.withColumns({"kind": kind, "reason": F.when(~header, reason), "record": F.when(kind == "record", record)}).drop("_fields")


def number(c: Column) -> Column:
    """A number written as text, thousands commas ignored; NULL if it can't be read."""
    plain = F.replace(F.trim(c), F.lit(","), F.lit(""))
    return F.when(plain.rlike(rf"\A{_NUMBER}\z"), plain.cast("double"))
