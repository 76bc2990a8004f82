"""Spreadsheet workbooks (Office Open XML ``.xlsx``) as a distributed source.

Spark lists and reads the folder with its ``binaryFile`` source, so any
Hadoop file system works and the files spread over tasks (the scan packs
whole files into partitions of at most ``spark.sql.files.maxPartitionBytes``).
Each task parses the first sheet of its workbooks with a streaming XML parser
and emits rows typed by a declared schema, so there is no inference pass and
the result types do not depend on which files are present.

Only what a data sheet needs is read: shared and inline strings, numbers,
booleans and the cell positions (empty cells are absent from the XML and come
back as NULL).  Text is kept exactly as stored; the ``_xHHHH_`` escapes the
format uses for control characters are decoded.
"""

from __future__ import annotations

import io
import json
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import ship_package

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")

# Rows per pandas frame handed back to Spark, bounding a task's memory on big sheets.
CHUNK_ROWS = 20_000


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _rich_text(node: ET.Element) -> str:
    """Text of a string item: plain ``t`` or rich-text runs; phonetic hints are skipped."""
    parts = []
    for child in node:
        if child.tag == _MAIN + "t":
            parts.append(child.text or "")
        elif child.tag == _MAIN + "r":
            for t in child.iter(_MAIN + "t"):
                parts.append(t.text or "")
    return _unescape("".join(parts))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag == _MAIN + "si":
                out.append(_rich_text(elem))
                elem.clear()
    return out


def _first_sheet(zf: zipfile.ZipFile) -> str:
    """Part name of the workbook's first sheet."""
    names = set(zf.namelist())
    try:
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        rid = book.find(f"{_MAIN}sheets/{_MAIN}sheet").get(_DOC_REL + "id")
        for rel in rels.findall(_PKG_REL + "Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target", "")
                part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                    posixpath.join("xl", target))
                if part in names:
                    return part
    except (KeyError, AttributeError, ET.ParseError):
        pass
    return "xl/worksheets/sheet1.xml"


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def sheet_rows(data: bytes) -> Iterator[list]:
    """Rows of the first sheet of a workbook as lists of str, float, bool or None."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        strings = _shared_strings(zf)
        with zf.open(_first_sheet(zf)) as fh:
            for _, elem in ET.iterparse(fh, events=("end",)):
                if elem.tag != _MAIN + "row":
                    continue
                cells: dict[int, object] = {}
                position = 0
                for c in elem.findall(_MAIN + "c"):
                    ref = c.get("r")
                    position = _column_index(ref) if ref else position
                    kind = c.get("t", "n")
                    if kind == "inlineStr":
                        node = c.find(_MAIN + "is")
                        value = _rich_text(node) if node is not None else None
                    else:
                        v = c.find(_MAIN + "v")
                        raw = v.text if v is not None else None
                        if raw is None or kind == "e":
                            value = None
                        elif kind == "s":
                            value = strings[int(raw)]
                        elif kind == "str":
                            value = _unescape(raw)
                        elif kind == "b":
                            value = raw.strip() == "1"
                        else:
                            value = float(raw)
                    cells[position] = value
                    position += 1
                elem.clear()
                yield [cells.get(i) for i in range(max(cells) + 1)] if cells else []


def _as_number(v):
    if v is None or isinstance(v, float):
        return v
    if isinstance(v, bool):
        return float(v)
    try:
        return float(str(v).strip())
    except ValueError:
        return None


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    return str(int(v)) if float(v).is_integer() else repr(v)


def _typed(values: list, dtype: T.DataType):
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        nums = [_as_number(v) for v in values]
        return pd.array([int(x) if x is not None and float(x).is_integer() else None for x in nums],
                        dtype="Int64")
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return pd.array([_as_number(v) for v in values], dtype="Float64")
    if isinstance(dtype, T.BooleanType):
        return pd.array([v if isinstance(v, bool) or v is None else None for v in values], dtype="boolean")
    return pd.Series([_as_text(v) for v in values], dtype=object)


def _frames(content: bytes, source: str, schema: T.StructType, source_column: str | None) -> Iterator[pd.DataFrame]:
    rows = sheet_rows(content)
    header = next(rows, [])
    names = {name: i for i, name in enumerate(header) if isinstance(name, str)}
    chunk: list[list] = []

    def emit(block: list[list]) -> pd.DataFrame:
        data = {}
        for f in schema.fields:
            if f.name == source_column:
                data[f.name] = pd.Series([source] * len(block), dtype=object)
                continue
            i = names.get(f.name)
            values = [r[i] if i is not None and i < len(r) else None for r in block]
            data[f.name] = _typed(values, f.dataType)
        return pd.DataFrame(data, columns=[f.name for f in schema.fields])

    for row in rows:
        if not row or all(v is None for v in row):
            continue
        chunk.append(row)
        if len(chunk) >= CHUNK_ROWS:
            yield emit(chunk)
            chunk = []
    if chunk:
        yield emit(chunk)


def _parser(schema_json: str, source_column: str | None):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        schema = T.StructType.fromJson(json.loads(schema_json))
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = unquote(posixpath.basename(path))
                yield from _frames(bytes(content), name, schema, source_column)
    return parse


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType, source_column: str | None = None,
                   pattern: str = "*.xlsx") -> DataFrame:
    """All workbooks of ``folder`` (first sheet each) as one DataFrame of ``schema``.

    The first sheet row is the header; a schema field is matched to the header
    cell of the same name and is NULL where the sheet lacks it.
    ``source_column``, when given, is set to each row's workbook file name.
    """
    ship_package(spark)
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", pattern)
             .load(folder)
             .select("path", "content"))
    return files.mapInPandas(_parser(schema.json(), source_column), schema)
