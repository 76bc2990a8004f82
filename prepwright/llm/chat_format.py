"""Format conversations for chat training by columnar byte assembly.

A turn reads ``<turn ROLE>`` line feed, text, ``</turn>`` line feed.  A backslash in front of a
control string or another backslash marks it as plain text, so any text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepwright.session import ship_package

CLOSE = "</turn>\n"
#: Bytes assembled at once; a longer conversation is assembled by itself.
CHUNK_BYTES = 4_000_000
_SCHEMA = "conv_id long, formatted string, loss_spans array<struct<start:int,end:int>>"
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>\n((?:[^\\<]|\\.|<(?!/?turn))*+)</turn>\n", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)


def _escape(text: Column, marks: list[str]) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for mark in marks:
        text = F.replace(text, F.lit(mark), F.lit("\\" + mark))
    return text


def _assemble(turns: pa.Table) -> Iterator[pa.RecordBatch]:
    """Lay headers, texts and closings of whole conversations into one output buffer per chunk."""
    roles = turns["role"].combine_chunks().dictionary_encode()
    heads = [f"<turn {r}>\n" for r in roles.dictionary.to_pylist()]
    fixed = [h.encode() for h in heads] + [CLOSE.encode()]
    texts = turns["text"].combine_chunks().cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.chunk(0)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    code = roles.indices.to_numpy(zero_copy_only=False)
    fixed_at = np.cumsum([0] + [len(f) for f in fixed])
    new = turns["first"].to_numpy()
    new[0] = True
    begin = np.append(np.flatnonzero(new), len(new))
    sizes = np.diff(offsets) + np.diff(fixed_at)[code] + len(CLOSE)
    ends = np.cumsum(np.add.reduceat(sizes, begin[:-1]))
    ids = turns["conv_id"].combine_chunks()
    chars = turns["chars"].to_numpy()
    head_chars = np.array([len(h) for h in heads])[code]
    learnt = turns["learnt"].to_numpy()

    at = 0
    while at < len(begin) - 1:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, side="right")))
        a, b = begin[at], begin[to]
        source = np.concatenate([data[offsets[a]: offsets[b]], np.frombuffer(b"".join(fixed), dtype=np.uint8)])
        shift = offsets[b] - offsets[a]
        start = np.stack([shift + fixed_at[code[a:b]], offsets[a:b] - offsets[a],
                          np.full(b - a, shift + fixed_at[-2])], axis=1).ravel()
        length = np.stack([np.diff(fixed_at)[code[a:b]], np.diff(offsets[a: b + 1]),
                           np.full(b - a, len(CLOSE))], axis=1).ravel()
        place = np.cumsum(length) - length
        index = np.arange(length.sum()) + np.repeat(start - place, length)
        out = np.empty(len(index), dtype=np.uint8)
        np.take(source, index, out=out)
        edges = np.append(0, ends[at:to] - done)

        turn_chars = head_chars[a:b] + chars[a:b] + len(CLOSE)
        before = np.cumsum(turn_chars) - turn_chars
        owner = np.repeat(np.arange(to - at), np.diff(begin[at: to + 1]))
        text_start = before - before[begin[at:to] - a][owner] + head_chars[a:b]
        use = learnt[a:b]
        spans = pa.StructArray.from_arrays(
            [pa.array(text_start[use], pa.int32()), pa.array((text_start + chars[a:b])[use], pa.int32())], ["start", "end"])
        count = np.append(0, np.cumsum(np.bincount(owner[use], minlength=to - at)))
        kind = pa.int32() if edges[-1] < 2**31 else pa.int64()
        text_type = pa.string() if kind == pa.int32() else pa.large_string()
        formatted = pa.Array.from_buffers(text_type, to - at, [None, pa.array(edges, kind).buffers()[1], pa.py_buffer(out)])
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(begin[at:to])), formatted, pa.ListArray.from_arrays(pa.array(count, pa.int32()), spans)],
            ["conv_id", "formatted", "loss_spans"])
        at = to


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hold back the last conversation of each batch until its end is known."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        first = np.flatnonzero(table["first"].to_numpy())
        if len(first):
            whole = pa.concat_tables([*held, table.slice(0, first[-1])])
            if len(whole):
                yield from _assemble(whole)
            held = []
        held.append(table.slice(first[-1] if len(first) else 0))
    if held and len(whole := pa.concat_tables(held)):
        yield from _assemble(whole)


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: its formatted text and the character spans under the loss mask.

    Turns (conv_id, turn, role, text) are taken in order of turn, nulls first, then role and text.  Null roles and
    texts count as empty; repeated rows are kept.  The mask covers the escaped texts of ``learn_role``, without
    headers and closings.
    """
    from pyspark.sql import Window

    ship_package(turns.sparkSession)
    text = _escape(F.col("text"), ["<turn", "</turn"])
    order = ["turn", "role", "text"]
    rows = turns.select("conv_id", "turn", "role", "text")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    return rows.select(
        "conv_id", _escape(F.col("role"), [">"]).alias("role"), text.alias("text"),
        F.length(text).alias("chars"), F.coalesce(F.col("role") == learn_role, F.lit(False)).alias("learnt"),
        (place == 1).alias("first"),
    ).mapInArrow(_run, _SCHEMA)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(_ESCAPED.sub(r"\1", role), _ESCAPED.sub(r"\1", text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turn count, checksums of all turns and of the text under the loss mask."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def read(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, marked in zip(texts, spans):
            turns = read_turns(text)
            every = "".join([f"{role}\n{said}\n" for role, said in turns])
            loss = "".join([_ESCAPED.sub(r"\1", text[s["start"]: s["end"]]) for s in marked])
            rows.append((len(turns), hashlib.sha256(every.encode()).hexdigest(),
                         len(loss), hashlib.sha256(loss.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    found = formatted.withColumn("found", read.asNondeterministic()("formatted", "loss_spans"))
    return found.select("conv_id", "found.*", F.length("formatted").cast("long").alias("formatted_chars"))
