"""Token-id files with random access: directly addressable codes in Parquet segments.

An id is split into eight-bit chunks.  Level 0 holds the low chunk of every id, the next level
the next chunk of those ids that need one, and so on.  A bitmap per level marks the ids that go on, and
a directory of counts tells how many marks lie before each 512th bit.  Token ``i`` is read by
following its marks down the levels; no other token is decoded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepwright.llm.common import load
from prepwright.llm.tokens import WordEncoder, tokenizer_path
from prepwright.session import scratch_path

END_ID = 2
#: A segment ends after the document that reaches this many tokens.
SEGMENT_TOKENS = 1_000_000
BLOCK_BITS = 512
_DOCS = 256
_SEGMENT = ("part int, segment int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
            "chunks array<binary>, marks array<binary>, ranks array<binary>")


def encode_ids(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunk levels, continuation bitmaps and rank directories of an id array."""
    chunks, marks, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        chunks.append((rest & 255).astype(np.uint8).tobytes())
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        marks.append(bits.tobytes())
        padded = np.append(more, np.zeros(-len(more) % BLOCK_BITS, dtype=bool)).reshape(-1, BLOCK_BITS)
        counts = padded.sum(axis=1)
        ranks.append((np.cumsum(counts) - counts).astype("<u4").tobytes())
        if not more.any():
            return chunks, marks, ranks
        rest = rest[more] >> np.uint32(8)


def decode_ids(chunks: list[bytes], marks: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.frombuffer(chunks[-1], dtype=np.uint8).astype("<u4")
    for chunk, mark in zip(chunks[-2::-1], marks[-2::-1]):
        low = np.frombuffer(chunk, dtype=np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(mark, dtype=np.uint8), count=len(low), bitorder="little").astype(bool)
        low[more] |= ids << np.uint32(8)
        ids = low
    return ids


def token_at(chunks: list[bytes], marks: list[bytes], ranks: list[bytes], i: int) -> int:
    """The id at place ``i`` of a segment, from one chunk per level."""
    value = 0
    for level, (chunk, mark, rank) in enumerate(zip(chunks, marks, ranks)):
        value |= chunk[i] << (8 * level)
        if not mark[i >> 3] >> (i & 7) & 1:
            break
        block = i // BLOCK_BITS
        before = int.from_bytes(mark[block * BLOCK_BITS // 8: (i >> 3) + 1], "little") & ((1 << (i - block * BLOCK_BITS)) - 1)
        i = int.from_bytes(rank[4 * block: 4 * block + 4], "little") + before.bit_count()
    return value


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Tokenise documents (doc_id, text), end each with id 2 and write the ids in ascending doc_id order.

    Null text counts as empty.  Files follow each other by ``part``, segments within a file by ``segment``.
    """
    vocabulary = tokenizer or tokenizer_path()
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, part, segment = WordEncoder.shared(vocabulary), TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def flush() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            row = (part, segment, len(ids), doc_ids, [len(p) // 4 for p in parts], *encode_ids(ids))
            return pd.DataFrame([row], columns=["part", "segment", "n_tokens", "doc_ids", "doc_tokens",
                                                "chunks", "marks", "ranks"])

        for pdf in batches:
            for k in range(0, len(pdf), _DOCS):
                rows = pdf.iloc[k: k + _DOCS]
                for doc_id, ids in zip(rows["doc_id"], encoder.encode(rows["text"].tolist())):
                    doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                    parts.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_TOKENS:
                        yield flush()
                        doc_ids, parts, size, segment = [], [], 0, segment + 1
        if parts:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(run, _SEGMENT).write.option("compression", "zstd").parquet(path)


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """Tokens before each segment, over all files: totals per file first, then within each file."""
    segments = spark.read.schema(_SEGMENT).parquet(path).select("part", "segment", "n_tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    within = segments.withColumn("within", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return within.join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("within")).alias("before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: part, segment, ``place`` of its first token in the segment, n_tokens and its ids as bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                data = decode_ids(list(row.chunks), list(row.marks)).tobytes()
                counts = np.asarray(row.doc_tokens, dtype=np.int64)
                ends = np.cumsum(counts)
                yield pd.DataFrame({
                    "part": row.part, "segment": row.segment, "doc_id": pd.array(list(row.doc_ids), dtype="Int64"),
                    "place": ends - counts, "n_tokens": counts,
                    "ids": [data[4 * (e - n): 4 * e] for e, n in zip(ends.tolist(), counts.tolist())],
                })

    segments = spark.read.schema(_SEGMENT).parquet(path).drop("ranks", "n_tokens")
    return segments.mapInPandas(run, "part int, segment int, doc_id long, place long, n_tokens long, ids binary")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, read the files back and return each document's place and checksum.

    ``start`` counts the ids of all documents with a smaller doc_id.
    """
    path = scratch_path(spark, "token-files")
    write_token_files(load(spark, folder, "documents"), path)
    docs = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return docs.join(segment_starts(spark, path), ["part", "segment"]).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
