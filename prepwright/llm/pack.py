"""Pack tokenised documents into fixed-length training sequences with almost no padding.

Whole windows are cut from long documents.  For the remaining tails, shallow length
combinations that fill a window are enumerated, and non-negative least squares finds how
often to repeat each to match the tails' length histogram.  Leftover tails are cut to fill the gaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.llm.common import load
from prepwright.llm.tokens import WordEncoder, tokenizer_path

WINDOW = 1024
END_ID = 0
#: Tails are matched by length in units of a 32nd of a window, at most four to a sequence.
UNITS = 32
DEPTH = 4
#: Tokens that one task gathers before it packs them; bounds its memory.
BLOCK_TOKENS = 4_000_000
_DOCS = 256
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@lru_cache
def combinations(units: int = UNITS, depth: int = DEPTH) -> np.ndarray:
    """Every way to fill a window with up to ``depth`` tails: a column counts the tails of each length unit."""
    found: list[list[int]] = []

    def extend(parts: list[int], least: int, left: int) -> None:
        if left == 0:
            found.append(parts)
        elif len(parts) < depth:
            for part in range(least, left + 1):
                extend([*parts, part], part, left - part)

    extend([], 1, units)
    return np.stack([np.bincount(p, minlength=units + 1)[1:] for p in found], axis=1).astype(float)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimise ``|a x - b|`` over ``x >= 0`` by an active set of columns."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, b.sum()):
            break
        active[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            bad = active & (trial <= 0)
            if not bad.any():
                x = trial
                break
            step = (x[bad] / np.maximum(x[bad] - trial[bad], 1e-300)).min()
            x = np.maximum(x + step * (trial - x), 0)
            active &= x > 1e-12
            x[~active] = 0
    return x


def plan(lengths: list[int], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document number, start, length) that hold every token of the documents once.

    All sequences are full but for at most one per power of two below the window, which is full at
    that power.  So nothing is padded, whatever the lengths are.
    """
    out: list[list[tuple[int, int, int]]] = []
    tails: list[list[tuple[int, int, int]]] = [[] for _ in range(UNITS)]
    for doc, n in enumerate(lengths):
        full = n - n % window
        out += [[(doc, k, window)] for k in range(0, full, window)]
        if n > full:
            tails[(n - full - 1) * UNITS // window].append((doc, full, n - full))

    mixes = combinations()
    repeats = np.floor(nonnegative_least_squares(mixes, np.array([float(len(t)) for t in tails])) + 1e-6).astype(int)
    mixed: list[list[tuple[int, int, int]]] = []
    for mix in np.flatnonzero(repeats):
        units = np.repeat(np.arange(UNITS), mixes[:, mix].astype(int)).tolist()
        need = np.bincount(units, minlength=UNITS)
        for _ in range(repeats[mix]):
            if any(len(tails[u]) < need[u] for u in units):
                break
            mixed.append([tails[u].pop() for u in units])

    rest = [t for group in tails for t in group]
    left = sum(t[2] for t in rest)
    gaps = sum(window - sum(p[2] for p in s) for s in mixed)
    while gaps > left:
        s = mixed.pop()
        size = sum(p[2] for p in s)
        rest += s
        left, gaps = left + size, gaps - (window - size)

    def fill(sequence: list[tuple[int, int, int]], size: int) -> None:
        while size:
            doc, start, n = rest.pop()
            cut = min(n, size)
            sequence.append((doc, start, cut))
            if n > cut:
                rest.append((doc, start + cut, n - cut))
            size -= cut

    for s in mixed:
        fill(s, window - sum(p[2] for p in s))
        out.append(s)
    left -= gaps
    while left:
        size = window if left >= window else 1 << (left.bit_length() - 1)
        out.append([])
        fill(out[-1], size)
        left -= size
    return out


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, cached_words: int | None = None) -> DataFrame:
    """Tokenise and pack documents (doc_id, text); one row per piece, with its token ids.

    A document is its ids and a final id 0; null text counts as empty.  ``start`` is the piece's place in
    its document, ``offset`` its place in the sequence, ``ids`` its tokens as little-endian 32-bit numbers.
    Each task packs its own documents in blocks, so texts and tokens are never shuffled.  Repeated rows are
    packed as often as they occur.  ``cached_words`` bounds the encoded words that a Python worker keeps (about 400
    bytes each); fewer take less memory and more time.
    """
    path = tokenizer or tokenizer_path()
    end = np.array([END_ID], dtype="<u4").tobytes()

    def rows(block: list[tuple[int, bytes]], first: int) -> tuple[pd.DataFrame, int]:
        sequences = plan([len(ids) // 4 for _, ids in block], window)
        found = []
        for k, pieces in enumerate(sequences, first):
            offset = 0
            for doc, start, n in pieces:
                doc_id, ids = block[doc]
                found.append((doc_id, start, n, len(ids) // 4, k, offset, ids[4 * start: 4 * (start + n)]))
                offset += n
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pd.DataFrame(found, columns=names).astype({"doc_id": "Int64"}), first + len(sequences)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder = WordEncoder.shared(path, cached_words)
        following = TaskContext.get().partitionId() << 36
        block, size = [], 0
        for pdf in batches:
            for k in range(0, len(pdf), _DOCS):
                part = pdf.iloc[k: k + _DOCS]
                for doc_id, ids in zip(part["doc_id"], encoder.encode(part["text"].tolist())):
                    block.append((None if pd.isna(doc_id) else int(doc_id), ids + end))
                    size += len(ids) // 4 + 1
                if size >= BLOCK_TOKENS:
                    out, following = rows(block, following)
                    yield out
                    block, size = [], 0
        if block:
            yield rows(block, following)[0]

    return docs.select("doc_id", "text").mapInPandas(run, _PIECES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents; one row per piece with the checksum of its ids."""
    pieces = pack(load(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
