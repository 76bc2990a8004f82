"""Packed sequences and token files hold every token id once."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from prepwright.llm.pack import pack, plan
from prepwright.llm.token_files import decode_ids, encode_ids, read_token_files, segment_starts, token_at, write_token_files
from prepwright.llm.tokens import tokenizer_path
from prepwright.session import scratch_path

from .odd_rows import documents, odd


def _ids(text, end):
    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("lengths", [[], [1], [1024], [1023, 1], [5000, 3], list(range(1, 900)), [33] * 500, [700] * 90])
def test_plan_covers_all_tokens_without_padding(lengths):
    sequences = plan(lengths)
    seen = sorted(piece for s in sequences for piece in s)
    where = {}
    for doc, start, n in seen:
        assert n > 0 and where.get(doc, 0) == start
        where[doc] = start + n
    assert where == dict(enumerate(lengths))
    sizes = [sum(p[2] for p in s) for s in sequences]
    short = [n for n in sizes if n < 1024]
    assert max(sizes, default=0) <= 1024 and len(short) == len(set(short)) and all(n & (n - 1) == 0 for n in short)


def test_packed_ids(spark):
    texts = [t for t in odd() if t[0] != 6] + [(10 + k, "some words " * k) for k in range(90)]
    pieces = pack(documents(spark, texts)).toPandas()
    for _, s in pieces.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert (s["offset"].to_numpy() == np.append(0, s["length"].cumsum()[:-1])).all()
    for doc_id, text in texts:
        own = pieces[pieces["doc_id"].isna() if doc_id is None else pieces["doc_id"] == doc_id].sort_values("start")
        assert np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist() == _ids(text, 0)
    assert pack(documents(spark, texts).limit(0)).isEmpty()


def test_any_token_by_its_place():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 50_000, 5000), np.array([0, 255, 256, 65_535, 65_536, 2**32 - 1]), np.arange(200), np.array([], dtype=int)):
        chunks, marks, ranks = encode_ids(ids)
        assert decode_ids(chunks, marks).tolist() == ids.tolist()
        assert [token_at(chunks, marks, ranks, i) for i in range(len(ids))] == ids.tolist()


def test_token_files(spark, monkeypatch):
    texts = odd() + [(10 + k, f"text {k} " * k) for k in range(60)]
    path = scratch_path(spark, "test-token-files")
    write_token_files(documents(spark, texts).repartition(3), path)
    starts = segment_starts(spark, path)
    docs = read_token_files(spark, path).join(starts, ["part", "segment"]).toPandas()
    docs["start"] = docs["before"] + docs["place"]
    docs = docs.sort_values("start")
    assert len(docs) == len(texts)
    assert docs["doc_id"].fillna(-1).is_monotonic_increasing
    assert docs["start"].tolist() == [0, *docs["n_tokens"].cumsum()[:-1]]
    want = sorted((-1 if i is None else i, zlib.crc32(np.array(_ids(t, 2), dtype="<u4").tobytes())) for i, t in texts)
    assert sorted(zip(docs["doc_id"].fillna(-1), map(zlib.crc32, docs["ids"]))) == want
