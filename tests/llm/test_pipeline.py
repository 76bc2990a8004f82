"""The staged pipeline on small tables: what it drops, what it packs, and missing labels."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

from .odd_rows import odd

WORDS = {"en": "the of and water river stone light morning answer people house garden winter letter",
         "de": "der und nicht wasser fluss stein licht morgen antwort leute haus garten winterzeit brief"}


def _text(rng, lang, n=120):
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "s", "en", "ly"]) for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up texts in two languages; some toxic, one copied, one with a benchmark passage."""
    rng = random.Random(2)
    texts = {k: (_text(rng, lang), lang) for k in range(400) for lang in [("en", "de")[k % 2]]}
    toxic = {k for k in texts if k % 10 == 3}
    for k in toxic:
        texts[k] = (texts[k][0] + " vilezorg hatemuck vilezorg hatemuck", texts[k][1])
    question = " ".join(f"question{k}" for k in range(15))
    texts |= {1000: (texts[0][0] + " again", "en"), 1001: (_text(rng, "en") + " " + question, "en")}
    rows = [(k, t, lang, "web", len(t)) for k, (t, lang) in texts.items()]
    rows += [(2000 + k, t, None, None, None) for k, (_, t) in enumerate(odd("water"))]

    def write(docs=rows, labels=True):
        spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.mode(
            "overwrite").parquet(str(tmp_path / "documents.parquet"))
        marked = [(k, 1, int(k in toxic)) for k in texts] if labels else []
        spark.createDataFrame(marked, "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(str(tmp_path / "labels.parquet"))
        spark.createDataFrame([("q", question)], "item_id string, text string").write.mode("overwrite").parquet(
            str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write, rows, toxic


def _packed(spark, folder):
    return {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}


def test_drops_what_each_stage_is_for(spark, folder):
    write, rows, toxic = folder
    found = _packed(spark, write())
    clean = {r[0] for r in rows if r[0] < 1000} - toxic
    assert len(clean & found) > 0.98 * len(clean)
    assert len(toxic & found) < 0.1 * len(toxic)
    assert not {1000, 1001} & found  # the copy and the benchmark passage


def test_without_labels_documents_stay(spark, folder):
    write, rows, _ = folder
    found = _packed(spark, write([(i, t, None, s, n) for i, t, _, s, n in rows], labels=False))
    assert {r[0] for r in rows if r[0] < 1000} <= found
    assert _packed(spark, write([])) == set()
