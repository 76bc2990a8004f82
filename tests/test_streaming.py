"""The review ingest appends each review exactly once across restarts and re-deliveries."""

from __future__ import annotations

import os
import tempfile

import duckdb

from prepwright.streaming import reviews


def _write_part(folder: str, name: str, sql: str, source: str) -> None:
    con = duckdb.connect()
    con.execute(f"COPY ({sql.format(src=f'read_parquet({source!r})')}) TO '{os.path.join(folder, name)}' "
                "(FORMAT PARQUET)")


def test_ingest_survives_restart_and_redelivery(spark, sf0001):
    source = os.path.join(sf0001, "course_reviews.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    # First delivery: the reviews that arrived before the median arrival time.
    _write_part(feed, "course_reviews-1.parquet",
                "SELECT * FROM {src} WHERE ingested_at < (SELECT median(ingested_at) FROM {src})", source)
    reviews.ingest_reviews(reviews.review_stream(spark, feed, "course_reviews*.parquet"), table, checkpoint)
    first = spark.read.parquet(table).count()
    # A restart with nothing new changes nothing.
    reviews.ingest_reviews(reviews.review_stream(spark, feed, "course_reviews*.parquet"), table, checkpoint)
    assert spark.read.parquet(table).count() == first
    # Second delivery: the whole feed, so every early review arrives a second time.
    _write_part(feed, "course_reviews-2.parquet", "SELECT * FROM {src}", source)
    reviews.ingest_reviews(reviews.review_stream(spark, feed, "course_reviews*.parquet"), table, checkpoint)
    out = spark.read.parquet(table)
    distinct = duckdb.connect().execute(f"SELECT count(DISTINCT review_id) FROM read_parquet('{source}')").fetchone()[0]
    assert out.count() == distinct
    assert out.select("review_id").distinct().count() == distinct


def test_one_file_and_part_files_give_the_same(spark, sf0001, monkeypatch):
    monkeypatch.setattr(reviews, "FILES_PER_BATCH", 2)
    source = spark.read.parquet(os.path.join(sf0001, "course_reviews.parquet"))
    work = tempfile.mkdtemp(prefix="stream-parts-")
    source.repartition(5).write.parquet(os.path.join(work, "course_reviews.parquet"))
    for job in (reviews.review_stream_ingest, reviews.stream_fitted_transform, reviews.streaming_null_monitor):
        whole, parts = job(spark, sf0001), job(spark, work)
        if "rating_std" in whole.columns:  # sums in another order may differ in the last digit
            whole, parts = (d.selectExpr("review_id", "round(rating_std, 6)", "round(progress_capped, 6)") for d in (whole, parts))
        assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty() and not parts.isEmpty()
        assert job(spark, work).count() == parts.count()  # a restart changes nothing
