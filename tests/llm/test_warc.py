"""Archives read back to the pages that went in."""

from __future__ import annotations

import base64
import hashlib

from prepwright.llm.warc import read_archives, write_archives
from prepwright.session import scratch_path

SCHEMA = "page_id long, url string, html string, digest string"


def _round_trip(spark, rows, **options):
    path = scratch_path(spark, "test-warc")
    write_archives(spark.createDataFrame(rows, SCHEMA), path, **options)
    return read_archives(spark, path).collect()


def test_round_trip(spark):
    html = ["<p>a</p>", "", None, "\r\n\r\n", "x\r\n\r\ny\r\n\r\n", "WARC/1.1\r\nContent-Length: 5\r\n\r\n", "\u00e9" * 70_000, "\n", "<p>a</p>", "<p>a</p>"]
    rows = [(k, f"http://host/{k}", h, "x") for k, h in enumerate(html)]
    rows += [(20, None, "b", "x"), (21, "http://h/\r\nWARC-Type: x", "c", "x"), (None, "u", "d", "x")]
    got = {int(r["page_id"]): r for r in _round_trip(spark, rows)}
    assert sorted(got) == sorted(r[0] for r in rows if r[0] is not None)
    first = {}
    for page_id, _, text, _ in rows[:-1]:
        data = (text or "").encode()
        r, original = got[page_id], first.setdefault(data, page_id)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r["payload_bytes"] == len(data)
        if original == page_id:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, data)
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", str(original), None)


def test_repeated_ids_and_small_payloads(spark):
    rows = [(3, "u", "same", ""), (5, "u", "other", ""), (5, "u", "same", ""), (3, "u", "same", "")]
    got = sorted((r["page_id"], r["record_type"], r["payload"] and bytes(r["payload"])) for r in _round_trip(spark, rows))
    assert got == [("3", "response", b"same"), ("3", "response", b"same"), ("5", "response", b"other"), ("5", "revisit", None)]
    assert {r["record_type"] for r in _round_trip(spark, rows, min_bytes=6)} == {"response"}
    assert _round_trip(spark, []) == []
