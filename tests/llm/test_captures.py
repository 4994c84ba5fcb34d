"""Captures written, indexed, found and read back."""

from __future__ import annotations

import hashlib
import re

from sqlweave.llm import captures, queries
from sqlweave.session import work_dir


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(captures, "BLOCK_LINES", 7)
    monkeypatch.setattr(captures, "FILE_LINES", 40)
    # Made-up pages: equal and empty bodies, line ends like the file's own, odd and repeated URLs.
    same, short = "é<p>\r\n\r\nWARC/1.1\r\n" * 60, "short"
    bodies = [None, "", same, short, same + "x", "\r\n\r\n", "퟿\U0001f600 \n"]
    urls = [None, "http://b.Example/x y\n", "https://a.b.example/?q=1#t", "no scheme", "http://a.b.example/é"]
    urls += [f"http://c.example/{end}" for end in ("\u00a0", "\u3000", "\u0085", "\u2028")]
    rows = [(i, urls[i % 9], bodies[i % 7]) for i in range(150)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = work_dir(spark, "test-tables")
    pages.repartition(3).write.parquet(f"{folder}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in queries.capture_archive(spark, folder).collect()}
    last = {b: max(i for i, _, x in rows if x == b) for b in bodies}
    for i, _, body in rows:
        data = (body or "").encode()
        revisit = len(data) >= 1000 and last[body] != i
        want = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last[body] if revisit else None)
        assert got[i] == want
    assert len(got) == 150


def test_files_are_warc(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>hi"), (2, None, None)], "page_id long, url string, html string")
    folder = work_dir(spark, "test-archive")
    captures.write_archive(pages.coalesce(1), folder)
    (path,) = [r.path for r in captures.archive_files(spark, folder).collect()]
    data = open(re.sub("^file:", "", path), "rb").read()
    heads = [h for _, _, h in captures._records(path)]
    assert [h["warc-record-id"] for h in heads] == ["<urn:capture:1>", "<urn:capture:2>"]
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and data.endswith(b"\r\n\r\n")


def test_unknown_keys_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "x")], "page_id long, url string, html string")
    archive, index = work_dir(spark, "test-archive"), work_dir(spark, "test-index")
    captures.write_archive(pages, archive)
    found = captures.index_archive(captures.archive_files(spark, archive), index)
    wanted = spark.createDataFrame([("a",), (None,), ("zz",), ("example,a)/ 1",)], "key string")
    assert [r.key for r in captures.find_captures(wanted, found).collect()] == ["example,a)/ 1"]
    folder = work_dir(spark, "test-tables")
    pages.limit(0).write.parquet(f"{folder}/pages.parquet")
    assert queries.capture_archive(spark, folder).collect() == []
