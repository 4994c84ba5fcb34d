"""Large archives read once, and their lines loaded into a table."""

from __future__ import annotations

import gzip
import io
import random
import re
import tarfile
import zlib
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from sqlweave.jobs.archive_load import load_archives
from sqlweave.sources import archive
from sqlweave.sources.archive import DamagedArchive, archive_members, expand_archives, staged_members


def packed(members) -> bytes:
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as tar:
        for name, body in members:
            info = tarfile.TarInfo(name)
            info.size = len(body)
            tar.addfile(info, io.BytesIO(body))
    return out.getvalue()


def damaged(data: bytes) -> dict[str, bytes]:
    """Made-up kinds of damage; all leave the first members readable."""
    plain = gzip.decompress(data)
    packer = zlib.compressobj(wbits=31)
    cut_behind_marker = packer.compress(plain) + packer.flush(zlib.Z_SYNC_FLUSH)
    wrong_data = bytearray(data)
    wrong_data[-9:-8] = b"\xff"
    return {
        "checksum": data[:-8] + bytes([data[-8] ^ 1]) + data[-7:],
        "length": data[:-1] + bytes([data[-1] ^ 1]),
        "no trailer": data[:-8],
        "half a trailer": data[:-3],
        "cut off": data[: len(data) // 2],
        "no end of data": cut_behind_marker,
        "invalid behind the marker": cut_behind_marker + b"\x07" * 40,
        "more behind the marker": gzip.compress(plain + b"x"),
    }


def as_files(spark, contents: dict[str, bytes]):
    return spark.createDataFrame(list(contents.items()), "path string, content binary").repartition(2)


def test_only_whole_archives_give_members(spark, monkeypatch):
    monkeypatch.setattr(archive, "BATCH_BYTES", 1000)
    rng = random.Random(1)
    members = [("logs/a", rng.randbytes(3_000_000)), ("logs/a", b"again"), ("empty", b""), *((f"m/{i}", b"x\n" * i) for i in range(700))]
    good = packed(members)
    files = as_files(spark, {"good": good, "text": b"no archive", "gzip": gzip.compress(b"no tar"), **damaged(good)})
    want = Counter((name, body.decode("utf-8", "replace")) for name, body in members)
    for found in (staged_members(files).select("file_name_", "content_"), expand_archives(files)):
        assert Counter(map(tuple, found.collect())) == want
    with pytest.raises(Exception, match="DamagedArchive"):
        staged_members(files, fail_on_error=True).collect()


def test_flipped_bytes_never_end_the_query():
    rng = random.Random(2)
    data = packed([("logs/a", rng.randbytes(20_000) + b"line\n" * 30_000)])
    kinds = set()
    for _ in range(400):
        broken = bytearray(data)
        broken[rng.randrange(12, len(data))] ^= 1 << rng.randrange(8)
        try:
            gzip.decompress(bytes(broken))
        except Exception as exc:
            kinds.add(type(exc))
            with pytest.raises(DamagedArchive):
                archive_members(bytes(broken))
    assert zlib.error in kinds


# Made-up lines: good ones, and one for every way to be malformed.
LINES = [
    "k\te\t1\tn", "k\te\t007\t", "\t\t0\t  ", " k\té\t9223372036854775807\tn", "k\te\t9223372036854775808\tn", "k\te\t1",
    "k\te\t1\tn\tx", "k\te\t-1\tn", "k\te\t1\r\tn", "k\te\t\tn", "", "k\te\t1.0\tn", "k\te\t１\tn", "k\te\t2\tn\r",
]


def plain_load(members):
    good, bad = [], []
    for name, text in members:
        lines = text.split("\n")
        found = re.fullmatch(r"logs/(\d{4}-\d\d-\d\d)/[^/]+", name)
        try:
            day = found and date.fromisoformat(found[1]).isoformat()
        except ValueError:
            day = None
        for line in lines[:-1] if lines[-1] == "" else lines:
            part = line.split("\t")
            if day and len(part) == 4 and re.fullmatch("[0-9]+", part[2]) and int(part[2]) < 2**63:
                good.append((day, name, part[0], part[1], int(part[2]), part[3]))
            else:
                bad.append((name, line))
    return Counter(good), Counter(bad)


def test_lines_are_loaded_or_set_apart(spark):
    body = "\n".join(LINES)
    names = ["logs/2024-03-01/a.tsv", "logs/2024-02-30/a.tsv", "logs/2024-03-02/b/c", "info/x", "logs/2024-03-02/é"]
    members = [(n, t) for n in names for t in (body, body + "\n", "", "\n\n")]
    data = packed([(n, t.encode()) for n, t in members])
    table, rejected = "test_archive_lines", "test_archive_rejected"
    load_archives(spark, as_files(spark, {"old": packed([("logs/2024-01-01/a", b"k\te\t1\tn"), ("logs/2024-03-01/a", b"k\te\t1\tn")])}), table, rejected, "old")
    good, bad = plain_load(members)
    for _ in range(2):  # the second run changes nothing
        result = load_archives(spark, as_files(spark, {"new": data, "bad": data[:-1]}), table, rejected)
        assert Counter(map(tuple, result.rows.collect())) == good
        assert (result.good, result.rejected) == (good.total(), bad.total())
        rows = spark.table(rejected).where("load = 'all'").select("file_name_", "line").collect()
        assert Counter(map(tuple, rows)) == bad
    kept = spark.table(table).where("dt = '2024-01-01'").collect()
    assert len(kept) == 1 and spark.table(table).count() == good.total() + 1
    assert load_archives(spark, as_files(spark, {"none": b""}), table, rejected).rows.collect() == []


def test_lines_are_not_sorted_to_be_written(spark, monkeypatch):
    spark.sql("CREATE TABLE IF NOT EXISTS test_sorting (n long, dt string) USING parquet PARTITIONED BY (dt)")
    insert = "EXPLAIN INSERT INTO test_sorting SELECT id, string(id) FROM range(9)"
    plans = []
    for name in ("parquet", "insertInto"):  # the staged lines, then the table
        def write(writer, *args, plain=getattr(DataFrameWriter, name), **options):
            plans.append(spark.sql(insert).first()[0])
            return plain(writer, *args, **options)

        monkeypatch.setattr(DataFrameWriter, name, write)
    data = packed([("logs/2024-03-01/a", b"k\te\t1\tn\nx")])
    load_archives(spark, as_files(spark, {"new": data}), "test_unsorted_lines", "test_unsorted_rejected")
    assert ["Sort" in plan for plan in plans] == [False, False]
    assert "Sort" in spark.sql(insert).first()[0]  # the session is as it was
