"""Payload decoding, archives, file and table writers, partition replacement and streams."""

from __future__ import annotations

import base64
import gzip
import io
import json
import os
import tarfile

import pytest
from pyspark.sql import functions as F
from sqlweave.session import work_dir
from sqlweave.sinks import writers
from sqlweave.sources.archive import DamagedArchive, archive_members, archive_scan, expand_archives
from sqlweave.sources.files import lines_of, text_lines_scan


# -- payloads ----------------------------------------------------------------------


def python_fields(raw):
    if raw is None:
        return None, None
    try:
        obj = json.loads(bytes(raw).decode("utf-8", errors="replace"))
    except ValueError:
        return None, None
    if not isinstance(obj, dict):
        return None, None

    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))

    return text(obj.get("key")), text(obj.get("value"))


# -- archives -----------------------------------------------------------------------

def make_archive(members, directories=()) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for d in directories:
            info = tarfile.TarInfo(d)
            info.type = tarfile.DIRTYPE
            tar.addfile(info)
        for name, body in members:
            info = tarfile.TarInfo(name)
            info.size = len(body)
            tar.addfile(info, io.BytesIO(body))
    return buf.getvalue()


def test_archive_members_follow_the_rules():
    good = make_archive([("d/x", "é".encode()), ("e", b""), ("bad", b"a\xffb")], directories=["d/"])
    assert archive_members(good) == [("d/x", "é"), ("e", ""), ("bad", "a�b")]
    with pytest.raises(DamagedArchive):
        archive_members(good[: len(good) // 2])
    with pytest.raises(DamagedArchive):
        archive_members(gzip.compress(b"plain text, not a tar"))
    with pytest.raises(DamagedArchive):
        archive_members(b"not gzip at all")
    raw = gzip.decompress(good)
    cut = gzip.compress(raw[:700])
    with pytest.raises(DamagedArchive):
        archive_members(cut)


def test_expand_archives_skips_damaged_files_whole(spark):
    good = make_archive([("logs/a.tsv", b"k\tv\n")])
    rows = [("ok.tar.gz", good), ("cut.tar.gz", good[:-30]), ("plain.tar.gz", b"hello")]
    files = spark.createDataFrame(rows, "path string, content binary")
    assert [tuple(r) for r in expand_archives(files).collect()] == [("logs/a.tsv", "k\tv\n")]
    with pytest.raises(Exception):
        expand_archives(files, fail_on_error=True).collect()


def test_archive_scan_reads_a_folder(spark):
    folder = work_dir(spark, "archives").removeprefix("file:")
    os.makedirs(folder)
    with open(os.path.join(folder, "one.tar.gz"), "wb") as fh:
        fh.write(make_archive([("m1", b"x"), ("m2", b"y")]))
    assert sorted(tuple(r) for r in archive_scan(spark, folder).collect()) == [("m1", "x"), ("m2", "y")]


def test_lines_of_member_content(spark):
    df = spark.createDataFrame([("a\n\nb",), ("a\n",), ("",), ("a\n\n",)], "c string")
    assert [r.l for r in df.select(lines_of(F.col("c")).alias("l")).collect()] == \
        [["a", "", "b"], ["a"], [], ["a", ""]]


# -- files and tables ------------------------------------------------------------------

@pytest.mark.parametrize("fmt", ["orc", "parquet", "json"])
def test_file_sink_overwrites_and_reads_back(spark, fmt):
    df = spark.createDataFrame([(1, 2, None), (1, 2, None), (3, None, "x")], "a bigint, b int, c string")
    path = work_dir(spark, f"roundtrip-{fmt}")
    writers.file_sink(df, path, fmt)
    writers.file_sink(df, path, fmt, partitions=3)
    back = spark.read.format(fmt).load(path).select("a", "b", "c")
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_delimited_text_sink_keeps_columns_in_place(spark):
    df = spark.createDataFrame([("a", None, "c"), (None, None, None)], "x string, y string, z string")
    path = work_dir(spark, "text-sink")
    writers.delimited_text_sink(df, path)
    assert sorted(r.value for r in text_lines_scan(spark, path).collect()) == ["\t\t", "a\t\tc"]


def test_table_sink_aligns_columns_by_name(spark):
    table = "sink_align_check"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} (b string, a bigint) USING parquet LOCATION '{work_dir(spark, table)}'")
    df = spark.createDataFrame([(1, "x"), (2, None)], "a bigint, b string")
    writers.table_sink(spark, df, table, "parquet", staging_path=work_dir(spark, "stage"))
    writers.table_sink(spark, df, table, "parquet")
    assert sorted((r.a, r.b) for r in spark.table(table).collect()) == [(1, "x"), (2, None)]


# -- streams --------------------------------------------------------------------------


RECORDS = [
    (b"k1", b'{"key":"k1","value":"a"}', "t", 0, 1),
    (b"k2", b'{"key":"k2","value":"b"}', "t", 0, 2),
    (b"k3", b'{"key":"k3","value":"c"}', "t", 0, 3),
    (None, b"{broken", "t", 0, 4),
    (b"k", b"hi", "t", 0, 5),
]
SCHEMA = "key binary, value binary, topic string, partition int, offset bigint"


def record_stream(spark, rows):
    folder = work_dir(spark, "records")
    spark.createDataFrame(rows, SCHEMA).write.parquet(folder)
    return spark.readStream.schema(SCHEMA).parquet(folder), folder


def run_to_end(query):
    query.awaitTermination()
    assert query.exception() is None
