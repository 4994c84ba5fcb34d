"""Web captures in WARC files, with an index to find and read single ones.

The index has two levels. Lines sorted by reversed host and path are packed
into compressed blocks; each index file ends with a directory of its blocks'
first keys. A lookup finds the file among the first keys of all files, the
block in that file's directory, the line in the block and then the capture,
each by binary search and a read of just that range.

Archive and index lie in a folder that every task can open with
``pyarrow.fs``: a shared file system, HDFS or an object store.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlweave.llm.shared import shipped, stored, text_bytes

BLOCK_LINES = 2048
# Captures of one index file.
FILE_LINES = 500_000
_END = "\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def capture_key(url: str = "url", id_col: str = "page_id") -> F.Column:
    """Sort key of a capture: host parts from the last to the first, the rest of the URL, and the capture's id."""
    plain = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\x00-\x20]", "%20")
    rest = F.regexp_replace(plain, r"^[^:/?#]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    tail = F.regexp_replace(rest, r"^[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), tail, F.lit(" "), F.col(id_col).cast("string"))


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    body_col: str = "html",
    least_shared: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record for each page; null bodies are empty.

    Of equal bodies of at least ``least_shared`` bytes, that of the largest id
    is stored as a response and the others refer to it as revisits.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), text_bytes(body_col).alias("body"))
    rows = rows.withColumn("digest", F.sha1("body")).withColumn("size", F.octet_length("body"))
    again = rows.where(F.col("size") >= least_shared).groupBy("digest").agg(
        F.max("id").alias("holder"), F.count(F.lit(1)).alias("n")
    )
    again = shipped(stored(again.where("n > 1").select("digest", "holder"), "equal-payloads"))
    full = F.col("holder").isNull() | (F.col("holder") == F.col("id"))
    line = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts], F.lit(_END))
    name = lambda c: F.concat(F.lit("<urn:capture:"), c.cast("string"), F.lit(">"))
    http = F.concat(
        line("HTTP/1.1 200 OK"), line("Content-Type: text/html; charset=utf-8"),
        line("Content-Length: ", F.col("size").cast("string")), F.lit(_END),
    )
    target = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    head = F.concat(
        line("WARC/1.1"),
        line("WARC-Type: ", F.when(full, "response").otherwise("revisit")),
        line("WARC-Record-ID: ", name(F.col("id"))),
        line(f"WARC-Date: {date}"),
        F.coalesce(line("WARC-Target-URI: ", target), F.lit("")),
        line("WARC-Payload-Digest: sha1:", F.col("digest")),
        F.when(full, "").otherwise(F.concat(line(f"WARC-Profile: {_REVISIT}"), line("WARC-Refers-To: ", name(F.col("holder"))))),
        line("Content-Type: application/http; msgtype=response"),
        line("Content-Length: ", (F.length(http) + F.when(full, F.col("size")).otherwise(0)).cast("string")),
        F.lit(_END),
    )
    record = F.concat(head, http, F.when(full, F.col("body").cast("string")).otherwise(""))
    joined = rows.join(again, "digest", "left")
    joined.select(record.alias("value")).write.option("lineSep", 2 * _END).text(folder)


def _open(path: str) -> pa.NativeFile:
    store, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return store.open_input_file(inner)


def _records(path: str) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Offset, length and header of every record of a WARC file, read as a stream."""
    with _open(path) as raw:
        file = BufferedReader(raw, 1 << 20)
        at = 0
        while line := file.readline():
            if not line.strip():
                at += len(line)
                continue
            size, header = len(line), {}
            while (line := file.readline()).strip():
                key, _, value = line.decode("utf-8", "replace").partition(":")
                header[key.lower()] = value.strip(" \t\r\n")  # other white space belongs to the URL
                size += len(line)
            size += len(line) + int(header["content-length"])
            yield at, size, header
            at += size
            file.seek(at)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: where each capture of the given WARC files lies."""
    names = ["url", "id", "path", "offset", "length"]
    for batch in batches:
        for path in batch.column(0).to_pylist():
            rows = []
            for at, size, header in _records(path):
                rows.append((header.get("warc-target-uri"), header["warc-record-id"][13:-1], path, at, size))
                if len(rows) == 50_000:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], _LISTED)
                    rows = []
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], _LISTED)


_LISTED = pa.schema([("url", pa.string()), ("id", pa.string()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _packer(folder: str):
    """Arrow task: write the sorted lines of one partition as an index file; return its first key and path."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))
        store.create_dir(inner, recursive=True)
        name = f"index-{uuid.uuid4().hex}"  # a task that runs twice leaves two files, of which one is listed
        lines: list[bytes] = []
        directory: list[tuple[str, int, int]] = []
        out, at = None, 0

        def pack():
            nonlocal at, lines
            block = zlib.compress(b"\n".join(lines), 6)
            out.write(block)
            directory.append((lines[0].split(b"\t", 1)[0].decode(), at, len(block)))
            at += len(block)
            lines = []

        for batch in batches:
            out = out or store.open_output_stream(f"{inner}/{name}")
            for key, path, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines.append(f"{key}\t{path}\t{offset}\t{length}".encode())
                if len(lines) == BLOCK_LINES:
                    pack()
        if out is None:
            return
        if lines:
            pack()
        tail = zlib.compress(json.dumps(directory).encode())
        out.write(tail + len(tail).to_bytes(8, "big"))
        out.close()
        if directory:
            yield pa.RecordBatch.from_pydict({"first_key": [directory[0][0]], "path": [f"{folder}/{name}"]})

    return run


@dataclass(frozen=True)
class CaptureIndex:
    """First key and path of every index file, sorted by key: one entry for ``FILE_LINES`` captures."""

    first_keys: list[bytes]
    paths: list[str]


def index_archive(archive: DataFrame, folder: str) -> CaptureIndex:
    """Index WARC files, given by a ``path`` column, into ``folder``."""
    listed = archive.select("path").repartition(max(1, archive.count()), "path").mapInArrow(
        _listed, "url string, id string, path string, offset bigint, length bigint"
    )
    lines = stored(listed.select(capture_key("url", "id").alias("key"), "path", "offset", "length"), "capture-lines")
    files = -(-lines.count() // FILE_LINES)
    if not files:
        return CaptureIndex([], [])
    ordered = lines.repartitionByRange(files, "key").sortWithinPartitions("key")
    rows = sorted((r.first_key.encode(), r.path) for r in ordered.mapInArrow(_packer(folder), "first_key string, path string").collect())
    return CaptureIndex([k for k, _ in rows], [p for _, p in rows])


class _IndexFile:
    """One index file, opened for lookups in ascending key order."""

    def __init__(self, path: str):
        self.file = _open(path)
        size = self.file.size()
        tail = int.from_bytes(self.file.read_at(8, size - 8), "big")
        directory = json.loads(zlib.decompress(self.file.read_at(tail, size - 8 - tail)))
        self.first_keys = [k.encode() for k, _, _ in directory]
        self.ranges = [(at, length) for _, at, length in directory]
        self.block, self.keys, self.lines = -1, [], []

    def find(self, key: bytes) -> list[bytes] | None:
        """Path, offset and length of a capture."""
        block = bisect_right(self.first_keys, key) - 1
        if block < 0:
            return None
        if block != self.block:
            at, length = self.ranges[block]
            self.lines = [x.split(b"\t") for x in zlib.decompress(self.file.read_at(length, at)).split(b"\n")]
            self.keys, self.block = [x[0] for x in self.lines], block
        line = bisect_right(self.keys, key) - 1
        return self.lines[line][1:] if line >= 0 and self.keys[line] == key else None


def find_captures(wanted: DataFrame, index: CaptureIndex) -> DataFrame:
    """Where the captures with the wanted keys lie: key, path, offset and length; unknown keys give no row."""
    spark = wanted.sparkSession
    schema = "key string, path string, offset bigint, length bigint"
    if not index.paths:
        return spark.createDataFrame([], schema)
    shared = spark.sparkContext.broadcast(index)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = shared.value.first_keys
        for batch in batches:
            files = [max(0, bisect_right(firsts, k.encode()) - 1) for k in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(files, pa.int32())], names=["key", "file"])

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, opened = None, None
        for batch in batches:
            out = []
            for key, file in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != current:
                    current, opened = file, _IndexFile(shared.value.paths[file])
                if found := opened.find(key.encode()):
                    out.append({"key": key, "path": found[0].decode(), "offset": int(found[1]), "length": int(found[2])})
            yield pa.RecordBatch.from_pylist(
                out, pa.schema([("key", pa.string()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
            )

    keys = wanted.select("key").where("key is not null").mapInArrow(placed, "key string, file int")
    return keys.repartition("file").sortWithinPartitions("file", "key").mapInArrow(looked_up, schema)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: read captures by path, offset and length."""
    kinds = pa.schema([("id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])
    current, file = None, None
    for batch in batches:
        out, held = [], 0
        for path, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if path != current:
                current, file = path, _open(path)
            head, _, block = file.read_at(length, offset).partition(b"\r\n\r\n")
            header = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split(_END)[1:])
            payload = block.partition(b"\r\n\r\n")[2]
            refers = header.get("WARC-Refers-To")
            out.append(
                {
                    "id": header["WARC-Record-ID"][13:-1], "record_type": header["WARC-Type"],
                    "refers_to": refers and refers[13:-1], "payload": payload,
                }
            )
            held += length
            if held > 1 << 24:
                yield pa.RecordBatch.from_pylist(out, kinds)
                out, held = [], 0
        yield pa.RecordBatch.from_pylist(out, kinds)


def read_captures(places: DataFrame) -> DataFrame:
    """Read captures found by ``find_captures``: id, record_type, refers_to and payload (empty for revisits)."""
    stretch = F.floor(F.col("offset") / (64 << 20))
    near = places.select("path", "offset", "length").repartition("path", stretch).sortWithinPartitions("path", "offset")
    return near.mapInArrow(_read, "id string, record_type string, refers_to string, payload binary")


def archive_files(spark, folder: str) -> DataFrame:
    """Paths of the WARC files in a folder."""
    return spark.read.format("binaryFile").load(folder).select("path")
