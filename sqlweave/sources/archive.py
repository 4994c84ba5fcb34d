"""tar.gz files expanded to one row per regular member, in memory on the executors.

Input rows follow Spark's ``binaryFile`` listing (``path``, ``content``, ...),
so ``archive_scan`` reads a folder of archives directly. Each archive is read
twice as a stream, never extracted to disk and never decompressed whole:

1. a checking pass reads every member to the end of the gzip stream, which
   verifies the gzip CRC and length, each member's size and the tar end
   marker with nothing but zero padding after it;
2. only an archive that passes is read again, member by member, and its
   rows are yielded in small batches.

Any damage anywhere skips the whole file, or fails the task when asked to.
Memory holds the compressed file and one member at a time. An archive
cannot be split, so each file is one task's unit of work; ``binaryFile``
packs files into partitions of about ``spark.sql.files.maxPartitionBytes``.

For large archives ``staged_members`` decompresses each file only once: its
members go to the shared checkpoint folder as they are read, and come out of it
only if the end of the file proved that nothing before it was damaged.
"""

from __future__ import annotations

import gzip
import io
import tarfile
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlweave.session import cut_lineage

NAMES = ["file_name_", "content_"]
OUTPUT_SCHEMA = "file_name_ string, content_ string"
BATCH_ROWS = 256
BATCH_BYTES = 16 << 20
BLOCK = 512
CHUNK = 1 << 20


class DamagedArchive(ValueError):
    """A file is not a complete, readable tar.gz archive."""


def _read_member(tar: tarfile.TarFile, member: tarfile.TarInfo, keep: bool) -> bytes:
    handle = tar.extractfile(member)
    if handle is None:
        raise DamagedArchive(f"member {member.name} has no data")
    parts, size = [], 0
    while True:
        chunk = handle.read(CHUNK)
        if not chunk:
            break
        size += len(chunk)
        if keep:
            parts.append(chunk)
    if size != member.size:
        raise DamagedArchive(f"member {member.name} is cut off")
    return b"".join(parts)


def _members(data: bytes, keep: bool) -> Iterator[tuple[str, str]]:
    """Stream the regular members; with ``keep`` decode their contents, else only check them.

    The tar reader runs over a streaming gzip reader and only ever seeks
    forward, so nothing is decompressed twice within a pass.
    """
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(data), mode="rb") as gz:
            with tarfile.open(fileobj=gz, mode="r:") as tar:
                for member in tar:
                    if not member.isfile():
                        continue
                    body = _read_member(tar, member, keep)
                    yield member.name, (body.decode("utf-8", errors="replace") if keep else "")
                end = tar.offset
            gz.seek(end)
            padding = 0
            while True:
                chunk = gz.read(CHUNK)
                if not chunk:
                    break
                if chunk.strip(b"\0"):
                    raise DamagedArchive("data after the tar end marker")
                padding += len(chunk)
            if padding < BLOCK:
                raise DamagedArchive("tar end marker missing")
    except DamagedArchive:
        raise
    except (tarfile.TarError, EOFError, OSError, ValueError, zlib.error) as exc:
        raise DamagedArchive(f"bad archive: {exc}") from exc


def check_archive(data: bytes) -> None:
    """Raise ``DamagedArchive`` unless the whole file reads cleanly."""
    for _ in _members(data, keep=False):
        pass


def iter_members(data: bytes) -> Iterator[tuple[str, str]]:
    """Regular members of a checked archive, decoded as UTF-8 with U+FFFD."""
    return _members(data, keep=True)


def archive_members(data: bytes) -> list[tuple[str, str]]:
    """Regular members of a tar.gz held in memory; raises ``DamagedArchive`` unless it is whole."""
    check_archive(data)
    return list(iter_members(data))


def _expand(batches: Iterator[pd.DataFrame], fail_on_error: bool) -> Iterator[pd.DataFrame]:
    buffer: list[tuple[str, str]] = []
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            data = bytes(content)
            try:
                check_archive(data)
            except DamagedArchive as exc:
                if fail_on_error:
                    raise DamagedArchive(f"{path}: {exc}") from exc
                continue
            for member in iter_members(data):
                buffer.append(member)
                if len(buffer) >= BATCH_ROWS:
                    yield pd.DataFrame(buffer, columns=["file_name_", "content_"])
                    buffer = []
    if buffer:
        yield pd.DataFrame(buffer, columns=["file_name_", "content_"])


def expand_archives(files: DataFrame, fail_on_error: bool = False) -> DataFrame:
    """Rows ``(file_name_, content_)`` for every regular member of every archive in ``files``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _expand(batches, fail_on_error)

    return files.select("path", "content").mapInPandas(run, OUTPUT_SCHEMA)


def _stage(fail_on_error: bool):
    """Arrow task: all members of each file as they are read, then a row that says whether the file is whole."""

    def rows(read: list[tuple[str, str, str | None, str | None]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, pa.string()) for c in zip(*read, strict=True)], names=["reading", "path", *NAMES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                reading, read, size = uuid.uuid4().hex, [], 0
                try:
                    for name, text in iter_members(content.as_buffer()):
                        read.append((reading, path, name, text))
                        size += len(text)
                        if size >= BATCH_BYTES or len(read) >= 64 * BATCH_ROWS:
                            yield rows(read)
                            read, size = [], 0
                except DamagedArchive as exc:
                    if fail_on_error:
                        raise DamagedArchive(f"{path}: {exc}") from exc
                    continue
                yield rows([*read, (reading, path, None, None)])

    return run


def staged_members(files: DataFrame, fail_on_error: bool = False) -> DataFrame:
    """Rows ``(path, file_name_, content_)`` for every regular member of every whole archive in ``files``.

    Each file is decompressed once, whatever the number and size of its
    members; memory holds the compressed file and about ``BATCH_BYTES`` of text, or one
    member if that is larger. A file that is damaged anywhere gives no rows.
    """
    schema = f"reading string, path string, {OUTPUT_SCHEMA}"
    staged = cut_lineage(files.select("path", "content").mapInArrow(_stage(fail_on_error), schema))
    whole = staged.where("file_name_ IS NULL").select("reading")  # one row per file
    members = staged.where("file_name_ IS NOT NULL").join(whole, "reading", "left_semi")
    return members.select("path", *NAMES)


def archive_scan(
    spark: SparkSession, path: str, glob: str = "*.tar.gz", fail_on_error: bool = False, recursive: bool = True
) -> DataFrame:
    """Expand every tar.gz file below ``path`` (in nested folders too, unless ``recursive`` is off)."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(path)
    return expand_archives(files, fail_on_error)
