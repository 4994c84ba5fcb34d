"""Token ids of documents in compressed binary files that give back single documents.

A file follows the seekable Zstandard format: each document is a frame of its own,
and a table of the frames' sizes and checksums ends the file. Any Zstandard tool
unpacks the whole file to one run of little-endian 32-bit ids; a reader that
wants some documents reads the table and decompresses only their frames. The
documents' ids stand in a frame of their own before the table.

Files lie in a folder that every task can open with ``pyarrow.fs``: a shared file
system, HDFS or an object store.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sqlweave.llm.shared import stored

# Numbers of the seekable Zstandard format.
_NAMES_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

# Bytes read at once when neighbouring documents are wanted.
_READ_BYTES = 8 << 20
# Bytes of text, or a single text, encoded at once, and words given to the tokenizer in one piece.
_TEXT_BYTES = 16 << 20
_TOGETHER = 64


class TextEncoder:
    """Turn texts into little-endian 32-bit token ids, each text followed by ``end_id`` unless that is None.

    ``words_apart`` says that the tokenizer drops white space and never joins
    text across it. Of the texts that are encoded together, each different word is then encoded once.
    """

    def __init__(self, tokenizer: str, end_id: int | None = None, words_apart: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.end = b"" if end_id is None else struct.pack("<I", end_id)
        self.words_apart = words_apart

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's ids begin."""
        ids, begins, total = [np.zeros(0, "<u4")], [np.zeros(1, np.int64)], 0
        for at in range(0, len(words), _TOGETHER):
            part = words[at : at + _TOGETHER]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            edges = [0, *accumulate(len(w) + 1 for w in part)]
            places = [*map(found.char_to_token, edges[:-1]), len(found)]
            if None in places:  # a word begins with characters that the tokenizer drops
                places = np.searchsorted([begin for begin, _ in found.offsets], edges)
            ids.append(np.array(found.ids, "<u4"))
            begins.append(np.array(places[1:], np.int64) + total)
            total += len(found)
        return np.concatenate(ids), np.concatenate(begins)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Encode an array of texts without nulls."""
        if not self.words_apart:
            found = (self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0] for text in texts.to_pylist())
            return [np.array(e.ids, "<u4").tobytes() + self.end for e in found]
        for blank in "\t\n\r":
            texts = pc.replace_substring(texts, blank, " ")
        words = pc.split_pattern(texts, " ")
        different = words.flatten().dictionary_encode()
        ids, begins = self._encode_words(different.dictionary.to_pylist())
        by_word = pa.LargeListArray.from_arrays(pa.array(begins), pa.array(ids)).take(different.indices)
        edges = by_word.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()] * 4
        data = by_word.flatten().to_numpy().tobytes()
        return [data[a:b] + self.end for a, b in pairwise(edges.tolist())]


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


class _Writer:
    """Writes one file, document by document."""

    def __init__(self, path: str):
        store, inner = _store(path)
        self.out = store.open_output_stream(inner, compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.ids: list = []
        self.table: list[bytes] = []
        self.n_ids = 0

    def add(self, doc_id, tokens: bytes) -> None:
        frame = self.packer.compress(tokens)
        self.out.write(frame)
        self.ids.append(doc_id)
        self.table.append(struct.pack("<III", len(frame), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))
        self.n_ids += len(tokens) // 4

    def close(self, kind: pa.DataType) -> None:
        sink = pa.BufferOutputStream()
        names = pa.record_batch([pa.array(self.ids, kind)], names=["id"])
        with pa.ipc.new_stream(sink, names.schema) as writer:
            writer.write_batch(names)
        packed = self.packer.compress(sink.getvalue())
        self.out.write(struct.pack("<II", _NAMES_MAGIC, len(packed)) + packed)
        self.table.append(struct.pack("<III", len(packed) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        footer = struct.pack("<IBI", len(self.table), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        entries = b"".join(self.table)
        self.out.write(struct.pack("<II", _TABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        self.out.close()


class TokenFile:
    """One file, opened to read documents by their number or id."""

    def __init__(self, path: str):
        store, inner = _store(path)
        self.path, self.file = path, store.open_input_file(inner)
        size = self.file.size()
        frames, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _FOOTER_MAGIC or flags != _HAS_CHECKSUMS:
            raise ValueError(f"{path} does not end with a table of frames")
        table = np.frombuffer(self.file.read_at(12 * frames, size - 9 - 12 * frames), "<u4").reshape(-1, 3)
        self.sizes, self.checksums = table[:-1, 1].astype(np.int64), table[:-1, 2]
        self.offsets = np.append(0, np.cumsum(table[:, 0], dtype=np.int64))
        self.starts = np.append(0, np.cumsum(self.sizes // 4))
        names = self.file.read_at(int(table[-1, 0]) - 8, int(self.offsets[-2]) + 8)
        self.ids = pa.ipc.open_stream(zstandard.decompress(names)).read_all()["id"]

    def read(self, numbers: list[int]) -> Iterator[bytes]:
        """Token ids of the documents with these ascending numbers; neighbours are read together."""
        begin = stop = 0
        held, unpacker = b"", zstandard.ZstdDecompressor()
        for at, number in enumerate(numbers):
            first, end = int(self.offsets[number]), int(self.offsets[number + 1])
            if end > stop:
                last = at
                while last + 1 < len(numbers) and self.offsets[numbers[last + 1] + 1] - first <= _READ_BYTES:
                    last += 1
                begin, stop = first, int(self.offsets[numbers[last] + 1])
                held = self.file.read_at(stop - begin, begin)
            tokens = unpacker.decompress(held[first - begin : end - begin])
            if xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF != self.checksums[number]:
                raise ValueError(f"document {number} of {self.path} is damaged")
            yield tokens


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int | None = None,
    words_apart: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode all texts and write their ids to files below ``folder``, in ascending order of the id column.

    ``tokenizer`` is the path of a ``tokenizers`` file; see ``TextEncoder`` for
    the next two. Null texts are empty; null ids come first and rows with equal
    ids follow each other by text. Spark sizes the files, one for each task. Returns the
    list of files: number, path, first_id, n_docs, n_ids and start (ids in
    the files before). No rows give no files.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, kind = None, None, None
        path = f"{folder}/tokens-{uuid.uuid4().hex}.zst"  # a task that runs twice leaves two files, of which one is listed
        for batch in batches:
            if writer is None and batch.num_rows:
                store, inner = _store(folder)
                store.create_dir(inner, recursive=True)
                encode, writer = TextEncoder(vocabulary.value, end_id, words_apart), _Writer(path)
                kind = batch.column(0).type
            size = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64)
            parts = np.flatnonzero(np.diff(size // _TEXT_BYTES, prepend=-1, append=-1))
            for a, b in pairwise(parts.tolist()):
                for doc_id, tokens in zip(batch.column(0)[a:b].to_pylist(), encode(batch.column(1)[a:b]), strict=True):
                    writer.add(doc_id, tokens)
        if writer:
            writer.close(kind)
            number = TaskContext.get().partitionId()
            columns = [[number], [path], pa.array(writer.ids[:1], kind), [len(writer.ids)], [writer.n_ids]]
            yield pa.record_batch(columns, names=["number", "path", "first_id", "n_docs", "n_ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"number bigint, path string, first_id {kind}, n_docs bigint, n_ids bigint"
    files = stored(rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, schema), "token-files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _documents(file: TokenFile, start: int, numbers: list[int]) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size with the id, start and token ids of some documents of a file."""
    held: list[bytes] = []
    done = size = 0
    for tokens in file.read(numbers):
        held.append(tokens)
        size += len(tokens)
        if size >= _READ_BYTES or done + len(held) == len(numbers):
            part = numbers[done : done + len(held)]
            ids = file.ids.take(pa.array(part, pa.int64())).combine_chunks()
            yield pa.record_batch([ids, pa.array(file.starts[part] + start), pa.array(held, pa.binary())], names=["id", "start", "ids"])
            done, held, size = done + len(held), [], 0


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of the listed files: id, start (ids of all documents before it) and ids.

    ``ids`` are little-endian 32-bit numbers as one binary value. A wrong
    checksum raises.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = TokenFile(path)
                yield from _documents(file, start, list(range(len(file.ids))))

    kind = files.schema["first_id"].dataType.simpleString()
    paths = files.select("path", "start").repartition(max(1, files.count()))
    return paths.mapInArrow(read, f"id {kind}, start bigint, ids binary")


def find_documents(files: DataFrame, wanted: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents with the wanted ids, as ``read_token_files`` gives them; only their frames are decompressed.

    Unknown and null ids give no row; documents that share an id all come back. The list of
    files goes to every task: one short entry for each task that wrote.
    """
    listed = files.orderBy("number").select("first_id", "path", "start").collect()
    shared = files.sparkSession.sparkContext.broadcast([tuple(r) for r in listed])
    kind = files.schema["first_id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = [f for f, _, _ in shared.value[1:]]
        for batch in batches:
            numbers = [bisect_right(firsts, i) for i in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(numbers, pa.int64())], names=["id", "file"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, file, start, places = None, None, 0, {}
        for batch in batches:
            ids, numbers = (c.to_pylist() for c in batch.columns)
            begin = 0
            while begin < len(ids):
                end = bisect_right(numbers, numbers[begin], begin)
                if numbers[begin] != current:
                    current = numbers[begin]
                    _, path, start = shared.value[current]
                    file, places = TokenFile(path), {}
                    for at, doc_id in enumerate(file.ids.to_pylist()):
                        places.setdefault(doc_id, []).append(at)
                yield from _documents(file, start, [at for i in ids[begin:end] for at in places.get(i, ())])
                begin = end

    if not listed:
        return files.sparkSession.createDataFrame([], f"id {kind}, start bigint, ids binary")
    ids = wanted.select(F.col(id_col).cast(kind).alias("id")).where("id is not null").distinct()
    placed = ids.mapInArrow(place, f"id {kind}, file bigint").repartition("file").sortWithinPartitions("file", "id")
    return placed.mapInArrow(read, f"id {kind}, start bigint, ids binary")
