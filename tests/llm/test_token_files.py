"""Token files: ids equal to the tokenizer's own, read back whole or document by document."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from sqlweave.llm.token_files import TextEncoder, TokenFile, find_documents, read_token_files, write_token_files
from sqlweave.session import work_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with odd white space, combining marks, control strings and words without a break.
ODD = [
    None, "", " ", "á ́b", "don't  DON'T\n\n'sx", "x\x1cy\x0bz w　v", "a<|endoftext|>b <|startoftext|>",
    "한 12 345", "한글 日本語", "ΣΑΣ İI", "z" * 5000, "﻿a\r\nb\tc",
]


@pytest.mark.parametrize("words_apart", [True, False])
def test_files_give_back_the_ids_of_the_tokenizer(spark, words_apart):
    rng = random.Random(8)
    pieces = [t for t in ODD if t] + ["the", "House", "été", " ", "\n", ",", "7"]
    texts = ODD + [" ".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(300)]
    rows = [(i * 37 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    files = write_token_files(docs, work_dir(spark, "token-test"), VOCABULARY, 1, words_apart)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    start, want = 0, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want[doc_id] = (start, ids)
        start += len(ids)
    got = {r.id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(files).collect()}
    assert got == want
    some = spark.createDataFrame([(k,) for k in [*list(want)[::9], 999_999, -5, None]], "doc_id long")
    found = {r.id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in find_documents(files, some).collect()}
    assert found == {k: want[k] for k in list(want)[::9]}
    first = files.orderBy("number").first()
    with open(first.path.removeprefix("file:"), "rb") as file:  # any reader of the format can unpack the file
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert np.frombuffer(whole, "<u4").tolist() == [t for _, ids in sorted(want.values())[: first.n_docs] for t in ids]


def test_damage_and_odd_rows_are_noticed(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a b"), (None, "a"), (3, "c"), (3, "b")], "doc_id long, text string")
    files = write_token_files(docs, str(tmp_path / "tokens"), VOCABULARY).collect()
    assert sum(f.n_docs for f in files) == 4
    path = files[-1].path
    with open(path, "r+b") as file:
        head = bytearray(file.read(40))
        head[TokenFile(path).offsets[1] - 2] ^= 1
        file.seek(0)
        file.write(head)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(TokenFile(path).read([0]))
    none = write_token_files(docs.limit(0), str(tmp_path / "none"), VOCABULARY)
    assert none.collect() == read_token_files(none).collect() == find_documents(none, docs).collect() == []


@pytest.mark.parametrize("together", [1, 3, 64])
def test_words_are_encoded_together(monkeypatch, together):
    monkeypatch.setattr("sqlweave.llm.token_files._TOGETHER", together)
    with open(VOCABULARY, encoding="utf-8") as file:
        encode = TextEncoder(file.read(), None, True)
    texts = [t or "" for t in ODD] + [f"word{i} again\n" for i in range(50)]
    want = [np.array(encode.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encode(pa.array(texts)) == want
    assert encode(pa.array(["skipped", *texts])[1:]) == want
    assert encode(pa.array([], pa.string())) == []
