"""Token shards against the tokenizer itself, and packed integers there and back."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm import token_shards
from shopflow.llm.packed import BLOCK, pack, unpack
from shopflow.sources.store import new_run_dir


@pytest.mark.parametrize("size", [0, 1, 5, BLOCK - 1, BLOCK, BLOCK + 1, 5 * BLOCK + 7])
@pytest.mark.parametrize("bits", [0, 1, 4, 16, 32, 60, 63])
def test_packed_integers_come_back(size, bits):
    pick = np.random.default_rng(size + bits)
    values = pick.integers(0, 1 << bits, size, dtype=np.uint64)
    values[pick.random(size) < 0.3] = 0
    packed = pack(values)
    assert (unpack(packed) == values).all()
    for first, last in [(0, 1), (1, 3), (2, None), (9, None)]:
        end = None if last is None else last * BLOCK
        assert (unpack(packed, first, last) == values[first * BLOCK : end]).all()


def test_small_integers_take_little_room():
    assert len(pack(np.zeros(6000, np.uint64)).words) < 60
    assert len(pack(np.full(6000, 32767, np.uint64)).words) <= 6 * 256


def shards_of(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, shard int")
    path = new_run_dir(spark, "test-shards")
    token_shards.write_shards(docs, path, token_shards.load_tokenizer(), **options)
    return path


def test_documents_come_back_in_order(spark):
    long = "Many words, 12 of them: o'clock " * 3000
    texts = [None, "", "  \n", "A word", "A word", "café  x y", "nul \0 byte", "<|endoftext|> <|EndOfText|>", long, "ΣΣ İ"]
    rows = [(i * 7 % 10, text, "x", 1) for i, text in enumerate(texts)] + [(None, "no id", None, None), (3, "again", "x", 1)]
    found = token_shards.read_shards(spark, shards_of(spark, rows, shard_ids=20)).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    by_start = {r["start"]: r for r in found}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert len(found) == len(ordered)
    for doc_id, text, *_ in ordered:
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        row = by_start[start]
        assert (row["doc_id"], row["n_tokens"]) == (doc_id, len(expected))
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected
        start += len(expected)


def test_empty_table_and_only_nulls(spark):
    assert token_shards.read_shards(spark, shards_of(spark, [])).count() == 0
    found = token_shards.read_shards(spark, shards_of(spark, [(1, None, None, None), (2, None, None, None)]))
    assert found.select("doc_id", "start", F.hex("ids")).collect() == [(1, 0, "02000000"), (2, 1, "02000000")]


def test_tokenizers_that_keep_spaces_encode_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    library, texts = Tokenizer.from_str(text), ["two  words", "", " a\n b"]
    ids, ends = token_shards.TextEncoder(text).encode(texts)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [part.tolist() for part in np.split(ids, ends)[:-1]] == expected


def test_foreign_and_cut_shards_are_refused():
    shard = token_shards.shard_bytes(np.array([1]), np.array([3]), np.array([5, 1 << 61, 2], np.uint64))
    assert unpack(token_shards.open_shard(shard)[2]).tolist() == [5, 1 << 61, 2]
    for bad in (b"\0" * 64, shard[:-8]):
        with pytest.raises(ValueError, match="shard"):
            token_shards.open_shard(bad)
