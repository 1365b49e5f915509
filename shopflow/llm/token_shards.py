"""Documents as token ids in compact binary shards, in the order of their ids.

A shard is one value of little-endian 64-bit words: a header, the documents' ids, the
place in the shard where each document ends, the starts of the blocks, the packed
token ids and those too long to pack (see :mod:`shopflow.llm.packed`). Shards are
rows of a Parquet table, so Spark commits them: a task that is lost leaves none
behind, and any store that Spark writes to can hold them.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.common import Numbers, read
from shopflow.llm.packed import Packed, pack, unpack
from shopflow.sources.store import new_run_dir

MAGIC = int.from_bytes(b"S8BIDS01", "little")
NO_ID = -(1 << 63)  # stands for a null document id
BATCH_CHARS = 1 << 19  # encoded at once, or one longer text
MOST_WORDS = 1 << 20  # remembered by one worker
BETWEEN = "\0"


class TextEncoder:
    """Token ids of texts.

    Tokenizers whose tokens mark the ends of words drop white space and never look
    beyond it, so each different word is encoded once and then looked up. Others
    encode whole texts.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.by_word = bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))
        self.between = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.ends = Numbers(), array("I"), array("q", [0])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, many in one text: that costs less than one by one."""
        texts = [word.decode() for word in words]
        if len(self.between) == 1 and not any(BETWEEN in text for text in texts):
            joined = [f" {BETWEEN} ".join([*texts[i : i + 64], ""]) for i in range(0, len(texts), 64)]
            ids = np.fromiter(chain.from_iterable(self._encode(joined)), np.uint32)
            between = ids == self.between[0]
            ends = np.flatnonzero(between) - np.arange(np.count_nonzero(between))
            if len(ends) == len(words):
                self.ends.frombytes((ends + len(self.ids)).astype(np.int64).tobytes())
                self.ids.frombytes(ids[~between].tobytes())
                return
        for found in self._encode(texts):
            self.ids.extend(found)
            self.ends.append(len(self.ids))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where in it each text ends."""
        if not self.by_word:
            found = self._encode(texts)
            ends = np.cumsum([len(ids) for ids in found], dtype=np.int64)
            return np.array([i for ids in found for i in ids], np.uint32), ends
        if len(self.known) > MOST_WORDS:
            self._forget()
        words = [text.encode("utf-8", "replace").split() for text in texts]
        places = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64)
        self._learn(self.known.take_new())
        ids, ends = np.frombuffer(self.ids, np.uint32), np.frombuffer(self.ends, np.int64)
        first, length = ends[places], ends[places + 1] - ends[places]
        total = np.append(0, np.cumsum(length))
        found = ids[np.repeat(first - total[:-1], length) + np.arange(total[-1])]
        return found, total[np.cumsum([len(text) for text in words], dtype=np.int64)]


@lru_cache(maxsize=2)
def text_encoder(tokenizer: str) -> TextEncoder:
    return TextEncoder(tokenizer)


def shard_bytes(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    packed = pack(ids)
    header = [MAGIC, len(doc_ids), packed.size, len(packed.starts), len(packed.words), len(packed.escapes)]
    parts = [header, doc_ids.astype("<i8").view("<u8"), ends, packed.starts, packed.words, packed.escapes]
    return b"".join(np.asarray(part).astype("<u8").tobytes() for part in parts)


def open_shard(shard: bytes) -> tuple[np.ndarray, np.ndarray, Packed]:
    """A shard's document ids, where each document's token ids end, and the packed
    token ids, of which :func:`shopflow.llm.packed.unpack` takes any blocks."""
    values = np.frombuffer(shard, "<u8")
    if values[0] != MAGIC:
        raise ValueError("this is no shard of token ids")
    docs, size, starts, words, escapes = (int(v) for v in values[1:6])
    parts = np.split(values[6:], np.cumsum([docs, docs, starts, words]))
    if len(parts[4]) != escapes:
        raise ValueError("the shard is cut off")
    return parts[0].view("<i8"), parts[1].astype(np.int64), Packed(size, parts[3], parts[2], parts[4])


def _slices(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame = frame.assign(text=frame["text"].fillna(""))
        for _, part in frame.groupby(frame["text"].str.len().cumsum() // BATCH_CHARS):
            yield part


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, shard_ids: int = 1 << 21) -> None:
    """Encode the texts of docs (doc_id long, text) and write them as shards to the
    new folder ``path``.

    ``tokenizer`` is the text of a tokenizers library file; no special tokens are
    added, but ``end_id`` follows each document. Documents are in ascending order of
    doc_id, rows without one first, and rows that repeat one in the order of their
    texts. Null texts count as empty; other columns are not written. A shard is closed
    once it has ``shard_ids`` token ids, and no document is split between shards.
    """

    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, number, held, size = text_encoder(tokenizer), TaskContext.get().partitionId(), 0, [], 0

        def closed() -> pd.DataFrame:
            doc_ids, lengths, ids = (np.concatenate(arrays) for arrays in zip(*held, strict=True))
            shard = shard_bytes(doc_ids, np.cumsum(lengths), ids)
            return pd.DataFrame({"part": [part], "number": number, "n_tokens": len(ids), "shard": [shard]})

        for rows in _slices(frames):
            ids, ends = encoder.encode(rows["text"].tolist())
            lengths = np.diff(ends, prepend=0) + 1
            held.append((rows["doc_id"].to_numpy(), lengths, np.insert(ids, ends, end_id)))
            size += len(held[-1][2])
            if size >= shard_ids:
                yield closed()
                number, held, size = number + 1, [], 0
        if held:
            yield closed()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInPandas(shards, "part int, number int, n_tokens long, shard binary").write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the shards at ``path``: doc_id, start (how many token ids all
    documents before it have), n_tokens and ids (binary, little-endian unsigned 32-bit
    integers, as ``numpy.frombuffer`` reads them)."""

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, shard in zip(frame["first"], frame["shard"], strict=True):
                doc_ids, ends, packed = open_shard(shard)
                ids, starts = unpack(packed).astype("<u4"), np.append(0, ends[:-1])
                for i in range(0, len(ends), 4096):
                    a, b = starts[i : i + 4096], ends[i : i + 4096]
                    tokens = [ids[x:y].tobytes() for x, y in zip(a, b, strict=True)]
                    yield pd.DataFrame({"doc_id": doc_ids[i : i + 4096], "start": first + a, "n_tokens": b - a, "ids": tokens})

    shards = spark.read.schema("part int, number int, n_tokens long, shard binary").parquet(path)
    before = F.sum("n_tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    index = shards.select("part", "number", F.coalesce(before, F.lit(0)).alias("first"))  # one short row a shard
    found = shards.join(index, ["part", "number"]).select("first", "shard")
    found = found.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def load_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's text, by default of the 49,000-token one for lower-cased
    words in the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies among all token ids written, and a checksum of its own."""
    path = new_run_dir(spark, "token-shards")
    write_shards(read(spark, folder, "documents", "doc_id", "text"), path, load_tokenizer())
    return read_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
