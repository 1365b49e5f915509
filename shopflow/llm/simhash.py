"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most three of 64 bits are linked, and documents
connected by links form a group. Links are found without comparing all
fingerprints: they are cut into three segments, and the Golay code gives each
segment keys that survive one or two flipped bits.

Three flips over three segments leave either one segment unchanged or exactly
one flip in each:

- With an unchanged segment, one of three pairs (unchanged segment, next
  segment with two flips at most) holds, so the key is one segment's bits with a
  nearest code word of the next.
- With one flip in each, the parity of every segment changes. Of two such
  segments the even one names only its own code word and the odd one all its
  nearest, which always include it. All three and the parities form the key.

Fingerprints that share a key are compared bit by bit. A key that very many
fingerprints share is dealt out in pairs of blocks, so no task gets all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopflow.llm.common import read, stored
from shopflow.llm.components import connected_components
from shopflow.llm.golay import nearest_index, nearest_indices
from shopflow.llm.linking import spanning_links, whole_groups

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
MOST_BITS = 3
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number: a bit is one if it is set
    in over half the XXH64 hashes (seed 42) of the text's word shingles, repeats
    included. Words are split at ASCII white space and ASCII letters lower-cased.
    A text of fewer words is one shingle; a null or wordless text gives zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with the column fingerprint (long) in place of text."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", F.pandas_udf(of, "long")("text")).drop("text")


def _keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for all keys of all fingerprints."""
    bits = prints.view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    near = [nearest_indices(p) for p in parts]
    own = [np.where(np.arange(6) == 0, nearest_index(p)[:, None], -1) for p in parts]
    odd = [np.bitwise_count(p) & 1 for p in parts]
    rows, keys = [], []

    def add(kind: int, found: np.ndarray) -> None:
        row, at = np.nonzero(found >= 0)
        rows.append(row)
        keys.append(found[row, at] << 3 | kind)

    for i in range(3):
        follower = near[(i + 1) % 3]
        add(i, np.where(follower < 0, -1, parts[i][:, None] << 12 | follower))
    change = (odd[0] ^ odd[1]) << 1 | (odd[0] ^ odd[2])  # the same for two fingerprints with all parities unlike
    found = change[:, None]
    for i in range(3):
        names = np.where(odd[i][:, None] == 1, near[i], own[i])[:, None, :]
        found = np.where((found[:, :, None] < 0) | (names < 0), -1, found[:, :, None] << 12 | names).reshape(len(prints), -1)
    add(3, found)
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        row, key = _keys(frame["fingerprint"].to_numpy())
        yield pd.DataFrame({"key": key, "fingerprint": frame["fingerprint"].to_numpy()[row], "node": frame["node"].to_numpy()[row]})


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS, block: int = 1024) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most
    ``most_bits`` bits apart, given as (fingerprint, node). Rows that share a key
    are compared within one task, up to ``block`` of them; beyond that, within
    each pair of random blocks of about that size."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find fingerprints up to {MOST_BITS} bits apart, not {most_bits}")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["key", "one", "other"]):
            bits, node = frame["fingerprint"].to_numpy(), frame["node"].to_numpy()
            near = lambda i, j: np.bitwise_count((bits[i] ^ bits[j]).view(np.uint64)) <= most_bits
            later, earlier = spanning_links(frame.groupby(["key", "one", "other"], sort=False).ngroup().to_numpy(), near)
            yield pd.DataFrame({"a": node[later], "b": node[earlier]})

    keys = prints.mapInPandas(_with_keys, "key long, fingerprint long, node long")
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    blocks = (
        keys.join(shared, "key")
        .selectExpr("*", f"CAST(ceil(n / {block}) AS INT) AS blocks")
        .selectExpr("*", "CAST(pmod(xxhash64(fingerprint), blocks) AS INT) AS own")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
        .selectExpr("key", "least(own, partner) AS one", "greatest(own, partner) AS other", "fingerprint", "node")
    )
    order = ["key", "one", "other"]
    return blocks.repartition(*order).sortWithinPartitions(*order).mapInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked.

    Returns (doc_id, fingerprint: long, component_id) with one row for each
    input row: component_id is the smallest doc_id reachable over links of at
    most ``most_bits`` bits. Repeated rows and ids stay. Null and wordless texts
    have fingerprint zero and are linked like any other. Rows without a doc_id
    get the group of their fingerprint but connect no others.
    """
    prints = stored(fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    found = connected_components(fingerprint_links(distinct.where("node IS NOT NULL"), most_bits))
    groups = distinct.join(found, "node", "left").selectExpr("fingerprint", "coalesce(component, node) AS component_id")
    return prints.join(stored(groups, "fingerprints"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hex digits."""
    groups = near_duplicate_groups(read(spark, folder, "documents", "doc_id", "text"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
