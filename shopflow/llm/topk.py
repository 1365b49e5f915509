"""Exact search for the highest inner products by the threshold algorithm.

Candidates are dealt into blocks. In each block every dimension has a list of the
candidates sorted by that component. A query walks all lists at once from their
promising ends, scores what it meets, and stops when even a candidate made of the
components it has reached could not enter its best k. Blocks are searched side by
side and their best merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import read, stored
from shopflow.llm.linking import whole_groups

STEP = 64  # rows read from each list at a time


def exact_type(vectors: np.ndarray) -> type:
    """The fastest number type that holds all inner products of integer vectors
    exactly."""
    largest = vectors.shape[1] * float(np.abs(vectors.astype(float)).max()) ** 2
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


class SortedLists:
    """Integer vectors, in an exact number type, with one sorted list of rows
    for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # row order is id order, for ties
        self.ids, self.vectors = ids[order], vectors[order]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.rising, axis=0)

    def search(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k rows of other ids with the highest inner
        products, ties to the smaller id."""
        n, dimensions = len(self.ids), np.flatnonzero(query)
        seen = np.zeros(n, bool)
        best, scores = np.empty(0, np.int64), np.empty(0, query.dtype)
        falls = query[dimensions] > 0
        for at in range(0, n, STEP):
            places = np.arange(at, min(at + STEP, n))[:, None]
            places = np.where(falls, n - 1 - places, places)
            met = np.zeros(n, bool)
            met[self.rising[places, dimensions] if len(dimensions) else slice(None)] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            new = new[self.ids[new] != own_id]
            best, scores = np.append(best, new), np.append(scores, self.vectors[new] @ query)
            if len(scores) > k:
                likely = scores >= np.partition(scores, -k)[-k]
                best, scores = best[likely], scores[likely]
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
            bound = (self.values[places[-1], dimensions] * query[dimensions]).sum()
            if len(best) == k and bound < scores[-1] or seen.all():
                break
        return self.ids[best], scores.astype(np.int64)


def top_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20, query_block: int = 512, candidate_block: int = 8192
) -> DataFrame:
    """The ``k`` candidates (vec_id, vector: array<long>) of other ids with the
    highest inner products for each query (same columns): query_id, rank from 1,
    vec_id, score; ties to the smaller vec_id, all candidates where there are
    fewer. Scores are exact 64-bit integers. Vectors meet only those of their own
    length; ids must be distinct and not null. Each query block meets each
    candidate block in one task."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["size", "many", "few"]):
            for _, rows in frame.groupby(["size", "many", "few"], sort=False):
                asks = rows["asks"].to_numpy()
                ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy())
                if asks.all() or not asks.any():
                    continue
                vectors = vectors.astype(exact_type(vectors))
                lists = SortedLists(ids[~asks], vectors[~asks])
                found = [lists.search(vector, own, k) for own, vector in zip(ids[asks], vectors[asks], strict=True)]
                yield pd.DataFrame(
                    {
                        "query_id": np.repeat(ids[asks], [len(best) for best, _ in found]),
                        "vec_id": np.concatenate([best for best, _ in found]),
                        "score": np.concatenate([scores for _, scores in found]),
                    }
                )

    n_queries, n_candidates = (max(1, df.count()) for df in (queries, candidates))
    few, many = -(-n_queries // query_block), -(-n_candidates // candidate_block)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = queries.select("vec_id", "vector", F.lit(True).alias("asks"), block(few).alias("few"), every(many).alias("many"))
    asked = candidates.select("vec_id", "vector", F.lit(False).alias("asks"), every(few).alias("few"), block(many).alias("many"))
    rows = asking.unionByName(asked).withColumn("size", F.size("vector"))
    order = ["size", "many", "few"]
    found = rows.repartition(few * many, *order).sortWithinPartitions(*order).mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def integer_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector) with floor(scale * x) of every component x. Rows without
    an id or with a null, empty or non-finite vector are left out; of rows that
    repeat an id the first by value stays."""
    finite = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(f"vec_id IS NOT NULL AND {finite}").groupBy("vec_id").agg(F.min(whole).alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products for every twentieth embedding."""
    vectors = stored(integer_vectors(read(spark, folder, "embeddings", "vec_id", "embedding")), "integer-vectors")
    return top_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)
