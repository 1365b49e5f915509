"""Near-duplicate vectors by sorted projection passes.

In each pass a vector's hash is the string of signs of its products with random
directions. Sorted by that string, near vectors, whose signs mostly agree, come to
lie close together, so comparing each row with a window of its predecessors finds
most near pairs; other passes with other directions find the rest. Links across
all passes join vectors to groups.

Where many vectors lie almost as close together as near-duplicates do, more rows share
the start of a hash than a window holds, and near ones among them are missed. The rows
of each such run are therefore compared with each other, as far as the windows have not
joined them, in blocks that bound what a task holds. Links are counted last: once groups
are known, each vector is compared with its whole group, in blocks too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read, stored
from shopflow.llm.components import connected_components
from shopflow.llm.linking import spanning_links, whole_groups

HASH_BITS = 62
# Two vectors of cosine 0.98 share so many bits in one of 24 passes in 99 of 100 cases.
RUN_BITS = 26
LEAST_COSINE = 0.98


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and a finite embedding that is not zero."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    return vectors.where(f"vec_id IS NOT NULL AND label IS NOT NULL AND {finite} AND exists(embedding, x -> x <> 0)")


def _hashes(x: np.ndarray, seed: int, run: int) -> np.ndarray:
    """The signs of unit vectors' products with a pass's directions, as one number."""
    directions = np.random.default_rng([seed, run, x.shape[1]]).normal(size=(x.shape[1], HASH_BITS))
    return (x @ directions > 0) @ (1 << np.arange(HASH_BITS))


def projection_links(vectors: DataFrame, least_cosine: float, passes: int, window: int, seed: int) -> DataFrame:
    """Links (a, b) that connect the near vectors found in all passes."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby(frame["embedding"].map(len)):
                x = _unit(rows["embedding"])
                for k in range(passes):
                    yield rows.assign(run=k, size=size, hash=_hashes(x, seed, k))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None  # the last rows stay, so that windows reach over batches
        for frame in frames:
            frame = frame if before is None else pd.concat([before, frame], ignore_index=True)
            group = frame.groupby(["run", "label", "size"], sort=False).ngroup().to_numpy()
            for g in np.unique(group):
                rows = np.flatnonzero(group == g)
                x, ids = _unit(frame["embedding"].iloc[rows]), frame["vec_id"].to_numpy()[rows]
                near = lambda i, j, x=x: np.einsum("ij,ij->i", x[i], x[j]) >= least_cosine
                later, earlier = spanning_links(np.zeros(len(rows)), near, window)
                yield pd.DataFrame({"a": ids[later], "b": ids[earlier]})
            before = frame.iloc[-window:]

    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    rows = rows.mapInPandas(hashed, "vec_id long, label long, embedding array<double>, run int, size int, hash long")
    order = ["run", "label", "size", "hash", "vec_id"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(compare, "a long, b long")


def block_pairs(rows: DataFrame, group: list[str], block: int) -> DataFrame:
    """``rows`` (vec_id, n and others) of groups of n rows, in pairs of random blocks of
    about ``block`` rows: the columns one and other name a pair, own the row's block.
    Rows of a pair follow each other within a partition."""
    order = [*group, "one", "other"]
    pairs = (
        rows.selectExpr("*", f"CAST(ceil(n / {block}) AS INT) AS blocks")
        .selectExpr("*", "CAST(pmod(xxhash64(vec_id), blocks) AS INT) AS own")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
        .selectExpr("*", "least(own, partner) AS one", "greatest(own, partner) AS other")
    )
    return pairs.drop("n", "blocks", "partner").repartition(*order).sortWithinPartitions(*order)


def crowded_links(
    vectors: DataFrame, groups: DataFrame, least_cosine: float, passes: int, window: int, seed: int, block: int = 2048
) -> DataFrame:
    """Links (a, b) between groups (node, component) that the windows left apart: those
    of near vectors in runs of more than ``window`` rows of one label whose hashes in
    some pass begin alike. One link stands for all between two groups in a block pair."""
    run = ["run", "label", "size", "start"]

    def starts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby(frame["embedding"].map(len)):
                x = _unit(rows["embedding"])
                for k in range(passes):
                    # Sorted rows begin alike in the highest bits.
                    start = _hashes(x, seed, k) >> (HASH_BITS - RUN_BITS)
                    yield pd.DataFrame({"vec_id": rows["vec_id"], "label": rows["label"], "size": size, "run": k, "start": start})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, [*run, "one", "other"]):
            for (*_, one, other), rows in frame.groupby([*run, "one", "other"], sort=False):
                x, own, group = _unit(rows["embedding"]), rows["own"].to_numpy(), rows["component"].to_numpy()
                left, right = np.flatnonzero(own == one), np.flatnonzero(own == other)
                i, j = np.nonzero((x[left] @ x[right].T >= least_cosine) & (group[left][:, None] != group[right][None, :]))
                yield pd.DataFrame({"a": group[left][i], "b": group[right][j]}).drop_duplicates()

    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    rows = rows.mapInPandas(starts, "vec_id long, label long, size int, run int, start long")
    rows = rows.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    rows = stored(rows.withColumn("component", F.coalesce("component", "vec_id")), "vector-runs")
    runs = rows.groupBy(*run).agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
    crowded = runs.where(f"n > {window} AND least < most").select(*run, "n")
    members = rows.join(crowded, run).join(vectors.select("vec_id", "embedding"), "vec_id")
    return block_pairs(members, run, block).mapInPandas(compare, "a long, b long").distinct()


def link_counts(members: DataFrame, least_cosine: float, block: int = 2048) -> DataFrame:
    """(vec_id, n_links) over members (component, vec_id, embedding): how many
    others of its component each vector is near to. Components are compared in
    pairs of random blocks of about ``block`` rows."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["component", "one", "other"]):
            for (_, one, other), rows in frame.groupby(["component", "one", "other"], sort=False):
                x, own, ids = _unit(rows["embedding"]), rows["own"].to_numpy(), rows["vec_id"].to_numpy()
                left, right = np.flatnonzero(own == one), np.flatnonzero(own == other)
                near = x[left] @ x[right].T >= least_cosine
                near &= ids[left][:, None] != ids[right][None, :]
                yield pd.DataFrame({"vec_id": ids[left], "n_links": near.sum(axis=1)})
                if one != other:
                    yield pd.DataFrame({"vec_id": ids[right], "n_links": near.sum(axis=0)})

    sizes = stored(members.groupBy("component").agg(F.count("*").alias("n")), "vector-group-sizes")
    blocks = block_pairs(members.join(sizes, "component"), ["component"], block)
    counts = blocks.mapInPandas(count, "vec_id long, n_links long")
    return counts.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float = LEAST_COSINE, passes: int = 24, window: int = 64, seed: int = 11
) -> DataFrame:
    """Group vectors (vec_id, embedding, label) of one label whose cosine is at
    least ``least_cosine``.

    Returns (vec_id, n_links, component_id, kept) for each input row: the number
    of other vectors linked directly, the smallest vec_id reachable, and whether
    that is the row's own. Null, zero and non-finite vectors and those without
    label link with nothing; vectors of unlike length don't either. Rows that
    repeat a vec_id count as one vector, the first by value, and all get its result.
    A null vec_id has no component and is not kept.
    """
    clean = usable(vectors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
    clean = stored(clean.select("vec_id", "v.label", "v.embedding"), "vectors")
    groups = connected_components(projection_links(clean, least_cosine, passes, window, seed))
    more = stored(crowded_links(clean, groups, least_cosine, passes, window, seed), "vector-links-more")
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    groups = stored(groups.union(groups.select("component", "component").distinct()), "vector-groups")
    counts = link_counts(clean.join(groups.withColumnRenamed("node", "vec_id"), "vec_id").select("component", "vec_id", "embedding"), least_cosine)
    found = stored(groups.withColumnRenamed("node", "vec_id").join(counts, "vec_id", "left"), "vector-links")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read(spark, folder, "embeddings", "vec_id", "embedding", "label"))
