"""Connected components of a links table, by star contraction.

Each pass points every node at the smallest node among its neighbours: first
its larger neighbours (large star), then its smaller ones (small star). The
number of passes grows with the logarithm of the longest chain. Links and
minima are written between the steps, so that Spark can split the rows of a
node with very many links over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import stored


def _contract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Point the nodes of each batch of links at their smallest known root."""
    for frame in frames:
        root: dict[int, int] = {}

        def find(x: int) -> int:
            path = []
            while root.setdefault(x, x) != x:
                path.append(x)
                x = root[x]
            for y in path:
                root[y] = x
            return x

        for a, b in zip(frame["a"].tolist(), frame["b"].tolist(), strict=True):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        nodes = [x for x in root if find(x) != x]
        yield pd.DataFrame({"a": pd.Series(nodes, dtype="int64"), "b": pd.Series([root[x] for x in nodes], dtype="int64")})


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b: long) that is not
    itself the smallest of its component; component is the smallest node
    reachable. Links with a null end, and of a node with itself, count for
    nothing; links may repeat. No links give no rows."""
    links = links.where("a <> b").mapInPandas(_contract, "a long, b long")
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("least")), "links")
        star = both.join(least, "a").where("b > a").selectExpr("b AS a", "least(a, least) AS b").distinct()
        links = stored(star, "links")
        least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "links")
        star = links.join(least, "a").select(F.explode(F.expr("array(struct(a, least AS b), struct(b AS a, least AS b))")).alias("l"))
        links = stored(star.select("l.*").where("a <> b").distinct(), "links")
