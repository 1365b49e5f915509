"""Least-squares scores fitted from sums over partitions, and their
calibration to probabilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 500  # of a score from 0 to 1, for calibration


def fit_ridge(rows: DataFrame, expand: Callable[[pd.DataFrame], np.ndarray], penalty: float) -> np.ndarray | None:
    """Ridge weights, the constant last, that predict the column label from
    ``expand`` of the rows; None without rows.

    Every task adds up its part of the normal equations; Spark adds the parts
    entry by entry. What reaches the driver is one number for each pair of
    features, whatever the number of rows.
    """

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            if len(frame):
                x = np.column_stack([expand(frame), np.ones(len(frame)), frame["label"].to_numpy(float)])
                total = total + x.T @ x
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"), "value": total[i, j]})

    cells = rows.mapInPandas(sums, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    if not len(cells):
        return None
    n = int(cells["i"].max()) + 1
    a = np.zeros((n, n))
    a[cells["i"], cells["j"]] = a[cells["j"], cells["i"]] = cells["value"]
    count = a[n - 2, n - 2]
    ridge = np.diag(np.append(np.full(n - 2, penalty * count), 1e-9))
    return np.linalg.solve(a[:-1, :-1] + ridge, a[:-1, -1])


def fit_isotonic(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Points (score, share of label 1) of the rising curve that fits (score,
    label) best, from label sums in bins of the score."""
    bin_ = F.round(F.greatest(F.least("score", F.lit(2.0)), F.lit(-1.0)) * BINS).cast("int")
    bins = scored.groupBy(bin_.alias("bin")).agg(F.sum("label").alias("ones"), F.count("*").alias("n")).toPandas().sort_values("bin")
    blocks: list[list[float]] = []  # ones, rows, sum of bin * rows
    for at, ones, n in bins[["bin", "ones", "n"]].itertuples(index=False):
        blocks.append([ones, n, at * n])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    ones, n, at = np.array(blocks).T
    return at / n / BINS, ones / n
