"""Toxic documents by a linear classifier over character n-grams.

An n-gram's value is its naive Bayes log-count ratio, how much more often toxic
documents hold it than others, if the document holds it at all. A ridge fit
weighs these values, and isotonic calibration turns the sum into the probability
of the toxic label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import held_out, keeps_other_columns, read, stored, training_labels
from shopflow.llm.linear import fit_isotonic, fit_ridge

GRAMS = (3, 4, 5)
BUCKET_BITS = 18
STEP = 1 << 20
SMOOTHING = 1.0
THRESHOLD = 0.5


def gram_buckets(text: str | None) -> np.ndarray:
    """The distinct hash buckets of a text's character n-grams. Letters are
    lower-cased; ASCII characters that are no letters count as spaces."""
    codes = np.frombuffer(f"  {text or ''}  ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    seen = np.zeros(1 << BUCKET_BITS, bool)
    for at in range(0, len(codes), STEP):
        part = codes[at : at + STEP + max(GRAMS) - 1].astype(np.uint64)
        part[part < ord("a")] = ord(" ")
        grams = np.zeros(len(part), np.uint64)
        for i in range(max(GRAMS)):
            grams = grams[: len(part) - i] * np.uint64(0x100000001B3) + part[i:]
            if i + 1 in GRAMS:
                seen[(grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)] = True
    return np.flatnonzero(seen)


def _gram_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other documents each bucket occurs."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for frame in frames:
        for text, label in zip(frame["text"], frame["label"], strict=True):
            counts[int(label), gram_buckets(text)] += 1
    found = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"bucket": found.astype("int32"), "others": counts[0, found], "toxic": counts[1, found]})


class ToxicityModel:
    """Scores of null and empty texts are those of a text without n-grams."""

    def __init__(self, buckets: np.ndarray, values: np.ndarray, weights: np.ndarray | None = None):
        self.buckets, self.values, self.weights = buckets, values, weights
        self.curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, texts: pd.Series) -> np.ndarray:
        """A row of n-gram values for each text."""
        column = np.full(1 << BUCKET_BITS, -1)
        column[self.buckets] = np.arange(len(self.buckets))
        out = np.zeros((len(texts), len(self.buckets)))
        for row, text in enumerate(texts):
            found = column[gram_buckets(text)]
            found = found[found >= 0]
            out[row, found] = self.values[found]
        return out

    def score(self, texts: pd.Series) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(texts))
        out = np.empty(len(texts))
        for i in range(0, len(texts), 1000):
            out[i : i + 1000] = self.features(texts.iloc[i : i + 1000]) @ self.weights[:-1] + self.weights[-1]
        return out if self.curve is None else np.interp(out, *self.curve)


def fit(docs: DataFrame, labels: DataFrame, most_documents: int = 20_000, most_grams: int = 512) -> ToxicityModel:
    """Learn from the documents (doc_id, text) whose label (doc_id, label: 0 or
    1) is given: all, or ``most_documents`` chosen by a hash of their ids. The
    ``most_grams`` n-gram buckets whose ratio is surest become features. Without
    any toxic or any other document, the model scores everything 0."""
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    # The sample has most_documents rows at most, whatever the table's size.
    train = stored(docs.join(F.broadcast(sample), "doc_id").select("text", "label"), "toxicity-sample")
    counts = train.mapInPandas(_gram_counts, "bucket int, others long, toxic long")
    counts = counts.groupBy("bucket").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic")).toPandas()
    toxic, others = counts["toxic"] + SMOOTHING, counts["others"] + SMOOTHING
    if not counts["toxic"].any() or not counts["others"].any():
        return ToxicityModel(np.empty(0, int), np.empty(0))
    ratio = np.log(toxic / toxic.sum()) - np.log(others / others.sum())
    best = (-ratio.abs() / np.sqrt(1 / toxic + 1 / others)).sort_values(kind="stable").index[:most_grams]
    model = ToxicityModel(counts["bucket"][best].to_numpy(), ratio[best].to_numpy())
    model.weights = fit_ridge(train, lambda frame: model.features(frame["text"]), penalty=1e-3)
    model.curve = fit_isotonic(train.select(score_column(model).alias("score"), "label"))
    return model


def score_column(model: ToxicityModel, text: str = "text"):
    """A column with the model's score of a text column."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return F.pandas_udf(of, "double")(text)


@keeps_other_columns("doc_id", "text", adds="score")
def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the column score, learned from ``labels`` (doc_id, toxic)
    of documents that are not held out. Rows and repeats stay."""
    model = fit(docs.select("doc_id", "text"), training_labels(labels, "toxic"))
    return docs.withColumn("score", score_column(model))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    scored = toxic_documents(docs, read(spark, folder, "labels", "doc_id", "toxic"))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
