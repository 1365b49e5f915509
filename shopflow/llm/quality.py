"""Text quality by a kernel classifier over document statistics.

Each text is reduced to a few shares and averages. Random Fourier features turn
a Gaussian kernel over these into a linear model, which partition-summed normal
equations fit by ridge regression, and isotonic calibration turns the result into
the probability of the good label.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import held_out, keeps_other_columns, read, stored, training_labels
from shopflow.llm.linear import fit_isotonic, fit_ridge

THRESHOLD = 0.3
LETTER, UPPER, DIGIT, SPACE, POINT, SYMBOL, BAR = range(7)


def _classes() -> np.ndarray:
    """The kind of each byte; bytes of non-ASCII characters count as letters."""
    kinds = np.full(256, LETTER, np.uint8)
    for b in range(128):
        c = chr(b)
        if c.isupper():
            kinds[b] = UPPER
        elif c.isdigit():
            kinds[b] = DIGIT
        elif c.isspace() or not c.isprintable():
            kinds[b] = SPACE
        elif c in ".,;:'\"?-()":
            kinds[b] = POINT
        elif c in "|<>{}[]\\/=":
            kinds[b] = BAR
        elif not c.isalpha():
            kinds[b] = SYMBOL
    return kinds


KINDS = _classes()


def statistics(text: str | None) -> list[float]:
    """Shares of character kinds, length, word lengths and repetition of a text,
    each of the order of one. A null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), data.split(b"\n")
    counts = np.bincount(KINDS[np.frombuffer(data, np.uint8)], minlength=7) if data else np.zeros(7)
    size, n = max(len(data), 1), max(len(words), 1)
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    pairs = set(zip(words, words[1:], strict=False))
    return [
        *(np.sqrt(counts / size)),
        np.log1p(len(words)) / 5,
        np.log1p(lengths.mean()),
        np.log1p(lengths.std()),
        np.log1p(lengths.max()) / 3,
        len(set(words)) / n,
        len(pairs) / max(len(words) - 1, 1),
        len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)) / 3,
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(statistics, na_action=None)

    return docs.withColumn("statistics", F.pandas_udf(of, "array<double>")("text")).drop("text")


class QualityModel:
    def __init__(self, middle: np.ndarray, spread: np.ndarray, features: int = 300, width: float = 3.0, seed: int = 7):
        random = np.random.default_rng(seed)
        self.middle, self.spread = middle, np.where(spread > 1e-9, spread, 1.0)
        self.directions = random.normal(0, 1 / width, (len(middle), features))
        self.phases = random.uniform(0, 2 * np.pi, features)
        self.weights: np.ndarray | None = None
        self.curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, statistics: pd.Series) -> np.ndarray:
        """Random Fourier features: their products approach a Gaussian kernel."""
        x = np.clip((np.stack(statistics.to_numpy()) - self.middle) / self.spread, -8, 8)
        return np.sqrt(2 / len(self.phases)) * np.cos(x @ self.directions + self.phases)

    def score(self, statistics: pd.Series) -> np.ndarray:
        if self.weights is None or not len(statistics):
            return np.zeros(len(statistics))
        out = self.features(statistics) @ self.weights[:-1] + self.weights[-1]
        return out if self.curve is None else np.interp(out, *self.curve)


def fit(examples: DataFrame) -> QualityModel:
    """Learn from (statistics, label). Without examples all scores are 0."""
    n = len(statistics(""))
    sums = examples.agg(*(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(n))).first()
    model = QualityModel(*np.array([x or 0.0 for x in sums], float).reshape(2, n))
    model.weights = fit_ridge(examples, lambda frame: model.features(frame["statistics"]), penalty=1e-6)
    if model.weights is not None:
        model.curve = fit_isotonic(examples.select(score_column(model).alias("score"), "label"))
    return model


def score_column(model: QualityModel):
    def of(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.score(statistics))

    return F.pandas_udf(of, "double")("statistics")


@keeps_other_columns("doc_id", "text", adds="score")
def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and others) with score in place of text, learned
    from ``labels`` (doc_id, quality) of documents that are not held out. Rows and
    repeats stay; null and empty texts are scored by their statistics too."""
    rows = stored(with_statistics(docs), "quality-statistics")
    examples = rows.select("doc_id", "statistics").join(training_labels(labels, "quality"), "doc_id")
    model = fit(stored(examples.select("statistics", "label"), "quality-examples"))
    return rows.withColumn("score", score_column(model)).drop("statistics")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    scored = scored_documents(docs, read(spark, folder, "labels", "doc_id", "quality"))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
