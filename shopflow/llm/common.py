"""What the text jobs share: reading their tables, tables written between
steps, and the split that keeps documents out of training."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.store import new_run_dir
from shopflow.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table)).select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the session's shared checkpoint
    folder and read back: later steps neither compute it again nor depend on
    the executors that did."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def beside(df: DataFrame, found: Column, *names: str) -> DataFrame:
    """``df`` with the fields ``names`` of the struct ``found``, in place of columns of
    those names. Other columns may have any name."""
    kept = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in names])
    return df.select(kept.alias("row"), found.alias("found")).select("row.*", *[f"found.{name}" for name in names])


def keeps_other_columns(*needed: str, adds: str) -> Callable:
    """For operators that add a column to a table and pass on the rest: columns other
    than ``needed`` are renamed while the operator runs, so they may have any name. One
    called ``adds`` is replaced."""

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(df: DataFrame, *args, **options) -> DataFrame:
            names = {f"_{i}": c for i, c in enumerate(df.columns) if c not in needed and c != adds}
            kept = [c for c in df.columns if c in needed or c != adds]
            new = {c: n for n, c in names.items()}
            out = operator(df.select(*[F.col(f"`{c}`").alias(new.get(c, c)) for c in kept]), *args, **options)
            return out.select(*[F.col(c).alias(names.get(c, c)) for c in out.columns])

        return run

    return wrap


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from: those
    whose id, as text, has a CRC-32 divisible by five. Rows without an id are
    held out too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of the documents a model may learn ``label`` from. Of
    repeated label rows the greater counts."""
    return (
        labels.where(F.col(label).isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("double")).alias("label"))
    )


class Numbers(dict):
    """Numbers the different words looked up in it, from 0, in their order."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def take_new(self) -> list[bytes]:
        """The words first seen since the last call."""
        new, self.new = self.new, []
        return new
