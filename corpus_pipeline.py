"""From raw documents to a tokenized training mix.

Each stage takes the documents its predecessor kept and returns those it keeps,
written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import mixing, pieces, secret_scan, simhash, toxicity
from shopflow.llm.common import read, stored
from shopflow.sources.store import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    scored = toxicity.toxic_documents(docs, read(spark, folder, "labels", "doc_id", "toxic"))
    return scored.where(F.col("score") < toxicity.THRESHOLD).drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.
    Of several rows with that id one of each text stays. Rows without an id stay."""
    groups = simhash.near_duplicate_groups(docs).where("doc_id IS NOT NULL")
    ids = groups.groupBy("doc_id").agg(F.max(F.expr("doc_id = component_id")).alias("stays"), F.count("*").alias("n"))
    # Few documents go, so their ids are the smaller side to join the texts with.
    others = stored(ids.where("NOT stays OR n > 1"), "dropped-documents")
    single = docs.join(others, "doc_id", "left_anti")
    repeated = others.where("stays")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    masked = secret_scan.mask_versions(docs, new_run_dir(spark, "secret-ledger"))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as a mix of the sources takes them, in its order."""
    return mixing.mixed_documents(docs, mixing.repeating_weights(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix as SentencePiece ids."""
    return pieces.with_pieces(docs.select("doc_id", "source", "text"), pieces.load_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read(spark, folder, "documents", "*")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
