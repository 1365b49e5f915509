"""File sources and sinks: positional CSV-style scans, CSV output, and the
JSON report snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.schema import REPORT_SCHEMA


def positional_columns(df: DataFrame, positions: Sequence[int], schema: T.StructType) -> DataFrame:
    """Keep the columns at ``positions`` and name and type them by ``schema``,
    whatever the source called them (an export read by position)."""
    if len(positions) != len(schema.fields):
        raise ValueError("one schema field per position is needed")
    cols = df.columns
    return df.select(
        *[F.col(cols[p]).cast(f.dataType).alias(f.name) for p, f in zip(positions, schema.fields)]
    )


def read_positional_csv(
    spark: SparkSession, path: str, positions: Sequence[int], schema: T.StructType
) -> DataFrame:
    """Read a headerless CSV export, keeping the fields at ``positions``.

    The read schema is explicit (no inference pass): every field up to the
    last wanted position is declared as a string, later fields are ignored.
    White space inside fields is kept exactly.
    """
    width = max(positions) + 1
    raw_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    raw = (
        spark.read.schema(raw_schema)
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return positional_columns(raw, positions, schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header row, replacing earlier output at
    ``path``. Field white space is written as is."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def to_json_text(df: DataFrame, name: str = "json") -> DataFrame:
    """Each row encoded as one JSON object text (NULL fields kept)."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(name))


def from_json_text(df: DataFrame, schema: T.StructType, column: str = "json") -> DataFrame:
    """Decode JSON object texts with an explicit schema (maps stay maps)."""
    return df.select(F.from_json(F.col(column), schema).alias("r")).select("r.*")


def write_snapshot(report: DataFrame, path: str) -> None:
    """Save the one-row report as a single JSON record at ``path``, replacing
    the previous snapshot (no history). NULL fields are written, not dropped."""
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """Read a saved report back with its explicit schema, so maps stay maps.
    ``multiLine`` also accepts a single indented JSON document."""
    return spark.read.schema(schema).option("multiLine", True).json(path)
