"""Reading the shop's tables from a folder of Parquet datasets.

Each table is a Parquet dataset named ``<name>.parquet`` inside one folder.
Reads are lazy: filters and column selections of the jobs reach the Parquet
scan (pushed filters, pruned read schema), so a job that needs three columns
reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopflow.schema import (
    CHANGE_SCHEMA,
    INTAKE_LINE_SCHEMA,
    ORDER_SCHEMA,
    POSTCODE_FEED_SCHEMA,
    POSTCODE_IDS_SCHEMA,
    REQUEST_SCHEMA,
)

TABLES = (
    "shop_orders",
    "order_changes",
    "postcode_ids",
    "postcode_feed",
    "postcode_feed_next",
    "intake_lines",
    "query_requests",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": ORDER_SCHEMA,
    "order_changes": CHANGE_SCHEMA,
    "postcode_ids": POSTCODE_IDS_SCHEMA,
    "postcode_feed": POSTCODE_FEED_SCHEMA,
    "postcode_feed_next": POSTCODE_FEED_SCHEMA,
    "intake_lines": INTAKE_LINE_SCHEMA,
    "query_requests": REQUEST_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference pass over the
    file footers)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder; each table is read once
    per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            if name not in self._frames:
                self._frames[name] = read_table(self.spark, self.folder, name)
            return self._frames[name]
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
