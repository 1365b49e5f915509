"""Relational databases through Spark's JDBC source.

Reading a whole table splits it into ``num_partitions`` parallel range
queries on a numeric, date or timestamp column; the bounds come from one
min/max query, so the ranges cover the data that is there. Reading through a
query text runs the query in the database and reads its result. Credentials
and drivers come from the caller's ``properties``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.schema import conform


def _reader(spark: SparkSession, url: str, properties: dict | None):
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """(min, max) of ``column`` in ``table``, computed by the database."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = _reader(spark, url, properties).option("query", query).load().first()
    return row["lo"], row["hi"]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table``; with ``partition_column`` the read is split into
    parallel key ranges between the column's current bounds."""
    reader = _reader(spark, url, properties).option("dbtable", table)
    if partition_column:
        lo, hi = column_bounds(spark, url, table, partition_column, properties)
        if lo is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lo))
                .option("upperBound", str(hi))
                .option("numPartitions", num_partitions)
            )
    return reader.load()


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """Read the result of ``query``, run in the database."""
    return _reader(spark, url, properties).option("query", query).load()


def read_orders(spark: SparkSession, url: str, table: str, partition_column: str = "order_date", **kwargs) -> DataFrame:
    """An orders table, projected onto the orders schema by column name."""
    return conform(read_table(spark, url, table, partition_column, **kwargs))


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None) -> None:
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
