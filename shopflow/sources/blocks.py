"""An orders table in blocks of consecutive order numbers, of which an upsert replaces
only those it touches.

A day's changes are mostly new orders and others a few days old, so their numbers lie
close together. Partitioned by blocks of them, the table takes a day's upsert by reading
and writing a few partitions, however many orders it holds; hashed numbers would spread
every batch over all partitions. Blocks are equal in size, so none is much larger.

An upsert first writes the touched blocks anew beside the table and then moves copies in
with Spark's dynamic partition overwrite. If it stops on the way, running it again under
the same name completes it, from the blocks already written if they are all there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.expressions import parse_order_id
from shopflow.sources.store import is_complete, write_clustered

BLOCK_ORDERS = 10_000_000  # about a gigabyte


def order_block(block_orders: int = BLOCK_ORDERS) -> Column:
    """The block of a row; order numbers that are no numbers share one."""
    return F.coalesce(F.floor(parse_order_id("order_number") / block_orders), F.lit(-1)).cast("long")


class BlockedOrders:
    """The table under ``root``: rows of ``schema``, which has an order_number."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, block_orders: int = BLOCK_ORDERS):
        self.spark, self.root, self.schema, self.block_orders = spark, root, schema, block_orders
        self.path = f"{root}/blocks"

    def block(self) -> Column:
        return order_block(self.block_orders)

    def create(self, rows: DataFrame) -> None:
        """Write the first rows, unless the table is there."""
        if not is_complete(self.spark, self.path):
            self._write(rows, self.path)

    def _write(self, rows: DataFrame, path: str, replace_blocks: bool = False) -> None:
        write_clustered(rows.withColumn("block", self.block()), path, "block", ["order_number"], replace_blocks)

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(T.StructType([*self.schema, T.StructField("block", T.LongType())])).parquet(path)

    def read(self) -> DataFrame:
        return self._read(self.path).drop("block")

    def touched_by(self, rows: DataFrame) -> DataFrame:
        """The table's rows in the blocks that ``rows`` belong to; others are not read."""
        # One number per block, not per row.
        blocks = [r["block"] for r in rows.select(self.block().alias("block")).distinct().collect()]
        return self._read(self.path).where(F.col("block").isin(blocks)).drop("block")

    def upsert(self, updates: DataFrame, name: str) -> None:
        """Let each row of ``updates`` (one per order number) replace all rows with its
        number, or add it. ``name`` tells this upsert from others."""
        staged = f"{self.root}/staged/{name}"
        if not is_complete(self.spark, staged):
            kept = self.touched_by(updates).join(updates.select("order_number"), "order_number", "left_anti")
            self._write(kept.unionByName(updates), staged)
        self._write(self._read(staged).drop("block"), self.path, replace_blocks=True)
