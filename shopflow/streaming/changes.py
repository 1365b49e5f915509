"""Streaming the change feed into the orders table, its new-order counts and
its report.

Change rows may arrive in any order and split across micro-batches. The
stream keeps, per order number, the winning change seen so far - the one
with the greatest (batch_date, staged_at, change_id) - so a row that arrives
after a later-staged row of its key never overwrites it, and replaying a
micro-batch changes nothing (a max is idempotent). The orders table is the
stored table with each winner replacing its key's rows; after the whole
stream is consumed it equals the batch load of the same changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.lifecycle import settle_abandoned
from shopflow.operators.report import breakdown_counts, merged_counts, report_from_counts
from shopflow.operators.upsert import CHANGE_ORDER, reject_null_keys
from shopflow.plans.loads import OrdersLoad, winning_changes
from shopflow.schema import CHANGE_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA
from shopflow.sources.blocks import BLOCK_ORDERS, order_block
from shopflow.sources.files import read_snapshot, write_snapshot
from shopflow.sources.store import is_complete, new_run_dir, write_clustered
from shopflow.sources.tables import Tables
from shopflow.streaming.common import file_stream, run_until_caught_up


def upsert_stream(
    spark: SparkSession,
    stored: DataFrame | str,
    changes_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
) -> OrdersLoad:
    """Consume the change files under ``changes_path`` and keep the orders
    table under ``root`` current. Each micro-batch adds its winning rows as one load,
    named by its number, so a micro-batch that is repeated after a stop replaces its own."""
    load = OrdersLoad(spark, root)
    load.create(stored)
    stream = file_stream(spark, changes_path, CHANGE_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        valid, rejected = reject_null_keys(batch)
        rejected.write.mode("overwrite").parquet(f"{load.quarantine_path}/batch={batch_id}")
        load.add(winning_changes(valid), [f"stream-{batch_id}"])

    run_until_caught_up(stream.writeStream.foreachBatch(process), f"{root}/checkpoint")
    return load


def stream_change_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    root = new_run_dir(spark, "stream_change_upsert")
    return upsert_stream(spark, t.path("shop_orders"), t.path("order_changes"), root).read()


def report_stream(
    spark: SparkSession,
    stored: DataFrame,
    changes_path: str,
    postcodes: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
    block_orders: int = BLOCK_ORDERS,
) -> DataFrame:
    """Keep the sales report current while changes stream in, and return it.

    The report's counts are kept, not computed again: a micro-batch takes away what the
    rows it replaces had counted for, and adds its own. The orders stay where they were
    written first, in blocks of order numbers. A micro-batch reads only the blocks it
    touches and writes only its new rows and, signed -1, those they replace. Everything
    it writes is named by its number and read by later ones alone, so repeating it after
    a stop gives the same counts. The report is saved under ``root`` after each micro-batch.
    """
    added = "sign int, batch long, block long"
    columns = [*ORDER_SCHEMA, *(CHANGE_SCHEMA[c] for c in CHANGE_ORDER), *T.StructType.fromDDL(added)]
    snapshot, rank, block = f"{root}/snapshot", F.struct(*CHANGE_ORDER), order_block(block_orders)

    def orders_of(batch_id: int) -> str:
        return f"{root}/orders/batch={batch_id}"

    def write_orders(rows: DataFrame, batch_id: int) -> None:
        rows = rows.select(*ORDER_COLUMNS, *CHANGE_ORDER, "sign", block.alias("block"))
        write_clustered(rows, orders_of(batch_id), "block", ["order_number"])

    def written() -> DataFrame:
        return spark.read.schema(T.StructType(columns)).parquet(f"{root}/orders")

    if not is_complete(spark, orders_of(-1)):
        no_change = [F.lit(None).cast(CHANGE_SCHEMA[c].dataType).alias(c) for c in CHANGE_ORDER]
        write_orders(stored.select(*ORDER_COLUMNS, *no_change, F.lit(1).alias("sign")), -1)
    first = f"{root}/counts/stored"
    if not is_complete(spark, first):
        breakdown_counts(stored).write.mode("overwrite").parquet(first)
    schema = spark.read.parquet(first).schema

    def counts_after(batch_id: int) -> str:
        return first if batch_id < 0 else f"{root}/counts/batch={batch_id}"

    def save(path: str) -> None:
        write_snapshot(report_from_counts(spark.read.schema(schema).parquet(path), postcodes), snapshot)

    def replacing(batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's winning rows that are newer than their orders' rows, and those rows."""
        keyed = batch.where("order_number IS NOT NULL")
        # One number per block, not per row.
        touched = [r["block"] for r in keyed.select(block.alias("block")).distinct().collect()]
        earlier = written().where((F.col("batch") < batch_id) & F.col("block").isin(touched) & (F.col("sign") == 1))
        before = earlier.drop("batch", "block").join(keyed.select("order_number"), "order_number", "left_semi")
        winners = winning_changes(keyed).withColumn("sign", F.lit(1)).withColumn("new", F.lit(True))
        order = Window.partitionBy("order_number")
        rows = winners.unionByName(before.withColumn("new", F.lit(False))).select(
            "*", F.max(F.when(F.col("new"), rank)).over(order).alias("change"), F.max(F.when(~F.col("new"), rank)).over(order).alias("newest")
        )
        # A change that is older than its order's row, or already there, changes nothing.
        rows = rows.where(F.col("newest").isNull() | (F.col("change") > F.col("newest")))
        return rows.where(F.col("new") | rank.eqNullSafe(F.col("newest"))).withColumn("sign", F.expr("if(new, 1, -1)"))

    def process(batch: DataFrame, batch_id: int) -> None:
        path = counts_after(batch_id)
        if not is_complete(spark, orders_of(batch_id)):
            write_orders(replacing(batch, batch_id), batch_id)
        if not is_complete(spark, path):
            last = spark.read.schema(schema).parquet(counts_after(batch_id - 1))
            changed = breakdown_counts(written().where(F.col("batch") == batch_id), "sign")
            merged_counts(last.unionByName(changed)).write.mode("overwrite").parquet(path)
        save(path)

    stream = file_stream(spark, changes_path, CHANGE_SCHEMA, max_files_per_trigger)
    if not is_complete(spark, snapshot):
        save(first)  # there may be no changes at all
    run_until_caught_up(stream.writeStream.foreachBatch(process), f"{root}/checkpoint")
    return read_snapshot(spark, snapshot)


def stream_report_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report after the last micro-batch of changes."""
    t = Tables(spark, folder)
    root = new_run_dir(spark, "stream_report_refresh")
    return report_stream(spark, t.shop_orders, t.path("order_changes"), t.postcode_ids, root)


def kept_rows_stream(
    spark: SparkSession,
    changes_path: str,
    root: str,
    keep: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The rows that ``keep`` leaves of all change rows, where keeping rows of what it
    had kept before gives the same as of all rows together.

    Each micro-batch writes what it keeps to a folder of its own, so neither their order
    nor a repeated one matters."""
    kept = f"{root}/kept"
    # So that there is something to read if no change ever comes.
    spark.createDataFrame([], CHANGE_SCHEMA).write.mode("overwrite").parquet(f"{kept}/batch=-1")

    def process(batch: DataFrame, batch_id: int) -> None:
        keep(batch).write.mode("overwrite").parquet(f"{kept}/batch={batch_id}")

    stream = file_stream(spark, changes_path, CHANGE_SCHEMA, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(process), f"{root}/checkpoint")
    return keep(spark.read.schema(CHANGE_SCHEMA).parquet(kept))


def first_changes(changes: DataFrame) -> DataFrame:
    """The earliest change row of each order, by (batch_date, staged_at, change_id)."""
    first = F.min(F.struct(*CHANGE_ORDER, F.struct(*CHANGE_SCHEMA.names).alias("row"))).alias("f")
    return changes.where("order_number IS NOT NULL").groupBy("order_number").agg(first).select("f.row.*")


def latest_changes(changes: DataFrame) -> DataFrame:
    """The latest change row of each order, and of those without an order number one
    of the newest batch."""
    latest = F.max(F.struct(*CHANGE_ORDER, F.struct(*CHANGE_SCHEMA.names).alias("row"))).alias("l")
    return changes.groupBy("order_number").agg(latest).select("l.row.*")


def stream_age_out_job(spark: SparkSession, folder: str, limit_days: int = 3, outcome: str = "Delivered") -> DataFrame:
    """Orders that the change stream has left without a final outcome, settled."""
    root = new_run_dir(spark, "stream_age_out")
    latest = kept_rows_stream(spark, Tables(spark, folder).path("order_changes"), root, latest_changes)
    return settle_abandoned(latest, limit_days, outcome)


def stream_new_orders_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """New orders per order day: those whose first row came with the changes. The
    stored orders are read once, at the end, not in every micro-batch."""
    t = Tables(spark, folder)
    root = new_run_dir(spark, "stream_new_orders_by_day")
    first = kept_rows_stream(spark, t.path("order_changes"), root, first_changes)
    day = F.to_date("order_date")
    return first.join(t.shop_orders.select("order_number"), "order_number", "left_anti").groupBy(day.alias("order_day")).agg(
        F.count(F.lit(1)).alias("new_orders"),
        F.count_if(F.col("batch_date") > day).alias("late_orders"),
    )


ABANDONED_ORDERS_SETTLED_SQL = """
SELECT order_number, batch_date AS last_batch, 'Dispatched' AS dispatch_status, 'Delivered' AS delivery_status,
       order_date + INTERVAL 426 MINUTE AS dispatch_date, order_date + INTERVAL 2046 MINUTE AS delivery_date
FROM (SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY batch_date DESC, staged_at DESC, change_id DESC) AS rn
      FROM order_changes WHERE order_number IS NOT NULL)
WHERE rn = 1 AND coalesce(delivery_status NOT IN ('Delivered', 'Unsuccessful'), true)
  AND batch_date < (SELECT max(batch_date) FROM order_changes) - INTERVAL 3 DAY
"""
