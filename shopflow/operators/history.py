"""Questions about how orders moved through the change feed: late arrivals,
settlements, orders stuck in transit, and the table's state after each batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.expressions import hours_between, timestamp_lit
from shopflow.schema import ORDER_COLUMNS, order_struct

_STATE_METRICS = ["order_rows", "orders", "units", "open_orders", "in_transit", "delivered", "unsuccessful"]


def _first_change(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys first seen in the change feed (not stored), with their earliest
    change row by (batch_date, staged_at, change_id)."""
    keyed = changes.where(F.col("order_number").isNotNull())
    new = keyed.join(stored.select("order_number"), "order_number", "left_anti")
    first = F.min(F.struct("batch_date", "staged_at", "change_id", "order_date")).alias("f")
    return new.groupBy("order_number").agg(first).select(
        "order_number", F.col("f.batch_date").alias("first_batch"), F.col("f.order_date").alias("first_order_date")
    )


def order_versions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version an order has had: the eleven order columns, valid_from and
    valid_to (batch days, the latter exclusive).

    Stored rows come first, repeats kept, with no valid_from. Each later batch day
    that changes the order adds its last row by (staged_at, change_id), also when
    that equals the version before. The current version has no valid_to. The rows
    valid on a day are the orders table after that day's load.
    """
    keyed = changes.where(F.col("order_number").isNotNull())
    winner = F.max(F.struct("staged_at", "change_id", order_struct().alias("row"))).alias("w")
    by_day = Window.partitionBy("order_number").orderBy("batch_date")
    later = keyed.groupBy("order_number", "batch_date").agg(winner).select(
        *[F.col(f"w.row.{c}").alias(c) for c in ORDER_COLUMNS],
        F.col("batch_date").alias("valid_from"),
        F.lead("batch_date").over(by_day).alias("valid_to"),
    )
    replaced = keyed.groupBy("order_number").agg(F.min("batch_date").alias("valid_to"))
    first = stored.join(replaced, "order_number", "left").select(
        *ORDER_COLUMNS, F.lit(None).cast("date").alias("valid_from"), "valid_to"
    )
    return first.unionByName(later)


def late_arrivals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """New orders whose first change set came after the day they were placed.
    The order date is the least one among the key's rows in that first set."""
    keyed = changes.where(F.col("order_number").isNotNull())
    new = keyed.join(stored.select("order_number"), "order_number", "left_anti")
    first = new.groupBy("order_number").agg(F.min(F.struct("batch_date", "order_date")).alias("f"))
    rows = first.select(
        "order_number", F.col("f.order_date").alias("order_date"), F.col("f.batch_date").alias("first_batch")
    )
    return rows.where(F.col("first_batch") > F.to_date("order_date")).withColumn(
        "days_late", F.datediff("first_batch", F.to_date("order_date")).cast("int")
    )


def new_orders_by_day(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """New orders per order day, counted once on their first change row, and
    how many of them first arrived in a later batch."""
    first = _first_change(changes, stored).withColumn("order_day", F.to_date("first_order_date"))
    return first.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("new_orders"),
        F.count_if(F.col("first_batch") > F.col("order_day")).alias("late_orders"),
    )


def stuck_in_transit(merged: DataFrame, as_of: dt.datetime | str, limit_hours: int = 48) -> DataFrame:
    cutoff = timestamp_lit(as_of)
    stuck = merged.where(
        (F.col("delivery_status") == "In Transit")
        & (F.col("delivery_date") < cutoff - F.make_dt_interval(hours=F.lit(limit_hours)))
    )
    return stuck.groupBy("order_number", "delivery_date").agg(
        F.max("delivery_postcode").alias("delivery_postcode")
    ).withColumn("hours_in_transit", hours_between(F.col("delivery_date"), cutoff))


def settlement_delays(stored: DataFrame, changes: DataFrame, merged: DataFrame) -> DataFrame:
    """Orders that were seen In Transit (with a delivery date) and ended up
    settled with one final outcome, and how long the settlement took."""
    final = F.col("delivery_status").isin("Delivered", "Unsuccessful")
    settled = merged.groupBy("order_number").agg(
        F.count_if(~F.coalesce(final, F.lit(False))).alias("unsettled"),
        F.min("delivery_status").alias("lo"),
        F.max("delivery_status").alias("hi"),
        F.max("delivery_date").alias("settled_at"),
    ).where((F.col("unsettled") == 0) & (F.col("lo") == F.col("hi")))
    history = stored.select("order_number", "delivery_status", "delivery_date").unionByName(
        changes.where(F.col("order_number").isNotNull()).select("order_number", "delivery_status", "delivery_date")
    )
    transit = (
        history.where((F.col("delivery_status") == "In Transit") & F.col("delivery_date").isNotNull())
        .groupBy("order_number")
        .agg(F.max("delivery_date").alias("transit_since"))
    )
    return settled.join(transit, "order_number").select(
        "order_number",
        F.col("lo").alias("settled_status"),
        "transit_since",
        "settled_at",
        hours_between("transit_since", "settled_at").alias("hours"),
    )


def _state_vector(prefix: str = "") -> list[Column]:
    """Per-row contributions to the table-state metrics."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    status = c("delivery_status")
    return [
        F.lit(1).cast("bigint"),
        c("order_quantity").cast("bigint"),
        F.when(c("delivery_date").isNull(), 1).otherwise(0).cast("bigint"),
        F.when(status == "In Transit", 1).otherwise(0).cast("bigint"),
        F.when(status == "Delivered", 1).otherwise(0).cast("bigint"),
        F.when(status == "Unsuccessful", 1).otherwise(0).cast("bigint"),
    ]


_ROW_METRICS = ["order_rows", "units", "open_orders", "in_transit", "delivered", "unsuccessful"]


def daily_state_counts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Size, units and fulfilment state of the orders table at the end of
    every batch day, without replaying the loads.

    A key's rows change only in the batches that touch it: in its first
    batch its stored rows are replaced by that batch's winner, in each later
    batch the previous winner is replaced. So the state after batch B is the
    stored totals plus the sum of those per-key differences up to B - one
    aggregation of the differences by batch and a running sum over the (few)
    batch days.
    """
    keyed = changes.where(F.col("order_number").isNotNull())
    winner = F.max(F.struct("staged_at", "change_id", "order_quantity", "delivery_date", "delivery_status")).alias("w")
    per_batch = keyed.groupBy("order_number", "batch_date").agg(winner).select(
        "order_number",
        "batch_date",
        *[v.alias(m) for v, m in zip(_state_vector("w."), _ROW_METRICS)],
    )
    stored_per_key = (
        stored.join(keyed.select("order_number").distinct(), "order_number", "left_semi")
        .select("order_number", *[v.alias(m) for v, m in zip(_state_vector(), _ROW_METRICS)])
        .groupBy("order_number")
        .agg(*[F.sum(m).alias(f"s_{m}") for m in _ROW_METRICS])
    )
    w = Window.partitionBy("order_number").orderBy("batch_date")
    seq = per_batch.select(
        "*",
        *[F.lag(m).over(w).alias(f"p_{m}") for m in _ROW_METRICS],
        (F.row_number().over(w) == 1).alias("first"),
    ).join(stored_per_key, "order_number", "left")
    deltas = seq.select(
        "batch_date",
        *[
            (
                F.col(m)
                - F.when(F.col("first"), F.coalesce(F.col(f"s_{m}"), F.lit(0))).otherwise(F.col(f"p_{m}"))
            ).alias(m)
            for m in _ROW_METRICS
        ],
        F.when(F.col("first") & F.col("s_order_rows").isNull(), 1).otherwise(0).cast("bigint").alias("orders"),
    )
    base_rows = stored.select(*[v.alias(m) for v, m in zip(_state_vector(), _ROW_METRICS)]).agg(
        *[F.sum(m).alias(m) for m in _ROW_METRICS]
    )
    base_keys = stored.select("order_number").distinct().agg(F.count(F.lit(1)).alias("orders"))
    zero = [F.lit(0).cast("bigint").alias(m) for m in _ROW_METRICS]
    base = base_rows.select(F.lit(None).cast("date").alias("batch_date"), *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in _ROW_METRICS], F.lit(0).cast("bigint").alias("orders")).unionByName(
        base_keys.select(F.lit(None).cast("date").alias("batch_date"), *zero, F.col("orders").cast("bigint"))
    )
    days = changes.select("batch_date").distinct().select("batch_date", *zero, F.lit(0).cast("bigint").alias("orders"))
    per_day = deltas.unionByName(base).unionByName(days).groupBy("batch_date").agg(
        *[F.sum(m).alias(m) for m in _STATE_METRICS]
    )
    running = Window.orderBy(F.col("batch_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    state = per_day.select("batch_date", *[F.sum(m).over(running).cast("bigint").alias(m) for m in _STATE_METRICS])
    return state.where(F.col("batch_date").isNotNull()).select("batch_date", *_STATE_METRICS)
