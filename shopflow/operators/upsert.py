"""Keyed upsert of change sets into the orders table.

A change set may hold redelivered copies of a staged row, rows without a key,
and several versions of one order (an advance, a settlement, a correction).
The winner of each key is the version with the greatest ordering tuple -
(batch_date, staged_at, change_id) by default. Finding it is one aggregation
with a map-side partial ``max``, so a key that is changed in many batches never
gathers its rows in one task. The winner then replaces every stored row of its
key: an anti join of the stored table against the winners' keys, plus the
winners themselves.

Because the winner over all batches is the winner of the newest batch, loading
many batches in one plan gives the same table as loading them one by one, and
loading the same changes again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.schema import ORDER_COLUMNS, conform, order_struct

CHANGE_ORDER = ("batch_date", "staged_at", "change_id")


def reject_null_keys(changes: DataFrame, key: str = "order_number") -> tuple[DataFrame, DataFrame]:
    """Split a change set into rows with a key and rows without one."""
    return changes.where(F.col(key).isNotNull()), changes.where(F.col(key).isNull())


def drop_redelivered(changes: DataFrame, id_col: str = "change_id") -> DataFrame:
    """Count each staged row once: copies share their ``change_id``."""
    return changes.dropDuplicates([id_col])


def latest_per_key(
    changes: DataFrame,
    key: str = "order_number",
    order: Sequence[str] = CHANGE_ORDER,
    columns: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order`` tuple.

    Redelivered copies are equal in every column, so they need no separate
    de-duplication here. Ties on ``order`` between rows that differ are broken
    by the row values, which keeps the result independent of partitioning.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    winner = F.max(F.struct(*[F.col(c) for c in order], payload.alias("row"))).alias("w")
    return (
        changes.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(winner)
        .select(*[F.col(f"w.row.{c}").alias(c) for c in columns])
    )


def upsert(target: DataFrame, updates: DataFrame, key: str = "order_number") -> DataFrame:
    """Replace every ``target`` row whose key appears in ``updates`` by the
    update, and insert keys that are new. ``updates`` must hold one row per key
    (see :func:`latest_per_key`). Target rows of other keys stay as they are,
    repeats included."""
    kept = target.join(updates.select(key), on=key, how="left_anti")
    return conform(kept).unionByName(conform(updates))


def merge_changes(
    stored: DataFrame,
    changes: DataFrame,
    key: str = "order_number",
    order: Sequence[str] = CHANGE_ORDER,
) -> DataFrame:
    """The orders table after all of ``changes`` are upserted onto ``stored``."""
    return upsert(stored, latest_per_key(changes, key, order), key)


def current_row_per_key(orders: DataFrame, key: str = "order_number") -> DataFrame:
    """Resolve repeated rows of one order to a single current row.

    Preference: a row with a delivery date over one without, then the latest
    delivery date, then the latest dispatch date, then the greatest
    (dispatch_status, delivery_status, order_quantity) with NULL lowest. A max
    over a struct compares fields left to right with NULL lowest, which is
    exactly that order, and it aggregates map-side.
    """
    pref = F.struct(
        F.col("delivery_date").isNotNull().alias("delivered_known"),
        F.col("delivery_date"),
        F.col("dispatch_date"),
        F.col("dispatch_status"),
        F.col("delivery_status"),
        F.col("order_quantity"),
        order_struct().alias("row"),
    )
    return (
        orders.groupBy(key)
        .agg(F.max(pref).alias("w"))
        .select(*[F.col(f"w.row.{c}").alias(c) for c in ORDER_COLUMNS])
    )
