"""Repeatable weighted labelling and per-group sampling.

Both draw their randomness from :func:`repeatable_uniform`, a hash of
(seed, salt, row key). The draw therefore depends only on the row, never on
partitioning, task retries or row order, and a rerun reproduces it exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.expressions import repeatable_uniform, weighted_choice
from shopflow.operators.lifecycle import early_flag

# Delivery-outcome weights (In Transit, Delivered, Unsuccessful) of dispatched
# orders: dispatches at or before 04:59:59 fail far more often.
OUTCOMES = ["In Transit", "Delivered", "Unsuccessful"]
EARLY_WEIGHTS = [0.40, 0.20, 0.40]
LATE_WEIGHTS = [0.30, 0.69, 0.01]
# Weights for orders forced to a final outcome (no In Transit).
AGED_EARLY_WEIGHTS = [0.0, 0.80, 0.20]
AGED_LATE_WEIGHTS = [0.0, 0.99, 0.01]


def weighted_assign(
    df: DataFrame,
    key: str,
    segments: Sequence[tuple[Column, Sequence[float]]],
    labels: Sequence[str] = OUTCOMES,
    seed: int | str = 42,
    salt: str = "delivery",
    name: str = "outcome",
) -> DataFrame:
    """Label each row from weighted choices; the first segment whose predicate
    holds supplies the weights. Rows matching no segment get NULL."""
    u = repeatable_uniform(seed, salt, F.col(key))
    label = None
    for predicate, weights in segments:
        choice = weighted_choice(u, list(labels), list(weights))
        label = F.when(predicate, choice) if label is None else label.when(predicate, choice)
    return df.withColumn(name, label)


def dispatch_hour_segments(last_hour: int = 4) -> list[tuple[Column, Sequence[float]]]:
    hour = F.hour(F.col("dispatch_date"))
    return [(hour <= last_hour, EARLY_WEIGHTS), (hour > last_hour, LATE_WEIGHTS)]


def drawn_outcome(
    dispatch_date: Column,
    early: Sequence[float] = EARLY_WEIGHTS,
    late: Sequence[float] = LATE_WEIGHTS,
    seed: int | str = 42,
    salt: str = "delivery",
) -> Column:
    """A delivery outcome for each order, drawn by its order number with weights
    that depend on the hour of ``dispatch_date``."""
    u = repeatable_uniform(seed, salt, F.col("order_number"))
    by_hour = F.when(early_flag(dispatch_date), weighted_choice(u, OUTCOMES, list(early)))
    return by_hour.otherwise(weighted_choice(u, OUTCOMES, list(late)))


def sample_per_group(
    df: DataFrame,
    group: str,
    key: str,
    n: int,
    seed: int | str = 42,
    salt: str = "sample",
) -> DataFrame:
    """Exactly ``n`` rows per group without replacement (all when fewer): the
    rows with the smallest (u, key). ``df`` should hold one row per
    (group, key).

    The filter on ``row_number`` lets Spark plan a partial per-group limit
    before the shuffle (WindowGroupLimit), so even a group holding a third of
    all rows reaches its final task as at most ``n`` rows per map task.
    """
    u = repeatable_uniform(seed, salt, F.col(key))
    w = Window.partitionBy(group).orderBy(F.col("_u"), F.col(key))
    return (
        df.withColumn("_u", u)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .drop("_u", "_rn")
    )


def sample_by_units(orders: DataFrame, n: int = 1000, seed: int | str = 42) -> DataFrame:
    """``n`` orders (one row per order number given), drawn without replacement by their
    units, with est_units: the sum of est_units over any group of sampled orders
    estimates the units of that group of all orders.

    Priority sampling: an order's priority is its quantity divided by a number in (0, 1]
    drawn from its key, and the greatest priorities are kept. An order counts for the
    greatest priority left out, or for its own quantity if that is more. Orders without
    units are never drawn.
    """
    drawn = repeatable_uniform(seed, "units", "order_number") + F.lit(1 / 4294967296)
    ranked = orders.where("order_quantity >= 1").withColumn("priority", F.col("order_quantity") / drawn)
    # At most n + 1 rows from here on.
    first = ranked.orderBy(F.desc("priority"), "order_number").limit(n + 1)
    place = F.row_number().over(Window.orderBy(F.desc("priority"), "order_number"))
    left_out = F.max(F.when(F.col("place") > n, F.col("priority"))).over(Window.partitionBy())
    units = F.greatest(F.col("order_quantity").cast("double"), "left_out").alias("est_units")
    return first.withColumn("place", place).withColumn("left_out", left_out).where(f"place <= {n}").select(*orders.columns, units)
