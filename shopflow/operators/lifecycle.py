"""Order lifecycle rules: milestone dates, advancing open orders, ageing out
old intake and the dispatch-hour segments.

An order moves Order Received -> Order Confirmed -> Dispatched, and a
dispatched order is In Transit, Delivered or Unsuccessful. Each milestone
date is the order date plus the stage durations up to that status. The
durations are parameters; the defaults are the mean stage times.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.expressions import add_minutes, date_lit
from shopflow.schema import ORDER_COLUMNS


@dataclass(frozen=True)
class StageDurations:
    """Minutes spent in each stage (means: 0.2 h, 0.9 h, 6 h, 1 h, 26 h, 26 h)."""

    received: int = 12
    confirmed: int = 54
    dispatched: int = 360
    transit: int = 60
    delivered: int = 1560
    unsuccessful: int = 1560


DEFAULT_DURATIONS = StageDurations()


def milestone_times(df: DataFrame, durations: StageDurations = DEFAULT_DURATIONS) -> DataFrame:
    """Recompute ``dispatch_date`` and ``delivery_date`` from the statuses.

    Statuses match exactly; any other value (or NULL) gives a NULL date.
    """
    d = durations
    status = F.col("dispatch_status")
    dispatch_offset = (
        F.when(status == "Order Received", F.lit(d.received))
        .when(status == "Order Confirmed", F.lit(d.received + d.confirmed))
        .when(status == "Dispatched", F.lit(d.received + d.confirmed + d.dispatched))
    )
    outcome = F.col("delivery_status")
    delivery_offset = (
        F.when(outcome == "In Transit", F.lit(d.transit))
        .when(outcome == "Delivered", F.lit(d.transit + d.delivered))
        .when(outcome == "Unsuccessful", F.lit(d.transit + d.unsuccessful))
    )
    with_dispatch = df.withColumn("dispatch_date", add_minutes("order_date", dispatch_offset))
    return with_dispatch.withColumn("delivery_date", add_minutes("dispatch_date", delivery_offset))


def dispatched_at(durations: StageDurations = DEFAULT_DURATIONS) -> Column:
    """When an order is dispatched, by its order date."""
    d = durations
    return add_minutes("order_date", F.lit(d.received + d.confirmed + d.dispatched))


def open_orders(orders: DataFrame) -> DataFrame:
    """Orders still open: those with no delivery date (whatever their status)."""
    return orders.where(F.col("delivery_date").isNull())


def _outcome(outcome: str | Column) -> Column:
    return F.lit(outcome) if isinstance(outcome, str) else outcome


def advance_open_orders(
    open_rows: DataFrame,
    outcome: str | Column = "Delivered",
    durations: StageDurations = DEFAULT_DURATIONS,
) -> DataFrame:
    """Mark open orders Dispatched with the given delivery outcome and
    recompute both milestones from ``order_date``."""
    advanced = open_rows.withColumns(
        {"dispatch_status": F.lit("Dispatched"), "delivery_status": _outcome(outcome)}
    )
    return milestone_times(advanced, durations).select(*ORDER_COLUMNS)


def aged_flag(order_date: Column | str, as_of: dt.date | str, days: int = 3) -> Column:
    """True when the calendar date of ``order_date`` is strictly before
    ``as_of`` minus ``days``."""
    od = F.col(order_date) if isinstance(order_date, str) else order_date
    return F.to_date(od) < F.date_sub(date_lit(as_of), days)


def early_flag(dispatch_date: Column | str, last_hour: int = 4) -> Column:
    """True when the dispatch hour is at most ``last_hour`` (so 04:59:59 is
    early and 05:00:00 is not); NULL for a NULL date."""
    dd = F.col(dispatch_date) if isinstance(dispatch_date, str) else dispatch_date
    return F.hour(dd) <= F.lit(last_hour)


def age_hour_segments(
    orders: DataFrame, as_of: dt.date | str, days: int = 3, last_hour: int = 4
) -> DataFrame:
    return orders.select(
        "order_number",
        "order_date",
        "dispatch_date",
        aged_flag("order_date", as_of, days).alias("aged"),
        early_flag("dispatch_date", last_hour).alias("early"),
    )


def age_out_orders(
    batch: DataFrame,
    as_of: dt.date | str,
    outcome: str | Column = "Delivered",
    days: int = 3,
    durations: StageDurations = DEFAULT_DURATIONS,
    young_outcome: str | Column = "In Transit",
) -> DataFrame:
    """Force rows older than the cutoff to Dispatched with a final outcome.

    Younger rows keep their dispatch status and have ``young_outcome`` when already
    dispatched, else no delivery status. Milestones then follow the statuses.
    """
    aged = aged_flag("order_date", as_of, days)
    dispatched = F.when(aged, F.lit("Dispatched")).otherwise(F.col("dispatch_status"))
    delivery = F.when(aged, _outcome(outcome)).when(
        F.col("dispatch_status") == "Dispatched", _outcome(young_outcome)
    )
    staged = batch.withColumns({"delivery_status": delivery}).withColumn("dispatch_status", dispatched)
    return milestone_times(staged, durations)


def masked_update(df: DataFrame, column: str, rules: list[tuple[Column, object]]) -> DataFrame:
    """Set ``column`` to each rule's value where its predicate holds and leave
    other rows alone; when several predicates hold, the later rule wins."""
    value = F.col(column)
    for predicate, new in rules:
        new_col = new if isinstance(new, Column) else F.lit(new)
        value = F.when(F.coalesce(predicate, F.lit(False)), new_col).otherwise(value)
    return df.withColumn(column, value)


def dispatch_all_pending(orders: DataFrame) -> DataFrame:
    """Set dispatch_status to Dispatched wherever it is not exactly that,
    NULL included (a NULL is 'not Dispatched'); nothing else changes."""
    not_dispatched = ~F.col("dispatch_status").eqNullSafe("Dispatched")
    return masked_update(orders, "dispatch_status", [(not_dispatched, "Dispatched")])


def settle_abandoned(latest: DataFrame, limit_days: int = 3, outcome: str = "Delivered") -> DataFrame:
    """Settle orders that changes have left without a final outcome: order_number,
    last_batch, and the statuses and milestones that ``outcome`` gives.

    ``latest`` has the latest change of each order. An order is abandoned once its
    latest batch_date is more than ``limit_days`` before the greatest of all rows; those
    without an order number count for that too.
    """
    newest = latest.agg(F.max("batch_date")).scalar()
    final = F.coalesce(F.col("delivery_status").isin("Delivered", "Unsuccessful"), F.lit(False))
    abandoned = latest.where(F.col("order_number").isNotNull() & ~final & (F.datediff(newest, "batch_date") > limit_days))
    settled = abandoned.withColumns({"dispatch_status": F.lit("Dispatched"), "delivery_status": F.lit(outcome)})
    return milestone_times(settled).select(
        "order_number", F.col("batch_date").alias("last_batch"), "dispatch_status", "delivery_status", "dispatch_date", "delivery_date"
    )
