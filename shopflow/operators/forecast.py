"""Forecasting the number of orders per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.expressions import date_lit

YEAR = 364  # days; whole weeks, so that weekdays match
NEARBY_WEEKS = {-2: 1, -1: 2, 0: 3, 1: 2, 2: 1}  # weights of the weeks around a year ago
RECENT = 182  # days that show how much the shop has grown within a year


def forecast_orders(orders: DataFrame, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """(order_day, forecast) for each day from ``first_day`` to ``last_day``, from the
    orders before ``first_day``.

    A day is expected to have as many orders as the same weekday a year before, averaged
    with the weeks around it, times the growth from last year's half-year
    before that day to this year's. Without orders a year ago the recent average counts.
    The period may be up to 49 weeks long.
    """
    first, last = date_lit(first_day), date_lit(last_day)
    day = F.to_date("order_date")
    # One row per calendar day from here on.
    history = orders.where(day < first).groupBy(day.alias("day")).agg(F.count("*").alias("n"))
    before = F.datediff(first, "day")
    recent = F.coalesce(F.sum(F.when(before <= RECENT, F.col("n"))), F.lit(0))
    year_ago = F.sum(F.when((before > YEAR) & (before <= YEAR + RECENT), F.col("n")))
    level = history.agg((recent / year_ago).alias("growth"), (recent / RECENT).alias("recent"))
    weeks = F.explode(F.array(*[F.struct(F.lit(YEAR + 7 * w).alias("later"), F.lit(n).alias("weight")) for w, n in NEARBY_WEEKS.items()]))
    past = history.select("day", "n", weeks.alias("w")).select(
        F.date_add("day", F.col("w.later")).alias("order_day"), (F.col("n") * F.col("w.weight")).alias("n")
    )
    expected = past.groupBy("order_day").agg((F.sum("n") / sum(NEARBY_WEEKS.values())).alias("expected"))
    days = orders.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("order_day"))
    growth, average = level.select("growth").scalar(), level.select("recent").scalar()
    forecast = F.coalesce(F.coalesce("expected", F.lit(0.0)) * growth, average).alias("forecast")
    return days.join(expected, "order_day", "left").select("order_day", forecast)
