"""One-pass approximate aggregates for very large order tables.

Each uses a mergeable sketch that Spark builds per task and merges after the
shuffle, so memory per group is fixed whatever the number of rows:

- distinct delivery postcodes per month: an HLL sketch (``hll_sketch_agg``),
  which is exact while a group holds few distinct values;
- lead-time quantiles: Greenwald-Khanna summaries (``percentile_approx``),
  whose answers are actual values of the group;
- postcodes that return from month to month: Theta sketches, which can be intersected
  and subtracted, and are exact up to tens of thousands of values;
- heaviest postcodes: a frequent-items sketch (``approx_top_k``), whose counts
  never fall below the true count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.expressions import hours_between, month_start

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
TOP_K_TRACKED = 16_384
THETA_LG_K = 16


def approx_distinct_postcodes_by_month(orders: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return orders.groupBy(month_start("order_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("delivery_postcode", lg_k)).cast("bigint").alias("distinct_postcodes"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_lead_time_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    settled = orders.where(F.col("delivery_status").isNotNull() & F.col("delivery_date").isNotNull())
    h = hours_between("dispatch_date", "delivery_date")
    q = F.percentile_approx(h, [0.5, 0.9, 0.99], accuracy)
    return settled.groupBy("delivery_status").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "delivery_status",
        "orders",
        F.col("q")[0].alias("p50_hours"),
        F.col("q")[1].alias("p90_hours"),
        F.col("q")[2].alias("p99_hours"),
    )


def approx_top_postcodes(orders: DataFrame, k: int = 20, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Up to ``k`` heaviest delivery postcode ids with upper-bound counts."""
    top = orders.agg(
        F.expr(f"approx_top_k(delivery_postcode, {int(k)}, {int(tracked)})").alias("top")
    )
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").cast("bigint").alias("delivery_postcode"),
        F.col("t.count").cast("bigint").alias("est_orders"),
    )


def postcode_retention(orders: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """Per calendar month, from the first to the last with orders: the estimated
    numbers of delivery postcodes that ordered in the month before too (returning), only
    in this month (gained) and only in the month before (lost). With the default size an
    estimate is off by more than 2 % of both months' postcodes less than once in 10,000."""
    sketches = orders.groupBy(month_start("order_date").alias("month")).agg(
        F.theta_sketch_agg("delivery_postcode", lg_k).alias("now")
    )
    # One row per month from here on.
    months = sketches.agg(F.expr("explode(sequence(min(month), max(month), INTERVAL 1 MONTH)) AS month"))
    pairs = months.join(sketches, "month", "left").withColumn("before", F.lag("now").over(Window.orderBy("month")))
    size = lambda sketch: f"coalesce(theta_sketch_estimate({sketch}), 0)"
    only = lambda a, b: f"IF({b} IS NULL, {size(a)}, {size(f'theta_difference({a}, {b})')})"
    return pairs.selectExpr(
        "month",
        f"CAST({size('theta_intersection(now, before)')} AS BIGINT) AS returning",
        f"CAST({only('now', 'before')} AS BIGINT) AS gained",
        f"CAST({only('before', 'now')} AS BIGINT) AS lost",
    )
