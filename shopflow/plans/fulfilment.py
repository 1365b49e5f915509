"""Fulfilment jobs over a folder of tables: lifecycle rules applied to the
stored orders, repeatable outcome draws and samples, and the failure model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import lifecycle, sampling
from shopflow.operators.model import score_failures, settled_dispatches, train_failure_model
from shopflow.operators.upsert import latest_per_key
from shopflow.sources.tables import Tables

SEGMENT_AS_OF = dt.date(2026, 10, 1)


def milestone_times_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = Tables(spark, folder).shop_orders
    return lifecycle.milestone_times(orders).select(
        "order_number", "dispatch_status", "delivery_status", "order_date", "dispatch_date", "delivery_date"
    )


def advance_open_orders_job(spark: SparkSession, folder: str, outcome: str = "Delivered") -> DataFrame:
    orders = Tables(spark, folder).shop_orders
    return lifecycle.advance_open_orders(lifecycle.open_orders(orders), outcome)


def dispatch_all_pending_job(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.dispatch_all_pending(Tables(spark, folder).shop_orders)


def age_hour_segments_job(spark: SparkSession, folder: str, as_of: dt.date | str = SEGMENT_AS_OF) -> DataFrame:
    return lifecycle.age_hour_segments(Tables(spark, folder).shop_orders, as_of)


def weighted_assign_job(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """One outcome per dispatched order number. Repeated rows of a key are
    resolved to one dispatch hour first (the latest dispatch), so a key gets
    one label."""
    orders = Tables(spark, folder).shop_orders.where(F.col("dispatch_status") == "Dispatched")
    per_key = orders.groupBy("order_number").agg(F.max("dispatch_date").alias("dispatch_date"))
    labelled = sampling.weighted_assign(
        per_key, "order_number", sampling.dispatch_hour_segments(), seed=seed, salt="delivery"
    )
    return labelled.select("order_number", "outcome")


def sample_per_group_job(spark: SparkSession, folder: str, n: int = 5, seed: int = 42) -> DataFrame:
    orders = Tables(spark, folder).shop_orders
    pairs = orders.select(F.to_date("order_date").alias("order_day"), "order_number").distinct()
    return sampling.sample_per_group(pairs, "order_day", "order_number", n, seed=seed, salt="sample")


SCORE_SCHEMA = "order_number string, dispatch_hour int, actual string, p_unsuccessful double"


def delivery_failure_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the stored orders, score the winning change rows. With no
    settled dispatch to learn from there is no model, and no scores."""
    t = Tables(spark, folder)
    if not settled_dispatches(t.shop_orders).take(1):
        return spark.createDataFrame([], SCORE_SCHEMA)
    model = train_failure_model(t.shop_orders)
    return score_failures(model, latest_per_key(t.order_changes))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over
# the tables registered as views under their names.


MILESTONES_FROM_STATUSES_SQL = """
WITH d AS (
  SELECT order_number, dispatch_status, delivery_status, order_date,
         order_date + to_minutes(CASE dispatch_status WHEN 'Order Received' THEN 12
                                 WHEN 'Order Confirmed' THEN 66 WHEN 'Dispatched' THEN 426 END) AS dispatch_date
  FROM shop_orders)
SELECT order_number, dispatch_status, delivery_status, order_date, dispatch_date,
       dispatch_date + to_minutes(CASE delivery_status WHEN 'In Transit' THEN 60 WHEN 'Delivered' THEN 1620
                                  WHEN 'Unsuccessful' THEN 1620 END) AS delivery_date
FROM d
"""

ADVANCED_OPEN_ORDERS_SQL = """
SELECT order_number, product_type, order_date, customer_age, order_quantity, delivery_postcode, billing_postcode,
       'Dispatched' AS dispatch_status, order_date + to_minutes(426) AS dispatch_date,
       'Delivered' AS delivery_status, order_date + to_minutes(426 + 1620) AS delivery_date
FROM shop_orders WHERE delivery_date IS NULL
"""

ALL_DISPATCHED_SQL = """
SELECT order_number, product_type, order_date, customer_age, order_quantity, delivery_postcode, billing_postcode,
       CASE WHEN dispatch_status IS DISTINCT FROM 'Dispatched' THEN 'Dispatched' ELSE dispatch_status END AS dispatch_status,
       dispatch_date, delivery_status, delivery_date
FROM shop_orders
"""

AGE_AND_HOUR_FLAGS_SQL = """
SELECT order_number, order_date, dispatch_date,
       CAST(order_date AS DATE) < DATE '2026-09-28' AS aged, hour(dispatch_date) <= 4 AS early
FROM shop_orders
"""

OUTCOME_PER_DISPATCHED_ORDER_SQL = """
WITH k AS (SELECT order_number, max(dispatch_date) AS dd FROM shop_orders WHERE dispatch_status = 'Dispatched' GROUP BY 1),
u AS (SELECT order_number, dd,
             CAST(concat('0x', substr(md5('42:delivery:' || order_number), 1, 8)) AS BIGINT) / 4294967296.0 AS u FROM k)
SELECT order_number,
       CASE WHEN hour(dd) <= 4 THEN
              CASE WHEN u < 0.4 THEN 'In Transit' WHEN u < 0.6 THEN 'Delivered' WHEN u < 1.0 THEN 'Unsuccessful' END
            ELSE
              CASE WHEN u < 0.3 THEN 'In Transit' WHEN u < 0.99 THEN 'Delivered' WHEN u < 1.0 THEN 'Unsuccessful' END
       END AS outcome
FROM u
"""

FIVE_ORDERS_PER_DAY_SQL = """
WITH p AS (SELECT DISTINCT CAST(order_date AS DATE) AS order_day, order_number FROM shop_orders),
u AS (SELECT *, CAST(concat('0x', substr(md5('42:sample:' || order_number), 1, 8)) AS BIGINT) / 4294967296.0 AS u FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY order_day ORDER BY u, order_number) AS rn FROM u)
SELECT order_day, order_number FROM r WHERE rn <= 5
"""
