"""Reports and breakdowns over a folder of tables.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame; nothing runs until the caller acts on it, except
where a job must write (the snapshot).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.expressions import hours_between, month_start
from shopflow.operators import approx, metrics
from shopflow.operators.forecast import forecast_orders
from shopflow.operators.history import order_versions
from shopflow.operators.postcodes import district_deliveries
from shopflow.operators.report import report_history, sales_report
from shopflow.operators.sampling import sample_by_units
from shopflow.operators.upsert import current_row_per_key, merge_changes
from shopflow.sources.files import read_snapshot, write_snapshot
from shopflow.sources.store import new_run_dir
from shopflow.sources.tables import Tables


COUNT_REQUESTS = (
    "",
    "product_type=aster_200&group=order_year",
    "order_month=12&group=product_type,delivery_status",
    "colour=red",
)
FORECAST = (dt.date(2026, 10, 1), dt.date(2026, 12, 31))


def merged_orders(t: Tables) -> DataFrame:
    """The orders table after every staged change set is upserted (lazy)."""
    return merge_changes(t.shop_orders, t.order_changes)


def sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_report(t.shop_orders, t.postcode_ids)


def merged_sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_report(merged_orders(t), t.postcode_ids)


def publish_report(spark: SparkSession, report: DataFrame, snapshot_path: str) -> DataFrame:
    """Save the report at ``snapshot_path`` (replacing the last one) and return
    the snapshot as read back."""
    write_snapshot(report, snapshot_path)
    return read_snapshot(spark, snapshot_path)


def report_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sales report as of every batch day, without replaying the loads."""
    t = Tables(spark, folder)
    days = [r["batch_date"] for r in t.order_changes.select("batch_date").distinct().collect()]
    return report_history(order_versions(t.shop_orders, t.order_changes), days, t.postcode_ids)


def order_count_cube_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Save the order counts of every combination of dimensions in the new folder
    ``root`` and return them as saved."""
    path, counts = root or new_run_dir(spark, "order_count_cube"), metrics.count_cube(merged_orders(Tables(spark, folder)))
    counts.write.parquet(path)
    return spark.read.schema(counts.schema).parquet(path)


def offline_order_sample_job(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Save a sample of the current orders that needs no other table to be read."""
    path = new_run_dir(spark, "order_sample")
    sample_by_units(current_row_per_key(merged_orders(Tables(spark, folder))), n).write.parquet(path)
    return spark.read.parquet(path)


def postcode_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.postcode_retention(merged_orders(Tables(spark, folder)))


def custom_count_requests_job(spark: SparkSession, folder: str, requests: Sequence[str] = COUNT_REQUESTS) -> DataFrame:
    """Answer count requests from counts saved before, without the orders table."""
    return metrics.answer_count_requests(order_count_cube_job(spark, folder), requests)


def order_forecast_job(
    spark: SparkSession, folder: str, first_day: dt.date | str = FORECAST[0], last_day: dt.date | str = FORECAST[1]
) -> DataFrame:
    """The forecast of each day's orders beside their actual number."""
    t = Tables(spark, folder)
    orders = merged_orders(t).groupBy(F.to_date("order_date").alias("order_day")).agg(F.count("*").alias("actual"))
    days = forecast_orders(t.shop_orders, first_day, last_day).join(orders, "order_day", "left")
    return days.select("order_day", "forecast", F.coalesce("actual", F.lit(0)).alias("actual"))


def district_delivery_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return district_deliveries(merged_orders(t), t.postcode_ids, t.postcode_feed)


def report_snapshot_publish_job(spark: SparkSession, folder: str, snapshot_path: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    path = snapshot_path or f"{new_run_dir(spark, 'report_snapshot')}/snapshot"
    return publish_report(spark, sales_report(t.shop_orders, t.postcode_ids), path)


def totals_query_job(spark: SparkSession, folder: str, type_arg: str | None = None, group=None) -> DataFrame:
    return metrics.totals(Tables(spark, folder).shop_orders, type_arg, group)


def period_counts_query_job(spark: SparkSession, folder: str, unit: str = "day") -> DataFrame:
    return metrics.period_counts(Tables(spark, folder).shop_orders, unit)


def report_by_product_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = Tables(spark, folder).shop_orders
    status = F.col("delivery_status")
    return orders.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("full_total"),
        F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("bigint").alias("total_units"),
        F.count_if(status == "Delivered").alias("delivered"),
        F.count_if(status == "Unsuccessful").alias("unsuccessful"),
        F.count_if(status == "In Transit").alias("in_transit"),
        F.count_if(status.isNull()).alias("no_delivery_status"),
        F.count_if(F.col("dispatch_status") == "Dispatched").alias("dispatched"),
        F.count_if(metrics.billing_matches()).alias("bill_match_deliv"),
    )


def monthly_order_series_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = Tables(spark, folder).shop_orders
    status = F.col("delivery_status")
    return orders.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.count_if(status == "Delivered").alias("delivered"),
        F.count_if(status == "Unsuccessful").alias("unsuccessful"),
        F.count_if(status == "In Transit").alias("in_transit"),
        F.count_if(F.col("delivery_date").isNull()).alias("open_orders"),
    )


def weekday_hour_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = Tables(spark, folder).shop_orders
    return orders.groupBy(
        (F.weekday("order_date") + 1).cast("int").alias("weekday"),
        F.hour("order_date").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("bigint").alias("units"),
    )


def age_profile_by_product_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = Tables(spark, folder).shop_orders
    counts = orders.groupBy("product_type", "customer_age").agg(F.count(F.lit(1)).alias("orders"))
    return metrics.share_within(counts, "orders", ["product_type"])


def fulfilment_lead_times_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = Tables(spark, folder).shop_orders
    rows = orders.where(
        (F.col("dispatch_status") == "Dispatched")
        & F.col("delivery_status").isNotNull()
        & F.col("delivery_date").isNotNull()
    ).select(
        "product_type",
        "delivery_status",
        hours_between("order_date", "dispatch_date").alias("dh"),
        hours_between("dispatch_date", "delivery_date").alias("vh"),
    )
    return rows.groupBy("product_type", "delivery_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("dh").alias("mean_dispatch_hours"),
        F.max("dh").alias("max_dispatch_hours"),
        F.avg("vh").alias("mean_delivery_hours"),
        F.max("vh").alias("max_delivery_hours"),
    )


def outcomes_by_dispatch_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = Tables(spark, folder).shop_orders
    counts = (
        orders.where(F.col("dispatch_status") == "Dispatched")
        .groupBy(F.hour("dispatch_date").cast("int").alias("dispatch_hour"), "delivery_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return metrics.share_within(counts, "orders", ["dispatch_hour"])


def outcome_weight_estimates_job(spark: SparkSession, folder: str, last_hour: int = 4) -> DataFrame:
    orders = Tables(spark, folder).shop_orders
    segment = F.when(F.hour("dispatch_date") <= last_hour, F.lit("early")).otherwise(F.lit("late"))
    counts = (
        orders.where(
            (F.col("dispatch_status") == "Dispatched")
            & F.col("delivery_status").isin("In Transit", "Delivered", "Unsuccessful")
        )
        .groupBy(segment.alias("segment"), "delivery_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return metrics.share_within(counts, "orders", ["segment"], name="weight")


def postcode_order_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return metrics.postcode_order_counts(t.shop_orders, t.postcode_ids)


def top_postcodes_per_product_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    t = Tables(spark, folder)
    return metrics.ranked_postcodes(t.shop_orders, t.postcode_ids, k, by=["product_type"])


def approx_distinct_delivery_postcodes_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_postcodes_by_month(Tables(spark, folder).shop_orders)


def approx_lead_time_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_lead_time_quantiles(Tables(spark, folder).shop_orders)


def approx_top_postcodes_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_postcodes(Tables(spark, folder).shop_orders)


# Reference SQL (DuckDB dialect) stating what the jobs above return, over
# the tables registered as views under their names.

TOTAL_ORDERS_SQL = """
SELECT CAST(NULL AS VARCHAR) AS product_type, CAST(count(*) AS BIGINT) AS total FROM shop_orders
"""

ORDERS_PER_DAY_OF_MONTH_SQL = """
SELECT strftime(order_date, '%d') AS period, CAST(count(*) AS BIGINT) AS total
FROM shop_orders GROUP BY 1 ORDER BY 1
"""

REPORT_BY_PRODUCT_SQL = """
SELECT product_type,
       CAST(count(*) AS BIGINT) AS full_total,
       CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS total_units,
       CAST(count(*) FILTER (WHERE delivery_status = 'Delivered') AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE delivery_status = 'Unsuccessful') AS BIGINT) AS unsuccessful,
       CAST(count(*) FILTER (WHERE delivery_status = 'In Transit') AS BIGINT) AS in_transit,
       CAST(count(*) FILTER (WHERE delivery_status IS NULL) AS BIGINT) AS no_delivery_status,
       CAST(count(*) FILTER (WHERE dispatch_status = 'Dispatched') AS BIGINT) AS dispatched,
       CAST(count(*) FILTER (WHERE delivery_postcode = billing_postcode) AS BIGINT) AS bill_match_deliv
FROM shop_orders GROUP BY product_type
"""

ORDERS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE delivery_status = 'Delivered') AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE delivery_status = 'Unsuccessful') AS BIGINT) AS unsuccessful,
       CAST(count(*) FILTER (WHERE delivery_status = 'In Transit') AS BIGINT) AS in_transit,
       CAST(count(*) FILTER (WHERE delivery_date IS NULL) AS BIGINT) AS open_orders
FROM shop_orders GROUP BY 1
"""

ORDERS_PER_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, CAST(hour(order_date) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS units
FROM shop_orders GROUP BY 1, 2
"""

AGE_SHARES_PER_PRODUCT_SQL = """
SELECT product_type, customer_age, CAST(count(*) AS BIGINT) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY product_type) AS share
FROM shop_orders GROUP BY product_type, customer_age
"""

LEAD_TIMES_PER_PRODUCT_OUTCOME_SQL = """
WITH r AS (
  SELECT product_type, delivery_status,
         (epoch_us(dispatch_date) - epoch_us(order_date)) / 3600000000.0 AS dh,
         (epoch_us(delivery_date) - epoch_us(dispatch_date)) / 3600000000.0 AS vh
  FROM shop_orders
  WHERE dispatch_status = 'Dispatched' AND delivery_status IS NOT NULL AND delivery_date IS NOT NULL)
SELECT product_type, delivery_status, CAST(count(*) AS BIGINT) AS orders,
       avg(dh) AS mean_dispatch_hours, max(dh) AS max_dispatch_hours,
       avg(vh) AS mean_delivery_hours, max(vh) AS max_delivery_hours
FROM r GROUP BY 1, 2
"""

OUTCOME_SHARES_PER_DISPATCH_HOUR_SQL = """
WITH c AS (SELECT CAST(hour(dispatch_date) AS INTEGER) AS dispatch_hour, delivery_status, CAST(count(*) AS BIGINT) AS orders
           FROM shop_orders WHERE dispatch_status = 'Dispatched' GROUP BY 1, 2)
SELECT dispatch_hour, delivery_status, orders, orders / sum(orders) OVER (PARTITION BY dispatch_hour) AS share FROM c
"""

OUTCOME_WEIGHTS_PER_SEGMENT_SQL = """
SELECT CASE WHEN hour(dispatch_date) <= 4 THEN 'early' ELSE 'late' END AS segment, delivery_status,
       CAST(count(*) AS BIGINT) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY CASE WHEN hour(dispatch_date) <= 4 THEN 'early' ELSE 'late' END) AS weight
FROM shop_orders
WHERE dispatch_status = 'Dispatched' AND delivery_status IN ('In Transit', 'Delivered', 'Unsuccessful')
GROUP BY 1, 2
"""

ORDERS_PER_POSTCODE_SQL = """
SELECT o.delivery_postcode, p.postcode, o.orders, o.units, o.billing_matches
FROM (SELECT delivery_postcode, CAST(count(*) AS BIGINT) AS orders,
             CAST(sum(order_quantity) AS BIGINT) AS units,
             CAST(count(*) FILTER (WHERE delivery_postcode = billing_postcode) AS BIGINT) AS billing_matches
      FROM shop_orders GROUP BY delivery_postcode) o
LEFT JOIN postcode_ids p ON p.id = o.delivery_postcode
"""

TOP_FIVE_POSTCODES_PER_PRODUCT_SQL = """
WITH c AS (
  SELECT o.product_type, o.delivery_postcode, p.postcode, CAST(count(*) AS BIGINT) AS orders
  FROM shop_orders o JOIN postcode_ids p ON p.id = o.delivery_postcode
  GROUP BY 1, 2, 3),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_type ORDER BY orders DESC, delivery_postcode) AS INTEGER) AS rank
  FROM c)
SELECT product_type, rank, delivery_postcode, postcode, orders FROM r WHERE rank <= 5
"""

# The sales report flattened to (metric, key, value) rows, scalars with a
# NULL key, as the report's entries are compared.
REPORT_ENTRIES_SQL = """
WITH top AS (
  SELECT p.postcode, c.n, row_number() OVER (ORDER BY c.n DESC, c.delivery_postcode) AS r
  FROM (SELECT delivery_postcode, count(*) AS n FROM shop_orders GROUP BY 1) c
  JOIN postcode_ids p ON p.id = c.delivery_postcode
  ORDER BY c.n DESC, c.delivery_postcode LIMIT 5)
SELECT 'full_total' AS metric, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS value FROM shop_orders
UNION ALL SELECT 'total_units', NULL, CAST(coalesce(sum(order_quantity), 0) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'bill_match_deliv', NULL, CAST(count(*) FILTER (WHERE delivery_postcode = billing_postcode) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'type_total', coalesce(product_type, 'null'), count(*) FROM shop_orders GROUP BY product_type
UNION ALL SELECT 'delivery_status', coalesce(delivery_status, 'null'), count(*) FROM shop_orders GROUP BY delivery_status
UNION ALL SELECT 'dispatch_status', coalesce(dispatch_status, 'null'), count(*) FROM shop_orders GROUP BY dispatch_status
UNION ALL SELECT 'orders_by_day', strftime(order_date, '%d'), count(*) FROM shop_orders GROUP BY 2
UNION ALL SELECT 'orders_by_month', strftime(order_date, '%m'), count(*) FROM shop_orders GROUP BY 2
UNION ALL SELECT 'orders_by_year', strftime(order_date, '%y'), count(*) FROM shop_orders GROUP BY 2
UNION ALL SELECT 'ages', coalesce(CAST(customer_age AS VARCHAR), 'null'), count(*) FROM shop_orders GROUP BY customer_age
UNION ALL SELECT 'top_postcodes', postcode, arg_max(n, r) FROM top GROUP BY postcode
"""
