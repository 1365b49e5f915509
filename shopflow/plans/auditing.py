"""Audit jobs over a folder of tables: order keys, the change feed, postcode
data and the request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import audits, history, keys, requests
from shopflow.operators.postcodes import nearest_live_postcodes
from shopflow.plans.reporting import merged_orders
from shopflow.sources.files import positional_columns, read_csv, read_positional_csv, write_csv
from shopflow.sources.store import new_run_dir
from shopflow.sources.tables import Tables

STUCK_AS_OF = dt.datetime(2027, 1, 1)
FEED_POSITIONS = T.StructType([T.StructField("postcode", T.StringType()), T.StructField("status", T.StringType())])
LIVE_EXTRACT_SCHEMA = T.StructType([T.StructField("postcode", T.StringType())])


def keep_status(df: DataFrame, status_col: str, value: str) -> DataFrame:
    """Rows whose status equals ``value`` exactly (case and spaces count,
    NULL never matches), without the status column; repeats are kept."""
    return df.where(F.col(status_col) == F.lit(value)).drop(status_col)


def live_postcodes(feed: DataFrame) -> DataFrame:
    """Postcodes of feed rows whose status is exactly 'live', as stored, with
    repeats kept; the feed is read by position (0: postcode, 1: status)."""
    return keep_status(positional_columns(feed, [0, 1], FEED_POSITIONS), "status", "live")


def live_postcodes_of_csv(spark: SparkSession, path: str) -> DataFrame:
    """The same from a headerless CSV export."""
    return keep_status(read_positional_csv(spark, path, [0, 1], FEED_POSITIONS), "status", "live")


def postcode_live_extract_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    feed = spark.read.parquet(Tables(spark, folder).path("postcode_feed"))  # in the file's own column order
    target = target or f"{new_run_dir(spark, 'postcode_live_extract')}/postcodes"
    write_csv(live_postcodes(feed), target)
    return read_csv(spark, target, LIVE_EXTRACT_SCHEMA)


def postcode_feed_status_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.feed_status_audit(Tables(spark, folder).postcode_feed)


def postcode_live_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.postcode_live_changes(t.postcode_feed, t.postcode_feed_next)


def nearest_live_postcode_job(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_live_postcodes(Tables(spark, folder).postcode_feed, new_run_dir(spark, "nearest_live_postcode"))


def answer_requests_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return requests.answer_requests_as_of(t.query_requests, history.order_versions(t.shop_orders, t.order_changes))


def mistyped_order_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.mistyped_order_numbers(t.shop_orders, t.order_changes)


def postcode_text_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.postcode_text_conflicts(Tables(spark, folder).postcode_ids)


def retired_dimension_postcodes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.retired_dimension_postcodes(t.postcode_ids, t.postcode_feed)


def orders_to_retired_postcodes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.orders_to_retired_postcodes(t.shop_orders, t.postcode_ids, t.postcode_feed)


def unknown_postcode_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.unknown_postcode_orders(t.shop_orders, t.postcode_ids)


def billing_mismatch_by_postcode_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.billing_mismatch_by_postcode(t.shop_orders, t.postcode_ids)


def duplicate_order_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_order_numbers(Tables(spark, folder).shop_orders)


def distinct_order_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.distinct_order_numbers(t.shop_orders, t.order_changes)


def order_number_format_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return keys.order_number_formats(t.shop_orders, t.order_changes)


def max_order_number_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return keys.max_order_number(t.shop_orders, t.order_changes)


def latest_order_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).shop_orders.agg(F.max("order_date").alias("latest_order_date"))


def order_number_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return keys.order_number_gaps(t.shop_orders, t.order_changes)


def change_feed_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.change_feed_audit(Tables(spark, folder).order_changes)


def late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.late_arrivals(t.shop_orders, t.order_changes)


def stuck_in_transit_job(
    spark: SparkSession, folder: str, as_of: dt.datetime | str = STUCK_AS_OF, limit_hours: int = 48
) -> DataFrame:
    return history.stuck_in_transit(merged_orders(Tables(spark, folder)), as_of, limit_hours)


def settlement_delays_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.settlement_delays(t.shop_orders, t.order_changes, merged_orders(t))


def new_orders_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.new_orders_by_day(t.shop_orders, t.order_changes)


def request_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    judged = requests.validate_requests(Tables(spark, folder).query_requests)
    return judged.select("request_id", "valid", "reason", "type_filter")


def answer_logged_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return requests.answer_requests(t.query_requests, t.shop_orders)


def request_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    return requests.request_volume(Tables(spark, folder).query_requests)


# Reference SQL (DuckDB dialect) stating what the jobs above return, over
# the tables registered as views under their names.

_KEY = "upper(regexp_replace({col}, '\\s+', '', 'g'))"
_ORDER_ID = "CASE WHEN regexp_full_match(order_number, '[0-9]+') THEN TRY_CAST(order_number AS BIGINT) END"
_ALL_KEYS = "(SELECT order_number FROM shop_orders UNION ALL SELECT order_number FROM order_changes)"

LIVE_POSTCODES_SQL = "SELECT postcode FROM postcode_feed WHERE status = 'live'"

FEED_ROWS_PER_STATUS_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS feed_rows, CAST(count(DISTINCT postcode) AS BIGINT) AS distinct_postcodes,
       coalesce(status = 'live', false) AS kept,
       coalesce(lower(trim(status)) = 'live' AND status <> 'live', false) AS near_live
FROM postcode_feed GROUP BY status
"""

POSTCODE_TEXTS_UNDER_SEVERAL_IDS_SQL = f"""
SELECT {_KEY.format(col='postcode')} AS postcode_key, list_sort(list(id)) AS ids,
       CAST(count(*) AS BIGINT) AS n_ids, CAST(count(DISTINCT postcode) AS BIGINT) AS spellings
FROM postcode_ids GROUP BY 1 HAVING count(*) >= 2
"""

DIMENSION_IDS_NOT_LIVE_SQL = f"""
WITH f AS (SELECT {_KEY.format(col='postcode')} AS k, status FROM postcode_feed),
g AS (SELECT k, list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS fs,
             bool_or(coalesce(status = 'live', false)) AS has_live FROM f GROUP BY k)
SELECT d.id, d.postcode, coalesce(g.fs, CAST([] AS VARCHAR[])) AS feed_status
FROM postcode_ids d LEFT JOIN g ON g.k = {_KEY.format(col='d.postcode')}
WHERE NOT coalesce(g.has_live, false)
"""

POSTCODES_CHANGED_BETWEEN_EXPORTS_SQL = f"""
WITH a AS (SELECT {_KEY.format(col='postcode')} AS k, bool_or(status = 'live') AS live
           FROM postcode_feed WHERE status IN ('live', 'terminated') GROUP BY k),
b AS (SELECT {_KEY.format(col='postcode')} AS k, bool_or(status = 'live') AS live
      FROM postcode_feed_next WHERE status IN ('live', 'terminated') GROUP BY k)
SELECT a.k AS postcode_key, if(a.live, 'live', 'terminated') AS status_before,
       if(b.live, 'live', 'terminated') AS status_after
FROM a JOIN b ON a.k = b.k WHERE a.live <> b.live
"""

ORDERS_TO_NOT_LIVE_POSTCODES_SQL = f"""
WITH live AS (SELECT DISTINCT {_KEY.format(col='postcode')} AS k FROM postcode_feed WHERE status = 'live'),
d AS (SELECT id, postcode FROM postcode_ids WHERE {_KEY.format(col='postcode')} NOT IN (SELECT k FROM live))
SELECT o.delivery_postcode, d.postcode, CAST(count(*) AS BIGINT) AS orders, max(o.order_date) AS last_order
FROM shop_orders o JOIN d ON d.id = o.delivery_postcode GROUP BY 1, 2
"""

ORDERS_TO_UNKNOWN_POSTCODES_SQL = """
SELECT delivery_postcode, CAST(count(*) AS BIGINT) AS orders, min(order_date) AS first_order, max(order_date) AS last_order
FROM shop_orders WHERE delivery_postcode NOT IN (SELECT id FROM postcode_ids) GROUP BY 1
"""

BILLING_MISMATCH_PER_POSTCODE_SQL = """
WITH c AS (SELECT delivery_postcode, CAST(count(*) AS BIGINT) AS orders,
                  CAST(count(*) FILTER (WHERE billing_postcode IS NULL OR billing_postcode <> delivery_postcode) AS BIGINT) AS mismatched
           FROM shop_orders GROUP BY 1)
SELECT c.delivery_postcode, p.postcode, c.orders, c.mismatched, c.mismatched / c.orders AS share
FROM c LEFT JOIN postcode_ids p ON p.id = c.delivery_postcode WHERE c.mismatched > 0
"""

REPEATED_ORDER_NUMBERS_SQL = """
WITH v AS (SELECT order_number, product_type, order_date, customer_age, order_quantity, delivery_postcode,
                  billing_postcode, dispatch_status, dispatch_date, delivery_status, delivery_date, count(*) AS n
           FROM shop_orders GROUP BY ALL)
SELECT order_number, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions,
       CAST(sum(CASE WHEN delivery_date IS NULL THEN n ELSE 0 END) AS BIGINT) AS open_copies
FROM v GROUP BY order_number HAVING sum(n) >= 2
"""

ORDER_NUMBER_SOURCES_SQL = """
SELECT order_number, bool_or(s) AS in_stored, bool_or(c) AS in_changes
FROM (SELECT order_number, true AS s, false AS c FROM shop_orders
      UNION ALL SELECT order_number, false, true FROM order_changes)
WHERE order_number IS NOT NULL GROUP BY 1
"""

ORDER_NUMBER_VALUES_SQL = f"""
WITH t AS (SELECT DISTINCT order_number FROM {_ALL_KEYS} WHERE order_number IS NOT NULL),
p AS (SELECT order_number, {_ORDER_ID} AS order_id FROM t)
SELECT order_number, order_id,
       CASE WHEN order_id IS NOT NULL THEN lpad(CAST(order_id AS VARCHAR), CAST(greatest(8, length(CAST(order_id AS VARCHAR))) AS INTEGER), '0') END AS formatted
FROM p
"""

GREATEST_ORDER_NUMBER_SQL = f"""
WITH p AS (SELECT order_number, {_ORDER_ID} AS order_id FROM {_ALL_KEYS} WHERE order_number IS NOT NULL)
SELECT (SELECT max(order_id) FROM p) AS max_order_id,
       (SELECT order_number FROM p WHERE order_id = (SELECT max(order_id) FROM p)
        ORDER BY length(order_number) LIMIT 1) AS max_order_number
"""

NEWEST_ORDER_DATE_SQL = "SELECT max(order_date) AS latest_order_date FROM shop_orders"

UNUSED_ORDER_NUMBER_RANGES_SQL = f"""
WITH ids AS (SELECT DISTINCT {_ORDER_ID} AS id FROM {_ALL_KEYS} WHERE order_number IS NOT NULL),
n AS (SELECT id, lead(id) OVER (ORDER BY id) AS nx FROM ids WHERE id IS NOT NULL)
SELECT id + 1 AS gap_start, nx - 1 AS gap_end, nx - id - 1 AS missing FROM n WHERE nx - id > 1
"""

CHANGE_SETS_AUDIT_SQL = """
SELECT batch_date, CAST(count(*) AS BIGINT) AS change_rows,
       CAST(count(*) - count(DISTINCT change_id) AS BIGINT) AS redelivered,
       CAST(count(DISTINCT change_id) FILTER (WHERE order_number IS NULL) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
       CAST((SELECT count(*) FROM (SELECT order_number FROM order_changes c2
                                   WHERE c2.batch_date = c.batch_date AND order_number IS NOT NULL
                                   GROUP BY order_number HAVING count(DISTINCT change_id) >= 2)) AS BIGINT) AS repeated_keys,
       min(staged_at) AS first_staged, max(staged_at) AS last_staged
FROM order_changes c GROUP BY batch_date
"""

ORDERS_FIRST_LOADED_LATE_SQL = """
WITH c AS (SELECT * FROM order_changes
           WHERE order_number IS NOT NULL AND order_number NOT IN (SELECT order_number FROM shop_orders)),
f AS (SELECT order_number, min(batch_date) AS first_batch FROM c GROUP BY 1),
o AS (SELECT f.order_number, f.first_batch, min(c.order_date) AS order_date
      FROM f JOIN c ON c.order_number = f.order_number AND c.batch_date = f.first_batch GROUP BY 1, 2)
SELECT order_number, order_date, first_batch,
       CAST(date_diff('day', CAST(order_date AS DATE), first_batch) AS INTEGER) AS days_late
FROM o WHERE first_batch > CAST(order_date AS DATE)
"""

NEW_ORDERS_PER_ORDER_DAY_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY batch_date, staged_at, change_id) AS rn
           FROM order_changes
           WHERE order_number IS NOT NULL AND order_number NOT IN (SELECT order_number FROM shop_orders))
SELECT CAST(order_date AS DATE) AS order_day, CAST(count(*) AS BIGINT) AS new_orders,
       CAST(count(*) FILTER (WHERE batch_date > CAST(order_date AS DATE)) AS BIGINT) AS late_orders
FROM c WHERE rn = 1 GROUP BY 1
"""

_JUDGED = """
(SELECT *, CASE WHEN route IS NULL OR route NOT IN ('/total', '/sort') THEN 'route'
                WHEN route = '/total' AND arg_group IS NOT NULL AND arg_group NOT IN ('true', 'false') THEN 'group'
                WHEN route = '/sort' AND (arg_type IS NULL OR arg_type NOT IN ('day', 'month', 'year')) THEN 'period'
           END AS reason
 FROM query_requests)
"""

JUDGED_REQUESTS_SQL = f"""
SELECT request_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL AND route = '/total' AND arg_type IS NOT NULL
                 AND replace(lower(arg_type), '_', ' ') <> 'all'
            THEN replace(lower(arg_type), '_', ' ') END AS type_filter
FROM {_JUDGED}
"""

REQUESTS_PER_DAY_ROUTE_SQL = f"""
SELECT CAST(requested_at AS DATE) AS request_day, route, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS invalid,
       CAST(count(DISTINCT client_ref) AS BIGINT) AS clients
FROM {_JUDGED} GROUP BY 1, 2
"""

REQUESTS_PER_HOUR_ROUTE_SQL = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, route, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS invalid
FROM {_JUDGED} GROUP BY 1, 2
"""

ANSWERS_TO_LOGGED_REQUESTS_SQL = f"""
WITH v AS (SELECT * FROM ({JUDGED_REQUESTS_SQL}) j JOIN query_requests q USING (request_id) WHERE valid),
c AS (SELECT product_type, count(*) AS n FROM shop_orders GROUP BY 1),
p AS (SELECT 'day' AS unit, strftime(order_date, '%d') AS period, count(*) AS n FROM shop_orders GROUP BY 2
      UNION ALL SELECT 'month', strftime(order_date, '%m'), count(*) FROM shop_orders GROUP BY 2
      UNION ALL SELECT 'year', strftime(order_date, '%y'), count(*) FROM shop_orders GROUP BY 2)
SELECT v.request_id, CAST(NULL AS VARCHAR) AS result_key,
       CAST(coalesce((SELECT sum(n) FROM c WHERE v.type_filter IS NULL OR lower(c.product_type) = v.type_filter), 0) AS BIGINT) AS total
FROM v WHERE route = '/total' AND coalesce(arg_group, 'false') = 'false'
UNION ALL
SELECT v.request_id, c.product_type, CAST(c.n AS BIGINT)
FROM v JOIN c ON v.type_filter IS NULL OR lower(c.product_type) = v.type_filter
WHERE route = '/total' AND arg_group = 'true'
UNION ALL
SELECT v.request_id, p.period, CAST(p.n AS BIGINT) FROM v JOIN p ON p.unit = v.arg_type WHERE route = '/sort'
"""

NEAREST_LIVE_POSTCODES_SQL = r"""
WITH k AS (
  SELECT upper(regexp_replace(postcode, '\s+', '', 'g')) AS key, min(status) FILTER (WHERE status IN ('live', 'terminated')) AS status,
         min(struct_pack(e := easting, n := northing)) AS p
  FROM postcode_feed GROUP BY key),
pairs AS (
  SELECT t.key AS t, l.key AS l, (t.p.e - l.p.e) * (t.p.e - l.p.e) + (t.p.n - l.p.n) * (t.p.n - l.p.n) AS d
  FROM k t LEFT JOIN k l ON l.status = 'live' WHERE t.status = 'terminated')
SELECT t AS postcode_key, l AS nearest_key, sqrt(d) AS distance_m
FROM (SELECT *, row_number() OVER (PARTITION BY t ORDER BY d, l) AS rn FROM pairs) WHERE rn = 1
"""

ONE_CHARACTER_OFF_SQL = """
SELECT DISTINCT c.order_number, s.order_number AS stored_number
FROM order_changes c JOIN shop_orders s ON s.order_date = c.order_date AND s.delivery_postcode = c.delivery_postcode
 AND length(s.order_number) = length(c.order_number) AND hamming(s.order_number, c.order_number) = 1
WHERE c.order_number <> '' AND c.order_number NOT IN (SELECT order_number FROM shop_orders)
"""
