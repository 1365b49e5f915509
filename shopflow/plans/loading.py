"""Load jobs over a folder of tables: the daily change-set load and its side
tables, single-batch upserts, replays, resumes, raw intake and the daily
refresh.

Jobs that write take their output folder from :func:`new_run_dir` (under the
session's shared checkpoint folder) unless the caller passes one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.history import daily_state_counts, order_versions
from shopflow.operators.intake import bad_lines, classify_lines, drop_resent, good_rows, product_spellings
from shopflow.operators.keys import assign_order_numbers
from shopflow.operators.lifecycle import age_out_orders, open_orders
from shopflow.operators.postcodes import with_new_postcodes
from shopflow.operators.report import sales_report
from shopflow.operators.upsert import current_row_per_key, drop_redelivered
from shopflow.plans import loads
from shopflow.plans.auditing import live_postcodes_of_csv
from shopflow.plans.reporting import REPORT_ENTRIES_SQL, merged_orders, publish_report
from shopflow.schema import ORDER_SCHEMA, conform
from shopflow.sources.files import write_csv
from shopflow.sources.store import new_run_dir
from shopflow.sources.tables import Tables

DEFAULT_BATCH = dt.date(2026, 10, 1)
INTAKE_AS_OF = dt.date(2027, 1, 10)
REFRESH_AS_OF = dt.date(2027, 1, 9)


def daily_order_load_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    root = root or new_run_dir(spark, "daily_order_load")
    return loads.load_changes(spark, root, t.path("shop_orders"), t.order_changes)


def open_orders_after_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return open_orders(merged_orders(Tables(spark, folder)))


def current_order_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return current_row_per_key(merged_orders(Tables(spark, folder)))


def keyed_upsert_job(spark: SparkSession, folder: str, batch_date: dt.date | str = DEFAULT_BATCH) -> DataFrame:
    t = Tables(spark, folder)
    root = new_run_dir(spark, "keyed_upsert")
    return loads.upsert_one_batch(spark, root, t.shop_orders, t.order_changes, batch_date)


def conform_change_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform(Tables(spark, folder).order_changes)


def _unique_change_rows(changes: DataFrame) -> DataFrame:
    return conform(drop_redelivered(changes))


def table_overwrite_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    target = f"{new_run_dir(spark, 'table_overwrite')}/orders"
    loads.write_overwrite(t.shop_orders, target)
    loads.write_overwrite(_unique_change_rows(t.order_changes), target)
    return spark.read.parquet(target)


def table_bootstrap_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    target = f"{new_run_dir(spark, 'table_bootstrap')}/orders"
    first_days = t.order_changes.select("batch_date").distinct().orderBy("batch_date").limit(2)
    days = [r["batch_date"] for r in first_days.collect()]
    for day in days:
        batch = t.order_changes.where(F.col("batch_date") == F.lit(day))
        loads.write_if_absent(spark, _unique_change_rows(batch), target)
    if not days:
        loads.write_if_absent(spark, _unique_change_rows(t.order_changes), target)
    return spark.read.parquet(target)


def catch_up_replay_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    root = root or new_run_dir(spark, "catch_up_replay")
    return loads.replay_batches(spark, root, t.path("shop_orders"), t.order_changes)


def resume_after_stop_job(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Stop the batch-by-batch load after ``k`` batches, mid-way through
    writing the next one, then run it again to the end."""
    t = Tables(spark, folder)
    root = new_run_dir(spark, "resume_after_stop")
    stored = t.path("shop_orders")
    loads.replay_batches(spark, root, stored, t.order_changes, max_batches=k, interrupt_next_write=True)
    return loads.replay_batches(spark, root, stored, t.order_changes)


def resume_point_job(spark: SparkSession, folder: str) -> DataFrame:
    return loads.resume_point(merged_orders(Tables(spark, folder)))


def missing_days_job(spark: SparkSession, folder: str, as_of: dt.date | str = REFRESH_AS_OF) -> DataFrame:
    return loads.missing_days(resume_point_job(spark, folder), as_of)


def intake_conform_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Good intake rows; bad lines are written with their reason to the
    quarantine folder under ``root``."""
    t = Tables(spark, folder)
    root = root or new_run_dir(spark, "intake_conform")
    return _parse_intake(t.intake_lines, t.shop_orders, root)


def _parse_intake(lines: DataFrame, orders: DataFrame, root: str) -> DataFrame:
    """The good rows of raw lines; bad ones go to the quarantine under ``root``.
    The lines are parsed once, and both are read from what that wrote."""
    classified, path = classify_lines(lines, product_spellings(orders)), f"{root}/intake-{uuid.uuid4().hex[:8]}"
    classified.write.parquet(path)
    classified = lines.sparkSession.read.schema(classified.schema).parquet(path)
    bad_lines(classified).write.mode("overwrite").parquet(f"{root}/intake_quarantine")
    return drop_resent(good_rows(classified))


def _next_id(spark: SparkSession, folder: str) -> int:
    """The one-row resume point, brought to the driver as a scalar."""
    return int(resume_point_job(spark, folder).first()["next_id"])


def intake_order_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    good = intake_conform_job(spark, folder)
    numbered = assign_order_numbers(good, _next_id(spark, folder))
    return numbered.select("line_id", "order_id", "order_number")


def age_out_orders_job(
    spark: SparkSession, folder: str, as_of: dt.date | str = INTAKE_AS_OF, outcome: str = "Delivered"
) -> DataFrame:
    good = intake_conform_job(spark, folder)
    aged = age_out_orders(good.withColumn("delivery_status", F.lit(None).cast("string")), as_of, outcome)
    return aged.select("line_id", "dispatch_status", "delivery_status", "dispatch_date", "delivery_date")


def apply_increment_job(
    spark: SparkSession,
    folder: str,
    as_of: dt.date | str = INTAKE_AS_OF,
    outcomes: loads.Outcomes = loads.FIXED_OUTCOMES,
) -> DataFrame:
    """Merged orders plus the numbered, aged intake batch; writes the new
    orders table and its open orders."""
    t = Tables(spark, folder)
    root = new_run_dir(spark, "apply_increment")
    load = loads.OrdersLoad(spark, root)
    merged = loads.load_changes(spark, root, t.path("shop_orders"), t.order_changes)
    good = intake_conform_job(spark, folder, root)
    next_id = int(loads.resume_point(merged).first()["next_id"])
    batch = load.stage_increment(loads.build_increment(assign_order_numbers(good, next_id), as_of, outcomes))
    updates = loads.increment_updates(merged, batch, outcomes.advanced)
    return load.add_increment(updates, f"intake-{as_of}", as_of)


def increment_with_drawn_outcomes_job(
    spark: SparkSession, folder: str, as_of: dt.date | str = INTAKE_AS_OF
) -> DataFrame:
    """The same increment, with each delivery outcome drawn by dispatch hour."""
    return apply_increment_job(spark, folder, as_of, loads.drawn_outcomes())


def order_version_history_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return order_versions(t.shop_orders, t.order_changes)


def refresh_postcode_ids(spark: SparkSession, export: str, dimension: DataFrame, root: str) -> DataFrame:
    """Add the live postcodes of a gazetteer export, a headerless CSV at
    ``export``, to the id dimension. Writes them as a CSV with a header and the new
    dimension as a table, both under ``root``, and returns the latter."""
    live = live_postcodes_of_csv(spark, export)
    write_csv(live, f"{root}/live_postcodes")
    refreshed = with_new_postcodes(dimension, live)
    refreshed.write.parquet(f"{root}/postcode_ids")
    return spark.read.schema(refreshed.schema).parquet(f"{root}/postcode_ids")


def daily_state_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return daily_state_counts(t.shop_orders, t.order_changes)


def daily_refresh(
    spark: SparkSession,
    root: str,
    stored: DataFrame | str,
    changes: DataFrame,
    intake_lines: DataFrame,
    postcodes: DataFrame,
    as_of: dt.date | str,
    snapshot_path: str,
) -> DataFrame:
    """Bring the orders table under ``root`` up to ``as_of`` and publish the
    report.

    Staged change sets are loaded first; then the intake orders of the days
    still missing (after the newest loaded order day, through ``as_of``) get
    order numbers, aged statuses and milestones, and are added as one
    increment that also advances the carried open orders. A same-day rerun
    finds no missing day and loads nothing. The report is rebuilt from the
    table and saved as the snapshot.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    load = loads.OrdersLoad(spark, root)
    current = loads.load_changes(spark, root, stored, changes)
    # One row, needed three times: taken from the table once.
    resume = spark.createDataFrame([loads.resume_point(current).first()], "next_date date, next_id bigint")
    days = loads.missing_days(resume, as_of)
    stored_rows = spark.read.schema(ORDER_SCHEMA).parquet(stored) if isinstance(stored, str) else stored
    good = _parse_intake(intake_lines, stored_rows, root)
    wanted = good.join(days, F.to_date("order_date") == F.col("load_date"), "left_semi")
    if not days.isEmpty():
        numbers = assign_order_numbers(wanted, int(resume.first()["next_id"]))
        batch = load.stage_increment(loads.build_increment(numbers, as_of + dt.timedelta(days=1)))
        current = load.add_increment(loads.increment_updates(current, batch), f"intake-{as_of}", as_of)
    return publish_report(spark, sales_report(current, postcodes), snapshot_path)


def daily_refresh_job(spark: SparkSession, folder: str, as_of: dt.date | str = REFRESH_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    root = new_run_dir(spark, "daily_refresh")
    return daily_refresh(
        spark, root, t.path("shop_orders"), t.order_changes, t.intake_lines, t.postcode_ids, as_of, f"{root}/snapshot"
    )


def open_orders_table(spark: SparkSession, root: str) -> DataFrame:
    """The open-orders side table a load under ``root`` wrote."""
    return loads.OrdersLoad(spark, root).open_orders()


# Reference SQL (DuckDB dialect) stating what the jobs above return, over
# the tables registered as views under their names.

_COLS = (
    "order_number, product_type, order_date, customer_age, order_quantity, delivery_postcode, "
    "billing_postcode, dispatch_status, dispatch_date, delivery_status, delivery_date"
)

_MERGED = f"""
winners AS (
  SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY batch_date DESC, staged_at DESC, change_id DESC) AS rn
    FROM order_changes WHERE order_number IS NOT NULL) WHERE rn = 1),
merged AS (
  SELECT {_COLS} FROM shop_orders s
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.order_number = s.order_number)
  UNION ALL SELECT {_COLS} FROM winners)
"""

MERGED_ORDERS_SQL = f"WITH {_MERGED} SELECT * FROM merged"

OPEN_ORDERS_AFTER_MERGE_SQL = f"WITH {_MERGED} SELECT * FROM merged WHERE delivery_date IS NULL"

ORDER_COUNTS_PER_COMBINATION_SQL = f"""
WITH {_MERGED},
d AS (SELECT product_type, strftime(order_date, '%y') AS order_year, strftime(order_date, '%m') AS order_month,
             strftime(order_date, '%d') AS order_day, dispatch_status, delivery_status, order_quantity,
             coalesce(delivery_postcode = billing_postcode, false) AS m
      FROM merged)
SELECT concat_ws(',', CASE WHEN grouping(product_type) = 0 THEN 'product_type' END,
                 CASE WHEN grouping(order_year) = 0 THEN 'order_year' END,
                 CASE WHEN grouping(order_month) = 0 THEN 'order_month' END,
                 CASE WHEN grouping(order_day) = 0 THEN 'order_day' END,
                 CASE WHEN grouping(dispatch_status) = 0 THEN 'dispatch_status' END,
                 CASE WHEN grouping(delivery_status) = 0 THEN 'delivery_status' END) AS grouped_by,
       product_type, order_year, order_month, order_day, dispatch_status, delivery_status,
       count(*) AS orders, CAST(sum(order_quantity) AS BIGINT) AS units, count(*) FILTER (WHERE m) AS matching_postcodes
FROM d GROUP BY CUBE (product_type, order_year, order_month, order_day, dispatch_status, delivery_status)
HAVING count(*) > 0
"""

DELIVERIES_PER_DISTRICT_SQL = f"""
WITH {_MERGED},
area AS (SELECT upper(regexp_replace(postcode, '\\s+', '', 'g')) AS k, min((country, district)) AS a
         FROM postcode_feed GROUP BY k),
placed AS (SELECT m.delivery_status AS s, area.a.country AS country, area.a.district AS district
           FROM (SELECT delivery_status, delivery_postcode FROM merged) m
           LEFT JOIN postcode_ids p ON p.id = m.delivery_postcode
           LEFT JOIN (SELECT k, struct_pack(country := a[1], district := a[2]) AS a FROM area) area
                  ON area.k = upper(regexp_replace(p.postcode, '\\s+', '', 'g')))
SELECT country, district, count(*) AS orders, count(*) FILTER (WHERE s = 'In Transit') AS in_transit,
       count(*) FILTER (WHERE s = 'Delivered') AS delivered, count(*) FILTER (WHERE s = 'Unsuccessful') AS unsuccessful,
       count(*) FILTER (WHERE s = 'Unsuccessful')
         / nullif(count(*) FILTER (WHERE s IN ('Delivered', 'Unsuccessful')), 0) AS failure_rate
FROM placed GROUP BY country, district
"""

CURRENT_ROW_PER_ORDER_SQL = f"""
WITH {_MERGED}
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_number
    ORDER BY delivery_date IS NOT NULL DESC, delivery_date DESC NULLS LAST, dispatch_date DESC NULLS LAST,
             dispatch_status DESC NULLS LAST, delivery_status DESC NULLS LAST, order_quantity DESC NULLS LAST,
             product_type DESC NULLS LAST, order_date DESC NULLS LAST, customer_age DESC NULLS LAST,
             delivery_postcode DESC NULLS LAST, billing_postcode DESC NULLS LAST) AS rn
  FROM merged) WHERE rn = 1
"""

ONE_BATCH_UPSERT_SQL = f"""
WITH winners AS (
  SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY staged_at DESC, change_id DESC) AS rn
    FROM order_changes WHERE order_number IS NOT NULL AND batch_date = DATE '2026-10-01') WHERE rn = 1)
SELECT {_COLS} FROM shop_orders s WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.order_number = s.order_number)
UNION ALL SELECT {_COLS} FROM winners
"""

ORDER_VERSIONS_SQL = f"""
WITH days AS (
  SELECT {_COLS}, batch_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_number, batch_date ORDER BY staged_at DESC, change_id DESC) AS rn
    FROM order_changes WHERE order_number IS NOT NULL) WHERE rn = 1)
SELECT {_COLS}, CAST(NULL AS DATE) AS valid_from,
       (SELECT min(batch_date) FROM days d WHERE d.order_number = s.order_number) AS valid_to
FROM shop_orders s
UNION ALL
SELECT {_COLS}, batch_date, lead(batch_date) OVER (PARTITION BY order_number ORDER BY batch_date) FROM days
"""

CHANGE_ROWS_AS_ORDERS_SQL = f"SELECT {_COLS} FROM order_changes"

UNIQUE_CHANGE_ROWS_SQL = f"""
SELECT {_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM order_changes) WHERE rn = 1
"""

FIRST_BATCH_ROWS_SQL = f"""
SELECT {_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM order_changes
                     WHERE batch_date = (SELECT min(batch_date) FROM order_changes)) WHERE rn = 1
"""

NEXT_DAY_AND_ID_SQL = f"""
WITH {_MERGED}
SELECT coalesce(CAST(max(order_date) AS DATE) + 1, DATE '2022-01-01') AS next_date,
       coalesce(max(CASE WHEN regexp_full_match(order_number, '[0-9]+') THEN TRY_CAST(order_number AS BIGINT) END) + 1, 1) AS next_id
FROM merged
"""

DAYS_TO_LOAD_SQL = f"""
WITH r AS ({NEXT_DAY_AND_ID_SQL})
SELECT CAST(d AS DATE) AS load_date
FROM r, generate_series(CAST(r.next_date AS TIMESTAMP), TIMESTAMP '2027-01-09', INTERVAL 1 DAY) AS t(d)
WHERE r.next_date <= DATE '2027-01-09'
"""

_INTAKE_GOOD = """
spell AS (
  SELECT k, product_type FROM (
    SELECT lower(product_type) AS k, product_type,
           row_number() OVER (PARTITION BY lower(product_type) ORDER BY count(*) DESC, product_type DESC) AS rn
    FROM shop_orders WHERE product_type IS NOT NULL GROUP BY product_type) WHERE rn = 1),
l AS (
  SELECT line_id, list_transform(string_split(line, ','), lambda x: trim(x)) AS f FROM intake_lines
  WHERE trim(line) <> ''
    AND regexp_replace(trim(line), ' *, *', ',', 'g')
        <> 'product_type,order_date,customer_age,order_quantity,delivery_postcode,billing_postcode,dispatch_status'),
p AS (
  SELECT line_id, len(f) AS nf,
         s.product_type,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND CAST(substr(f[2], 18, 2) AS INTEGER) < 60
              THEN try_strptime(replace(f[2], 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_date,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS customer_age,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS order_quantity,
         CASE WHEN regexp_full_match(f[5], '[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS delivery_postcode,
         f[6] AS billing_text,
         CASE WHEN regexp_full_match(f[6], '[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS billing_postcode,
         CASE lower(f[7]) WHEN 'order received' THEN 'Order Received' WHEN 'order confirmed' THEN 'Order Confirmed'
                          WHEN 'dispatched' THEN 'Dispatched' END AS dispatch_status
  FROM l LEFT JOIN spell s ON s.k = replace(lower(f[1]), '_', ' ')),
good AS (
  SELECT min(line_id) AS line_id, product_type, order_date, customer_age, order_quantity, delivery_postcode,
         billing_postcode, dispatch_status
  FROM p
  WHERE nf = 7 AND product_type IS NOT NULL AND order_date IS NOT NULL AND customer_age IS NOT NULL
    AND order_quantity IS NOT NULL AND order_quantity <> 0 AND delivery_postcode IS NOT NULL
    AND (billing_text = '' OR billing_postcode IS NOT NULL) AND dispatch_status IS NOT NULL
  GROUP BY ALL)
"""

CONFORMED_INTAKE_SQL = f"""
WITH {_INTAKE_GOOD}
SELECT line_id, product_type, order_date, customer_age, order_quantity, delivery_postcode, billing_postcode,
       dispatch_status FROM good
"""

NUMBERED_INTAKE_SQL = f"""
WITH {_MERGED}, {_INTAKE_GOOD},
nxt AS (SELECT coalesce(max(CASE WHEN regexp_full_match(order_number, '[0-9]+') THEN TRY_CAST(order_number AS BIGINT) END) + 1, 1) AS next_id FROM merged),
n AS (SELECT line_id, (SELECT next_id FROM nxt) + row_number() OVER (ORDER BY order_date, line_id) - 1 AS order_id FROM good)
SELECT line_id, order_id, lpad(CAST(order_id AS VARCHAR), CAST(greatest(8, length(CAST(order_id AS VARCHAR))) AS INTEGER), '0') AS order_number
FROM n
"""

AGED_INTAKE_SQL = f"""
WITH {_INTAKE_GOOD},
s AS (SELECT line_id, order_date,
             CASE WHEN CAST(order_date AS DATE) < DATE '2027-01-07' THEN 'Dispatched' ELSE dispatch_status END AS dispatch_status,
             CASE WHEN CAST(order_date AS DATE) < DATE '2027-01-07' THEN 'Delivered'
                  WHEN dispatch_status = 'Dispatched' THEN 'In Transit' END AS delivery_status
      FROM good),
d AS (SELECT *, order_date + to_minutes(CASE dispatch_status WHEN 'Order Received' THEN 12
                 WHEN 'Order Confirmed' THEN 66 WHEN 'Dispatched' THEN 426 END) AS dispatch_date FROM s)
SELECT line_id, dispatch_status, delivery_status, dispatch_date,
       dispatch_date + to_minutes(CASE delivery_status WHEN 'In Transit' THEN 60 WHEN 'Delivered' THEN 1620
                                  WHEN 'Unsuccessful' THEN 1620 END) AS delivery_date
FROM d
"""

TABLE_STATE_PER_BATCH_SQL = f"""
WITH b AS (SELECT DISTINCT batch_date FROM order_changes),
c AS (SELECT * FROM order_changes WHERE order_number IS NOT NULL),
w AS (SELECT b.batch_date AS upto, c.*,
             row_number() OVER (PARTITION BY b.batch_date, c.order_number
                                ORDER BY c.batch_date DESC, c.staged_at DESC, c.change_id DESC) AS rn
      FROM b JOIN c ON c.batch_date <= b.batch_date),
win AS (SELECT * FROM w WHERE rn = 1),
t AS (SELECT b.batch_date AS upto, s.order_number, s.order_quantity, s.delivery_date, s.delivery_status
      FROM b, shop_orders s
      WHERE NOT EXISTS (SELECT 1 FROM win WHERE win.upto = b.batch_date AND win.order_number = s.order_number)
      UNION ALL SELECT upto, order_number, order_quantity, delivery_date, delivery_status FROM win)
SELECT upto AS batch_date, CAST(count(*) AS BIGINT) AS order_rows, CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
       CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE delivery_date IS NULL) AS BIGINT) AS open_orders,
       CAST(count(*) FILTER (WHERE delivery_status = 'In Transit') AS BIGINT) AS in_transit,
       CAST(count(*) FILTER (WHERE delivery_status = 'Delivered') AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE delivery_status = 'Unsuccessful') AS BIGINT) AS unsuccessful
FROM t GROUP BY upto
"""

STUCK_IN_TRANSIT_SQL = f"""
WITH {_MERGED}
SELECT order_number, delivery_date, max(delivery_postcode) AS delivery_postcode,
       (epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(delivery_date)) / 3600000000.0 AS hours_in_transit
FROM merged
WHERE delivery_status = 'In Transit' AND delivery_date < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 48 HOUR
GROUP BY order_number, delivery_date
"""

SETTLEMENT_DELAYS_SQL = f"""
WITH {_MERGED},
s AS (SELECT order_number, min(delivery_status) AS st, max(delivery_date) AS settled_at FROM merged GROUP BY 1
      HAVING count(*) FILTER (WHERE delivery_status IS NULL OR delivery_status NOT IN ('Delivered', 'Unsuccessful')) = 0
         AND min(delivery_status) = max(delivery_status)),
h AS (SELECT order_number, delivery_status, delivery_date FROM shop_orders
      UNION ALL SELECT order_number, delivery_status, delivery_date FROM order_changes WHERE order_number IS NOT NULL),
t AS (SELECT order_number, max(delivery_date) AS transit_since FROM h
      WHERE delivery_status = 'In Transit' AND delivery_date IS NOT NULL GROUP BY 1)
SELECT s.order_number, s.st AS settled_status, t.transit_since, s.settled_at,
       (epoch_us(s.settled_at) - epoch_us(t.transit_since)) / 3600000000.0 AS hours
FROM s JOIN t USING (order_number)
"""

# The sales report of the merged table, flattened to (metric, key, value).
MERGED_REPORT_ENTRIES_SQL = "WITH " + _MERGED + ", " + (
    REPORT_ENTRIES_SQL.strip().removeprefix("WITH ").replace("FROM shop_orders", "FROM merged")
)
