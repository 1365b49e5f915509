"""Streams give the batch jobs' results whatever the arrival order and
however the input is split, and a restart on the same checkpoint neither
repeats nor skips rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import as_multiset, data_dir
from shopflow.operators.history import new_orders_by_day
from shopflow.operators.intake import conform_intake
from shopflow.operators.report import sales_report
from shopflow.operators.upsert import merge_changes
from shopflow.schema import CHANGE_SCHEMA, ORDER_SCHEMA
from shopflow.sources.store import new_run_dir
from shopflow.sources.tables import Tables
from shopflow.streaming.changes import first_changes, kept_rows_stream, report_stream, upsert_stream
from shopflow.streaming.intake import intake_stream
from shopflow.streaming.requests import hourly_request_counts, request_count_stream


def split_into_files(df, folder, order_col, parts=3, descending=True):
    """Write ``df`` as ``parts`` files, newest rows first when descending, so
    the stream sees later rows before earlier ones."""
    order = F.col(order_col).desc() if descending else F.col(order_col)
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order)))
    for b in range(1, parts + 1):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_stream_out_of_order_equals_batch_load(spark, folder):
    t = Tables(spark, data_dir(folder))
    root = new_run_dir(spark, "test_change_stream")
    src = f"{root}/input"
    split_into_files(t.order_changes, src, "staged_at")
    state = upsert_stream(spark, t.shop_orders, src, f"{root}/stream", max_files_per_trigger=1)
    got = state.read().collect()
    want = merge_changes(t.shop_orders, t.order_changes).collect()
    assert as_multiset(got) == as_multiset(want)


def test_change_stream_restart_resumes(spark):
    t = Tables(spark, data_dir("odd"))
    root = new_run_dir(spark, "test_change_restart")
    src = f"{root}/input"
    changes = t.order_changes
    first = changes.where(F.col("batch_date") < F.lit("2026-11-15").cast("date"))
    rest = changes.where(~(F.col("batch_date") < F.lit("2026-11-15").cast("date")))
    first.coalesce(1).write.parquet(src)
    upsert_stream(spark, t.shop_orders, src, f"{root}/stream", max_files_per_trigger=1)
    rest.coalesce(1).write.mode("append").parquet(src)
    state = upsert_stream(spark, t.shop_orders, src, f"{root}/stream", max_files_per_trigger=1)
    # A third run with nothing new changes nothing.
    again = upsert_stream(spark, t.shop_orders, src, f"{root}/stream", max_files_per_trigger=1)
    want = as_multiset(merge_changes(t.shop_orders, changes).collect())
    assert as_multiset(state.read().collect()) == want
    assert as_multiset(again.read().collect()) == want


def test_new_orders_stream_equals_batch_count(spark):
    t = Tables(spark, data_dir("odd"))
    root = new_run_dir(spark, "test_new_orders_stream")
    src = f"{root}/input"
    split_into_files(t.order_changes, src, "staged_at")
    first = kept_rows_stream(spark, src, f"{root}/stream", first_changes, max_files_per_trigger=1)
    first = first.join(t.shop_orders, "order_number", "left_anti")
    day = F.to_date("order_date")
    got = first.groupBy(day.alias("order_day")).agg(
        F.count(F.lit(1)).alias("new_orders"), F.count_if(F.col("batch_date") > day).alias("late_orders")
    )
    assert as_multiset(got.collect()) == as_multiset(new_orders_by_day(t.shop_orders, t.order_changes).collect())


def test_intake_stream_keeps_smallest_line_of_resent_copies(spark):
    t = Tables(spark, data_dir("odd"))
    root = new_run_dir(spark, "test_intake_stream")
    src = f"{root}/input"
    # Highest line ids first: resent copies arrive before their originals.
    split_into_files(t.intake_lines, src, "line_id")
    got = intake_stream(spark, src, t.shop_orders, f"{root}/stream", max_files_per_trigger=1)
    want, _ = conform_intake(t.intake_lines, t.shop_orders)
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_request_count_stream_counts_late_rows(spark):
    t = Tables(spark, data_dir("odd"))
    root = new_run_dir(spark, "test_request_stream")
    src = f"{root}/input"
    split_into_files(t.query_requests, src, "requested_at")
    path = request_count_stream(spark, src, f"{root}/stream", max_files_per_trigger=1)
    got = spark.read.parquet(path)
    assert as_multiset(got.collect()) == as_multiset(hourly_request_counts(t.query_requests).collect())


def test_report_stream_equals_the_report_after_every_micro_batch(spark):
    t = Tables(spark, data_dir("odd"))
    root = new_run_dir(spark, "test_report_stream")
    # Newest changes first, and the last part repeats the one before.
    parts = [t.order_changes.where(f"pmod(hash(order_number, batch_date), 3) = {i}") for i in (0, 1, 2)] + [
        t.order_changes.where("pmod(hash(order_number, batch_date), 3) = 2")
    ]
    arrived = None
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{root}/input")
        arrived = part if arrived is None else arrived.unionByName(part)
        got = report_stream(spark, t.shop_orders, f"{root}/input", t.postcode_ids, f"{root}/stream", block_orders=5000)
        want = sales_report(merge_changes(t.shop_orders, arrived), t.postcode_ids)
        assert got.collect()[0].asDict() == want.collect()[0].asDict()


def test_report_stream_writes_no_order_twice(spark):
    root = new_run_dir(spark, "test_report_stream_writes")
    day = dt.datetime(2026, 10, 1, 12)
    order = lambda i, age: (f"{i:08d}", "Aster 200", day, age, 1, 1, 1, "Dispatched", day, None, None)
    stored = spark.createDataFrame([order(i, 30) for i in range(50)], ORDER_SCHEMA)
    values = dict(zip(ORDER_SCHEMA.names, order(7, 31), strict=True), change_id=1, batch_date=day.date(), staged_at=day)
    changes = spark.createDataFrame([tuple(values[c] for c in CHANGE_SCHEMA.names)], CHANGE_SCHEMA)
    changes.coalesce(1).write.parquet(f"{root}/input")
    postcodes = spark.createDataFrame([(1, "AB1 2CD")], "id long, postcode string")
    report = report_stream(spark, stored, f"{root}/input", postcodes, f"{root}/stream").collect()[0]
    assert report["full_total"] == 50 and report["ages"] == {"30": 49, "31": 1}
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    files = reader.option("mergeSchema", True).parquet(f"{root}/stream")
    # Besides the stored orders, the row that changed and the one it replaces.
    assert files.where("order_number IS NOT NULL").count() == 50 + 2
