"""Plans stay in the JVM and read only what they need: no Python UDF in any
job's plan, filters and column pruning reach the Parquet scan, the report is
one scan, and the sorted queries return their rows in order."""

from __future__ import annotations

import pytest

from conftest import data_dir
from shopflow.operators import audits, metrics
from shopflow.plans import auditing, fulfilment, loading, reporting
from shopflow.sources.tables import Tables
from test_reference_sql import CASES

WRITING = {
    "daily_order_load", "catch_up_replay", "resume_after_stop", "keyed_upsert", "table_overwrite",
    "table_bootstrap", "postcode_live_extract", "stream_change_upsert", "stream_new_orders_by_day",
    "stream_intake_conform", "stream_request_counts", "intake_conform", "intake_order_numbers",
    "age_out_orders",
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(CASES) - WRITING))
def test_no_python_udfs(spark, name):
    job, _ = CASES[name]
    text = plan_text(job(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_open_orders_filter_reaches_the_scan(spark):
    text = plan_text(loading.open_orders_after_load_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNull(delivery_date)]" in text


def test_two_column_query_reads_two_columns(spark):
    df = reporting.weekday_hour_orders_job(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<order_date:timestamp_ntz,order_quantity:int>" in text


def test_report_scans_the_orders_once(spark):
    df = reporting.sales_report_job(spark, data_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("shop_orders.parquet") == 1
    assert "ReusedExchange" in final


def test_sorted_outputs_keep_their_order(spark):
    orders = Tables(spark, data_dir("sf0.01")).shop_orders
    for unit in ("day", "month", "year"):
        periods = [r["period"] for r in metrics.period_counts(orders, unit).collect()]
        assert periods == sorted(periods)
    ranked = reporting.top_postcodes_per_product_job(spark, data_dir("sf0.01")).collect()
    for product in {r["product_type"] for r in ranked}:
        rows = sorted((r for r in ranked if r["product_type"] == product), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [(-r["orders"], r["delivery_postcode"]) for r in rows]
        assert keys == sorted(keys)


def test_sample_per_group_limits_before_the_shuffle(spark):
    df = fulfilment.sample_per_group_job(spark, data_dir("sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_audit_plans_aggregate_partially(spark):
    df = auditing.postcode_feed_status_audit_job(spark, data_dir("sf0.001"))
    assert "partial_count" in plan_text(df)


def test_only_orders_sharing_a_place_are_taken_apart(spark):
    row = "order_number string, order_date string, delivery_postcode long"
    stored = spark.createDataFrame([("00000001", "2026-10-01", 1)], row)
    new = spark.createDataFrame([("00000002", "2026-10-01", 1)], row)
    text = plan_text(audits.mistyped_order_numbers(stored, new))
    apart = text.split("Generate explode")[1:3]
    assert len(apart) == 2 and all("LeftSemi" in below for below in apart)
