"""Reports and tables as of earlier days, increments with drawn outcomes, and
the refreshed postcode dimension."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import as_multiset, data_dir
from shopflow.operators.history import order_versions
from shopflow.operators.postcodes import with_new_postcodes
from shopflow.operators.report import report_history, sales_report
from shopflow.operators.upsert import merge_changes
from shopflow.plans import loading, reporting
from shopflow.schema import ORDER_COLUMNS, POSTCODE_IDS_SCHEMA
from shopflow.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_history_equals_the_report_of_each_days_table(spark, folder):
    t = Tables(spark, data_dir(folder))
    history = {r["batch_date"]: r for r in reporting.report_history_job(spark, data_dir(folder)).collect()}
    days = sorted(r["batch_date"] for r in t.order_changes.select("batch_date").distinct().collect())
    assert sorted(history) == days
    for day in {days[0], days[len(days) // 2], days[-1]}:
        table = merge_changes(t.shop_orders, t.order_changes.where(F.col("batch_date") <= F.lit(day)))
        assert history[day][1:] == sales_report(table, t.postcode_ids).first()[:], day


def test_report_history_of_an_empty_table(spark):
    t = Tables(spark, data_dir("sf0.001"))
    nothing = order_versions(t.shop_orders.limit(0), t.order_changes.limit(0))
    rows = report_history(nothing, [dt.date(2026, 10, 1)], t.postcode_ids).collect()
    assert [(r["full_total"], r["ages"], r["top_postcodes"]) for r in rows] == [(0, {}, {})]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_valid_on_a_day_are_that_days_table(spark, folder):
    t = Tables(spark, data_dir(folder))
    versions = order_versions(t.shop_orders, t.order_changes)
    days = sorted(r["batch_date"] for r in t.order_changes.select("batch_date").distinct().collect())
    day = F.lit(days[len(days) // 2])
    valid = versions.where(
        (F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    )
    table = merge_changes(t.shop_orders, t.order_changes.where(F.col("batch_date") <= day))
    assert as_multiset(valid.select(*ORDER_COLUMNS).collect()) == as_multiset(table.select(*ORDER_COLUMNS).collect())


def test_drawn_outcomes_change_only_outcomes(spark):
    folder = data_dir("sf0.01")
    fixed, drawn = loading.apply_increment_job(spark, folder), loading.increment_with_drawn_outcomes_job(spark, folder)
    same = [c for c in ORDER_COLUMNS if not c.startswith("delivery_") or c == "delivery_postcode"]
    is_open = F.col("delivery_date").isNull().alias("open")
    assert as_multiset(fixed.select(*same, is_open).collect()) == as_multiset(drawn.select(*same, is_open).collect())
    again = loading.increment_with_drawn_outcomes_job(spark, folder)
    assert as_multiset(drawn.collect()) == as_multiset(again.collect())

    changed = drawn.exceptAll(fixed)
    early = F.hour("dispatch_date") <= 4
    shares = {r["early"]: r["failed"] for r in changed.groupBy(early.alias("early")).agg(
        F.avg((F.col("delivery_status") == "Unsuccessful").cast("int")).alias("failed")).collect()}
    assert shares[True] > shares[False]


def test_new_postcodes_continue_the_ids_once(spark):
    known = spark.createDataFrame([(4, "QK1 1AA"), (9, "QK1 1AB")], POSTCODE_IDS_SCHEMA)
    live = spark.createDataFrame([("qk11aa",), ("QK3 1AA",), ("QK2 1AA ",), ("QK2 1AA",), (None,)], "postcode string")
    refreshed = with_new_postcodes(known, live)
    rows = sorted(tuple(r) for r in refreshed.collect())
    assert rows == [(4, "QK1 1AA"), (9, "QK1 1AB"), (10, "QK2 1AA"), (11, "QK3 1AA")]
    assert sorted(tuple(r) for r in with_new_postcodes(refreshed, live).collect()) == rows
    assert [r["id"] for r in with_new_postcodes(known.limit(0), live).orderBy("id").collect()] == [1, 2, 3]
