"""The eleven-metric sales report: a hand-checked small table, empty input,
the snapshot round trip and a comparison with DuckDB on the shared tables."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, data_dir, duck_over
from shopflow.operators.report import report_entries, sales_report
from shopflow.plans import reporting
from shopflow.schema import ORDER_SCHEMA, POSTCODE_IDS_SCHEMA
from shopflow.sources.files import read_snapshot, write_snapshot
from shopflow.sources.store import new_run_dir


def ts(text: str | None):
    return dt.datetime.fromisoformat(text) if text else None


# Eight orders: two straddle the 05:00 dispatch boundary, one crosses a year
# end, two are open, one has a NULL billing id and an id the dimension lacks
# (it would enter the top five if the limit came before the join), and five
# postcodes tie for second place.
GOLDEN_ROWS = [
    ("00000001", "Model 2000", "2022-01-01 21:53:59", 11, 1, 1, 1, "Dispatched", "2022-01-02 04:59:59", "Unsuccessful", "2022-01-03 07:59:59"),
    ("00000002", "Model 4000", "2022-01-01 21:54:00", 9, 9, 1, 2, "Dispatched", "2022-01-02 05:00:00", "Delivered", "2022-01-03 08:00:00"),
    ("00000003", "Model 2000", "2022-02-01 00:00:00", 74, 2, 2, 2, "Dispatched", "2022-02-01 07:06:00", "Delivered", "2022-02-02 10:06:00"),
    ("00000004", "Model 4000", "2022-12-31 23:59:59", 25, 3, 3, 3, "Dispatched", "2023-01-01 07:05:59", "In Transit", "2023-01-01 08:05:59"),
    ("00000005", "Model 2000", "2023-01-01 10:00:00", 25, 4, 4, 1, "Dispatched", "2023-01-01 17:06:00", "Delivered", "2023-01-02 20:06:00"),
    ("00000006", "Model 2000", "2023-01-02 08:00:00", 40, 5, 5, 5, "Order Received", "2023-01-02 08:12:00", None, None),
    ("00000007", "Model 4000", "2023-01-02 09:00:00", 9, 6, 6, 6, "Order Confirmed", "2023-01-02 10:06:00", None, None),
    ("00000008", "Model 2000", "2023-01-02 12:00:00", 40, 7, 0, None, "Dispatched", "2023-01-02 19:06:00", "In Transit", "2023-01-02 20:06:00"),
]
GOLDEN_POSTCODES = [(1, "AA1 1AA"), (2, "BB2 2BB"), (3, "CC3 3CC"), (4, "DD4 4DD"), (5, "EE5 5EE"), (6, "FF6 6FF")]
GOLDEN_REPORT = {
    "full_total": 8,
    "total_units": 37,
    "type_total": {"Model 2000": 5, "Model 4000": 3},
    "delivery_status": {"null": 2, "Delivered": 3, "In Transit": 2, "Unsuccessful": 1},
    "dispatch_status": {"Dispatched": 6, "Order Confirmed": 1, "Order Received": 1},
    "orders_by_day": {"01": 4, "02": 3, "31": 1},
    "orders_by_month": {"01": 6, "02": 1, "12": 1},
    "orders_by_year": {"22": 4, "23": 4},
    "top_postcodes": {"AA1 1AA": 2, "BB2 2BB": 1, "CC3 3CC": 1, "DD4 4DD": 1, "EE5 5EE": 1},
    "bill_match_deliv": 5,
    "ages": {"9": 2, "11": 1, "25": 2, "40": 2, "74": 1},
}


def golden_orders(spark):
    rows = [(*r[:2], ts(r[2]), *r[3:8], ts(r[8]), r[9], ts(r[10])) for r in GOLDEN_ROWS]
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_golden_report(spark):
    postcodes = spark.createDataFrame(GOLDEN_POSTCODES, POSTCODE_IDS_SCHEMA)
    row = sales_report(golden_orders(spark), postcodes).collect()[0].asDict()
    assert row == GOLDEN_REPORT


def test_report_does_not_depend_on_partitioning(spark):
    postcodes = spark.createDataFrame(GOLDEN_POSTCODES, POSTCODE_IDS_SCHEMA)
    row = sales_report(golden_orders(spark).repartition(5), postcodes.repartition(3)).collect()[0].asDict()
    assert row == GOLDEN_REPORT


def test_shared_postcode_text_keeps_lower_ranked_count(spark):
    # Ids 1 and 2 share one text; id 2 ranks lower, so its count is kept.
    postcodes = spark.createDataFrame([(1, "AA1 1AA"), (2, "AA1 1AA"), (3, "CC3 3CC")], POSTCODE_IDS_SCHEMA)
    row = sales_report(golden_orders(spark), postcodes).collect()[0]
    assert row["top_postcodes"] == {"AA1 1AA": 1, "CC3 3CC": 1}


def test_empty_orders_give_zeros_and_empty_maps(spark):
    empty = spark.createDataFrame([], ORDER_SCHEMA)
    postcodes = spark.createDataFrame(GOLDEN_POSTCODES, POSTCODE_IDS_SCHEMA)
    row = sales_report(empty, postcodes).collect()[0].asDict()
    assert row["full_total"] == 0 and row["total_units"] == 0 and row["bill_match_deliv"] == 0
    for name in ("type_total", "delivery_status", "dispatch_status", "orders_by_day", "orders_by_month",
                 "orders_by_year", "top_postcodes", "ages"):
        assert row[name] == {}


def test_snapshot_round_trip_keeps_maps_nulls_and_empties(spark):
    postcodes = spark.createDataFrame(GOLDEN_POSTCODES, POSTCODE_IDS_SCHEMA)
    path = f"{new_run_dir(spark, 'test_snapshot')}/snapshot"
    write_snapshot(sales_report(golden_orders(spark), postcodes), path)
    empty = spark.createDataFrame([], ORDER_SCHEMA)
    write_snapshot(sales_report(empty, postcodes), path)
    back = read_snapshot(spark, path).collect()
    assert len(back) == 1 and back[0]["full_total"] == 0 and back[0]["ages"] == {}
    write_snapshot(sales_report(golden_orders(spark), postcodes), path)
    assert read_snapshot(spark, path).collect()[0].asDict() == GOLDEN_REPORT


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_duckdb(spark, folder):
    path = data_dir(folder)
    entries = report_entries(reporting.sales_report_job(spark, path)).collect()
    assert_same_rows(entries, duck_over(path).sql(reporting.REPORT_ENTRIES_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_published_snapshot_equals_report(spark, folder):
    path = data_dir(folder)
    published = reporting.report_snapshot_publish_job(spark, path).collect()
    direct = reporting.sales_report_job(spark, path).collect()
    assert [r.asDict() for r in published] == [r.asDict() for r in direct]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_report_matches_duckdb(spark, folder):
    from shopflow.plans import loading

    path = data_dir(folder)
    entries = report_entries(reporting.merged_sales_report_job(spark, path)).collect()
    assert_same_rows(entries, duck_over(path).sql(loading.MERGED_REPORT_ENTRIES_SQL).fetchall())


def test_last_state_counts_agree_with_merged_report(spark):
    from shopflow.plans import loading

    path = data_dir("odd")
    states = sorted(loading.daily_state_counts_job(spark, path).collect(), key=lambda r: r["batch_date"])
    last = states[-1]
    report = reporting.merged_sales_report_job(spark, path).collect()[0]
    assert last["order_rows"] == report["full_total"]
    assert last["units"] == report["total_units"]
    assert last["open_orders"] >= 0
    for status, column in (("Delivered", "delivered"), ("Unsuccessful", "unsuccessful"), ("In Transit", "in_transit")):
        assert last[column] == report["delivery_status"].get(status, 0)
