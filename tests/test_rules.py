"""Rules on small hand-built rows: intake line parsing, key numbering under
skew, order-number formats and gaps, lifecycle boundaries, sampling and
weighted draws, and the count-query arguments."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow.operators import lifecycle, metrics, sampling
from shopflow.operators.intake import conform_intake
from shopflow.operators.requests import answer_requests, validate_requests
from shopflow.schema import INTAKE_LINE_SCHEMA, ORDER_SCHEMA, REQUEST_SCHEMA

TS = dt.datetime
HEADER = "product_type,order_date,customer_age,order_quantity,delivery_postcode,billing_postcode,dispatch_status"


def orders(spark, rows):
    full = [
        (n, p, d, 30, q, 5, 5, s, dd, ds, dl)
        for (n, p, d, q, s, dd, ds, dl) in rows
    ]
    return spark.createDataFrame(full, ORDER_SCHEMA)


def stored_products(spark):
    day = TS(2027, 1, 1, 10)
    return orders(spark, [
        ("1", "Aster 200", day, 1, "Dispatched", day, "Delivered", day),
        ("2", "Aster 200", day, 1, "Dispatched", day, "Delivered", day),
        ("3", "ASTER 200", day, 1, "Dispatched", day, "Delivered", day),
        ("4", "Aster 600", day, 1, "Dispatched", day, "Delivered", day),
    ])


# Made-up submission lines exercising every validation rule.
LINES = [
    (1, HEADER),
    (2, "   "),
    (3, "Aster 200,2027-01-02 10:00:00,30,2,11,12,order received"),
    (4, " aster_600 , 2027-01-02T11:00:00 , 40 , 1 , 13 , , DISPATCHED "),
    (5, "Aster 200,2027-01-02,30,2,11,12,Dispatched"),
    (6, "Aster 200,2027-13-02 10:00:00,30,2,11,12,Dispatched"),
    (7, "Aster 200,2027-01-02 10:00:00,n/a,2,11,12,Dispatched"),
    (8, "Aster 200,2027-01-02 10:00:00,８,2,11,12,Dispatched"),
    (9, "Aster 200,2027-01-02 10:00:00,30,0,11,12,Dispatched"),
    (10, "Aster 200,2027-01-02 10:00:00,30,-1,11,12,Dispatched"),
    (11, "Aster 200,2027-01-02 10:00:00,30,two,11,12,Dispatched"),
    (12, "Aster 200,2027-01-02 10:00:00,30,2,11"),
    (13, "Aster 200,2027-01-02 10:00:00,30,2,11,12,Dispatched,junk,junk"),
    (14, "Aster 900,2027-01-02 10:00:00,30,2,11,12,Dispatched"),
    (15, "Aster 200,2027-01-02 10:00:00,30,2,11,x,Dispatched"),
    (16, "Aster 200,2027-01-02 10:00:00,30,2,11,12,Shipped"),
    (17, "Aster 200,2027-01-02 10:00:60,30,2,11,12,Dispatched"),
    (18, HEADER),
    (19, "Aster 200,2027-01-02 10:00:00,30,2,11,12,Order Received"),  # resent copy of line 3
]


def test_intake_lines_follow_the_rules(spark):
    lines = spark.createDataFrame(
        [(i, "intake/2027-01-02/web-a.csv", i, text) for i, text in LINES], INTAKE_LINE_SCHEMA
    )
    good, bad = conform_intake(lines, stored_products(spark))
    got = {r["line_id"]: r.asDict() for r in good.collect()}
    assert set(got) == {3, 4}
    assert got[3]["product_type"] == "Aster 200" and got[3]["dispatch_status"] == "Order Received"
    assert got[4]["product_type"] == "Aster 600" and got[4]["billing_postcode"] is None
    assert got[4]["order_date"] == TS(2027, 1, 2, 11) and got[4]["dispatch_status"] == "Dispatched"
    reasons = {r["line_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {
        5: "order_date", 6: "order_date", 7: "customer_age", 8: "customer_age", 9: "order_quantity",
        10: "order_quantity", 11: "order_quantity", 12: "field_count", 13: "field_count",
        14: "product_type", 15: "billing_postcode", 16: "dispatch_status", 17: "order_date",
    }


def test_lifecycle_boundaries(spark):
    rows = [
        ("a", "Aster 200", TS(2026, 9, 27, 23, 59, 59), 1, "Dispatched", TS(2026, 9, 28, 4, 59, 59), None, None),
        ("b", "Aster 200", TS(2026, 9, 28, 0, 0, 0), 1, "Order Received", TS(2026, 9, 28, 5, 0, 0), None, None),
        ("c", "Aster 200", TS(2026, 9, 28, 0, 0, 0), 1, None, None, None, None),
    ]
    seg = {r["order_number"]: (r["aged"], r["early"]) for r in lifecycle.age_hour_segments(orders(spark, rows), "2026-10-01").collect()}
    assert seg == {"a": (True, True), "b": (False, False), "c": (False, None)}
    times = {r["order_number"]: r for r in lifecycle.milestone_times(orders(spark, rows)).collect()}
    assert times["b"]["dispatch_date"] == TS(2026, 9, 28, 0, 12)
    assert times["c"]["dispatch_date"] is None
    pending = {r["order_number"]: r["dispatch_status"] for r in lifecycle.dispatch_all_pending(orders(spark, rows)).collect()}
    assert set(pending.values()) == {"Dispatched"}
    advanced = lifecycle.advance_open_orders(lifecycle.open_orders(orders(spark, rows)), "In Transit").collect()
    for r in advanced:
        assert r["dispatch_date"] == r["order_date"] + dt.timedelta(minutes=426)
        assert r["delivery_date"] == r["dispatch_date"] + dt.timedelta(minutes=60)


def test_sampling_and_draws_do_not_depend_on_partitioning(spark):
    pairs = spark.createDataFrame(
        [(dt.date(2027, 1, 1 + i % 3), f"{i:08d}") for i in range(200)], "order_day date, order_number string"
    )
    one = sorted(tuple(r) for r in sampling.sample_per_group(pairs.coalesce(1), "order_day", "order_number", 5).collect())
    many = sorted(tuple(r) for r in sampling.sample_per_group(pairs.repartition(7), "order_day", "order_number", 5).collect())
    assert one == many and len(one) == 15
    few = pairs.where(F.col("order_number") < "00000004")
    assert sampling.sample_per_group(few, "order_day", "order_number", 5).count() == few.count()
    keyed = spark.createDataFrame([(f"{i:08d}", TS(2027, 1, 1, i % 24)) for i in range(200)], "order_number string, dispatch_date timestamp_ntz")
    a = sampling.weighted_assign(keyed.coalesce(1), "order_number", sampling.dispatch_hour_segments())
    b = sampling.weighted_assign(keyed.repartition(5), "order_number", sampling.dispatch_hour_segments())
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_total_and_period_arguments(spark):
    day = TS(2027, 1, 1, 10)
    df = orders(spark, [
        ("1", "Aster 200", day, 1, "Dispatched", day, "Delivered", day),
        ("2", "Aster 200", day, 1, "Dispatched", day, "Delivered", day),
        ("3", "ASTER 200", day, 1, "Dispatched", day, "Delivered", day),
        ("4", "Aster 600", day, 1, "Dispatched", day, "Delivered", day),
    ])
    assert metrics.totals(df).first()["total"] == 4
    assert metrics.totals(df, "ALL").first()["total"] == 4
    assert metrics.totals(df, "aster_200").first()["total"] == 3
    assert metrics.totals(df, " aster 200").first()["total"] == 0
    assert metrics.totals(df, "").first()["total"] == 0
    grouped = {r["product_type"]: r["total"] for r in metrics.totals(df, "Aster_200", "true").collect()}
    assert grouped == {"Aster 200": 2, "ASTER 200": 1}
    assert metrics.totals(df, "unknown", True).count() == 0
    for bad in ("True", "yes", 1):
        with pytest.raises(ValueError):
            metrics.totals(df, None, bad)
    for bad in ("Day", " day", None, "week"):
        with pytest.raises(ValueError):
            metrics.period_counts(df, bad)
    assert [tuple(r) for r in metrics.period_counts(df, "year").collect()] == [("27", 4)]


def test_logged_requests_are_judged_and_answered(spark):
    at = TS(2027, 1, 1, 9)
    # Made-up request log rows, one per rule.
    reqs = spark.createDataFrame([
        (1, at, "/total", None, None, "c1"),
        (2, at, "/total", "aster_200", "true", None),
        (3, at, "/total", "x", "True", None),
        (4, at, "/sort", "month", "anything", None),
        (5, at, "/sort", "Month", None, None),
        (6, at, "/other", None, None, None),
        (7, at, "/total", "nothing", "false", None),
        (8, at, "/total", "nothing", "true", None),
    ], REQUEST_SCHEMA)
    judged = {r["request_id"]: (r["valid"], r["reason"], r["type_filter"]) for r in validate_requests(reqs).collect()}
    assert judged[1] == (True, None, None) and judged[2] == (True, None, "aster 200")
    assert judged[3][1] == "group" and judged[4][0] and judged[5][1] == "period" and judged[6][1] == "route"
    day = TS(2027, 1, 1, 10)
    df = orders(spark, [("1", "Aster 200", day, 1, "Dispatched", day, "Delivered", day),
                        ("2", "Aster 600", day, 1, "Dispatched", day, "Delivered", day)])
    answers = sorted((r["request_id"], r["result_key"] or "", r["total"]) for r in answer_requests(reqs, df).collect())
    assert answers == [(1, "", 2), (2, "Aster 200", 1), (4, "01", 2), (7, "", 0)]


def test_positional_csv_scan_and_sink_round_trip(spark):
    from shopflow.plans.auditing import FEED_POSITIONS, LIVE_EXTRACT_SCHEMA, keep_status
    from shopflow.sources.files import read_csv, read_positional_csv, write_csv
    from shopflow.sources.store import new_run_dir
    from shopflow.sources.tables import Tables
    from conftest import data_dir

    feed = Tables(spark, data_dir("odd")).postcode_feed
    root = new_run_dir(spark, "test_csv")
    # A headerless export with more columns than the job reads.
    feed.select("postcode", "status", "usertype", "district").write.option("header", False).option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(f"{root}/export")
    raw = read_positional_csv(spark, f"{root}/export", [0, 1], FEED_POSITIONS)
    live = keep_status(raw, "status", "live")
    write_csv(live, f"{root}/live")
    write_csv(live, f"{root}/live")  # replaces, does not append
    back = read_csv(spark, f"{root}/live", LIVE_EXTRACT_SCHEMA).collect()
    want = feed.where(F.col("status") == "live").select("postcode").collect()
    assert sorted(r[0] for r in back) == sorted(r[0] for r in want)


def test_small_helpers(spark):
    from shopflow.operators.report import counts_to_map
    from shopflow.sources.files import from_json_text, to_json_text
    from shopflow.schema import REPORT_MAP
    from pyspark.sql import types as T

    counts = spark.createDataFrame([("a", 2), (None, 1), ("b", 3)], "k string, n bigint")
    assert counts_to_map(counts, "k", "n").first()[0] == {"a": 2, "null": 1, "b": 3}
    assert counts_to_map(counts.limit(0), "k", "n").first()[0] == {}
    schema = T.StructType([T.StructField("m", REPORT_MAP), T.StructField("x", T.LongType())])
    df = spark.createDataFrame([({"null": 1, "a": 2}, None), ({}, 5)], schema)
    back = from_json_text(to_json_text(df), schema).collect()
    assert [r.asDict() for r in back] == [r.asDict() for r in df.collect()]
    rows = spark.createDataFrame([("x", None), ("y", "Dispatched")], "k string, dispatch_status string")
    updated = lifecycle.masked_update(rows, "dispatch_status", [(F.col("k") == "x", "A"), (F.lit(True), "B")])
    assert {r["k"]: r["dispatch_status"] for r in updated.collect()} == {"x": "B", "y": "B"}
    assert metrics.filter_by_type(spark.createDataFrame([("Aster 200",)], "product_type string"), "ASTER_200").count() == 1


def test_resume_point_and_missing_days_edges(spark):
    from shopflow.plans import loads

    cold = loads.resume_point(None).first()
    assert (cold["next_date"], cold["next_id"]) == (dt.date(2022, 1, 1), 1)
    day = TS(2027, 1, 8, 23, 59, 59)
    table = orders(spark, [
        ("00000009", "Aster 200", day, 1, "Dispatched", day, "Delivered", day),
        ("100000001", "Aster 200", TS(2026, 1, 1), 1, "Dispatched", day, "Delivered", day),
        ("x7", "Aster 200", TS(2026, 1, 1), 1, "Dispatched", day, "Delivered", day),
    ])
    point = loads.resume_point(table)
    row = point.first()
    assert (row["next_date"], row["next_id"]) == (dt.date(2027, 1, 9), 100000002)
    assert [r["load_date"] for r in loads.missing_days(point, "2027-01-10").collect()] == [
        dt.date(2027, 1, 9), dt.date(2027, 1, 10)
    ]
    assert loads.missing_days(point, "2027-01-08").count() == 0
    assert [r["load_date"] for r in loads.missing_days(point, "2027-01-09").collect()] == [dt.date(2027, 1, 9)]
