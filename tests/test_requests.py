"""Requests answered as of their own day, and custom requests from saved counts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import as_multiset, data_dir
from shopflow.operators.metrics import DIMENSIONS, answer_count_requests, count_cube, parse_count_request
from shopflow.operators.requests import answer_requests
from shopflow.operators.upsert import merge_changes
from shopflow.plans import auditing, reporting
from shopflow.sources.tables import Tables


def test_answers_of_a_day_come_from_its_table(spark):
    path = data_dir("odd")
    t = Tables(spark, path)
    answers = auditing.answer_requests_as_of_job(spark, path).cache()
    asked = t.query_requests.select("request_id", F.to_date("requested_at").alias("day"))
    days = sorted(r["day"] for r in asked.select("day").distinct().collect())
    for day in [days[0], days[len(days) // 2], *days[-40::13], days[-1]]:
        requests = t.query_requests.where(F.to_date("requested_at") == F.lit(day))
        table = merge_changes(t.shop_orders, t.order_changes.where(F.col("batch_date") < F.lit(day)))
        want = answer_requests(requests, table.where(F.to_date("order_date") < F.lit(day)))
        got = answers.join(asked.where(F.col("day") == F.lit(day)), "request_id", "left_semi")
        assert as_multiset(got.collect()) == as_multiset(want.collect()), day


def test_custom_requests_equal_counting_the_orders(spark):
    path = data_dir("odd")
    texts = [
        *reporting.COUNT_REQUESTS, "", "product_type=ALL", "delivery_status=in_transit", "dispatch_status=none&order_day=05",
        "group=delivery_status", "group=delivery_status&product_type=all", "order_year=26&group=order_year,order_month",
    ]
    got = reporting.custom_count_requests_job(spark, path, texts)
    merged = merge_changes(Tables(spark, path).shop_orders, Tables(spark, path).order_changes)
    orders = merged.selectExpr(
        "product_type", "date_format(order_date, 'yy')", "date_format(order_date, 'MM')", "date_format(order_date, 'dd')",
        "dispatch_status", "delivery_status", "order_quantity",
    ).collect()
    want = Counter()
    for text in set(texts):
        if text == "colour=red":
            want[text, False, *[None] * 8] = 1
            continue
        filters, groups = parse_count_request(text)
        counts = {} if groups else {(None,) * 6: [0, 0]}
        for *values, quantity in orders:
            row = dict(zip(DIMENSIONS, values, strict=True))
            if all(v is None or (row[d] or "?").lower() == v for d, v in filters.items()):
                cell = counts.setdefault(tuple(row[d] if d in groups else None for d in DIMENSIONS), [0, 0])
                cell[0] += 1
                cell[1] += quantity
        want.update({(text, True, *key, *cell): 1 for key, cell in counts.items()})
    assert as_multiset(got.collect()) == want


@pytest.mark.parametrize(
    "text", ["group=", "group=colour", "group=order_day,order_day", "order_day", "order_day=1&order_day=2", "&", "Group=order_day"]
)
def test_requests_that_are_not_valid(text):
    assert parse_count_request(text) is None


def test_no_orders_give_zeros(spark):
    cube = count_cube(Tables(spark, data_dir("sf0.001")).shop_orders.limit(0))
    rows = answer_count_requests(cube, ["", "group=order_day"]).collect()
    assert [tuple(r) for r in rows] == [("", True, *[None] * 6, 0, 0)]
