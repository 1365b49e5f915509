"""Sketch-based estimates stay within their stated error bounds of the exact
values, and the failure model is calibrated and separates the outcomes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shopflow.functions.expressions import hours_between, month_start
from shopflow.operators.approx import postcode_retention
from shopflow.operators.sampling import sample_by_units
from shopflow.plans import fulfilment, reporting
from shopflow.sources.tables import Tables

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_postcodes_per_month_within_bounds(spark, folder):
    path = data_dir(folder)
    orders = Tables(spark, path).shop_orders
    exact = {
        r["month"]: (r["d"], r["n"])
        for r in orders.groupBy(month_start("order_date").alias("month"))
        .agg(F.count_distinct("delivery_postcode").alias("d"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    got = reporting.approx_distinct_delivery_postcodes_job(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        d, n = exact[r["month"]]
        assert r["orders"] == n
        if d <= 100:
            assert r["distinct_postcodes"] == d
        else:
            assert abs(r["distinct_postcodes"] - d) <= 0.05 * d


@pytest.mark.parametrize("folder", FOLDERS)
def test_lead_time_quantiles_are_values_near_the_exact_rank(spark, folder):
    path = data_dir(folder)
    orders = Tables(spark, path).shop_orders
    settled = orders.where(F.col("delivery_status").isNotNull() & F.col("delivery_date").isNotNull())
    values: dict[str, list[float]] = {}
    for r in settled.select("delivery_status", hours_between("dispatch_date", "delivery_date").alias("h")).collect():
        values.setdefault(r["delivery_status"], []).append(r["h"])
    got = reporting.approx_lead_time_quantiles_job(spark, path).collect()
    assert {r["delivery_status"] for r in got} == set(values)
    for r in got:
        hs = sorted(values[r["delivery_status"]])
        n = len(hs)
        assert r["orders"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, name in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, h in enumerate(hs) if abs(h - r[name]) < 1e-9]
            assert ranks, f"{name} is not a value of the group"
            assert min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_heaviest_postcodes_bounds(spark, folder):
    path = data_dir(folder)
    orders = Tables(spark, path).shop_orders
    total = orders.count()
    exact = {r["delivery_postcode"]: r["n"] for r in orders.groupBy("delivery_postcode").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = reporting.approx_top_postcodes_job(spark, path).collect()
    assert len(got) <= 20
    ests = [r["est_orders"] for r in got]
    assert ests == sorted(ests, reverse=True)
    for r in got:
        true = exact[r["delivery_postcode"]]
        assert true <= r["est_orders"] <= true + 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    returned = {r["delivery_postcode"] for r in got}
    for pc, n in exact.items():
        if n > twentieth + 0.002 * total:
            assert pc in returned


def _auc(scores_labels):
    pos = [s for s, y in scores_labels if y]
    neg = [s for s, y in scores_labels if not y]
    if not pos or not neg:
        return 1.0
    wins = 0.0
    neg_sorted = sorted(neg)
    import bisect

    for s in pos:
        lo = bisect.bisect_left(neg_sorted, s)
        hi = bisect.bisect_right(neg_sorted, s)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_failure_model_is_calibrated_and_ranks(spark, folder):
    rows = fulfilment.delivery_failure_model_job(spark, data_dir(folder)).collect()
    assert rows and all(0.0 <= r["p_unsuccessful"] <= 1.0 for r in rows)
    assert len({r["order_number"] for r in rows}) == len(rows)
    for early in (True, False):
        seg = [r for r in rows if (r["dispatch_hour"] <= 4) == early]
        if seg:
            mean_p = sum(r["p_unsuccessful"] for r in seg) / len(seg)
            share = sum(r["actual"] == "Unsuccessful" for r in seg) / len(seg)
            assert abs(mean_p - share) <= 0.05
    assert _auc([(r["p_unsuccessful"], r["actual"] == "Unsuccessful") for r in rows]) >= 0.65


@pytest.mark.parametrize("lg_k", [16, 8])
@pytest.mark.parametrize("folder", FOLDERS)
def test_postcode_retention_within_bounds(spark, folder, lg_k):
    orders = Tables(spark, data_dir(folder)).shop_orders.where("month(order_date) <> 3")  # months without orders
    ids = {}
    for r in orders.select(month_start("order_date").alias("m"), "delivery_postcode").distinct().collect():
        ids.setdefault(r["m"], set()).add(r["delivery_postcode"])
    rows = postcode_retention(orders, lg_k).orderBy("month").collect()
    before = set()
    assert len(rows) > len(ids)
    for r in rows:
        now = ids.get(r["month"], set())
        exact = (len(now & before), len(now - before), len(before - now))
        error = 0 if lg_k == 16 else 0.3 * len(now | before)
        assert all(abs(a - b) <= error for a, b in zip(r[1:], exact, strict=True)), (r, exact)
        before = now


def test_sample_by_units_estimates_groups(spark):
    rows = [(f"{i:04d}", 1 + (i * 7) % 9 + 90 * (i % 50 == 0), i % 3) for i in range(600)] + [("none", 0, 1)]
    orders = spark.createDataFrame(rows, "order_number string, order_quantity int, kind int")
    true = {k: sum(q for _, q, kind in rows if kind == k) for k in range(3)}
    sums = dict.fromkeys(true, 0.0)
    seeds = 60
    for seed in range(seeds):
        sample = sample_by_units(orders, 60, seed).collect()
        assert len({r["order_number"] for r in sample}) == 60 and all(r["order_quantity"] > 0 for r in sample)
        for r in sample:
            sums[r["kind"]] += r["est_units"] / seeds
    assert all(abs(sums[k] / true[k] - 1) < 0.06 for k in true)
    everything = sample_by_units(orders, 5000).collect()
    assert len(everything) == 600 and all(r["est_units"] == r["order_quantity"] for r in everything)
    assert sample_by_units(orders.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_forecast_beats_last_years_days(spark, folder):
    path = data_dir(folder)
    rows = reporting.order_forecast_job(spark, path).collect()
    assert len(rows) == 92 and all(math.isfinite(r["forecast"]) and r["forecast"] >= 0 for r in rows)
    day = F.to_date("order_date")
    plain = {r["d"]: r["n"] for r in Tables(spark, path).shop_orders.groupBy(F.date_add(day, 364).alias("d")).agg(F.count("*").alias("n")).collect()}
    error = sum(abs(r["forecast"] - r["actual"]) for r in rows)
    assert error < sum(abs(plain.get(r["order_day"], 0) - r["actual"]) for r in rows)
