"""Load laws on small hand-built change sets: winners, NULL keys, redelivered
copies, idempotent reloads, batch-by-batch equals all-at-once, resuming after
an interrupted write, and the daily refresh's same-day rerun."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import as_multiset, data_dir
from shopflow.operators.report import counts_to_map, sales_report
from shopflow.operators.upsert import latest_per_key, merge_changes, upsert
from shopflow.plans import auditing, loading, loads
from shopflow.schema import CHANGE_SCHEMA, ORDER_SCHEMA
from shopflow.sources.blocks import BlockedOrders
from shopflow.sources.store import new_run_dir
from shopflow.sources.tables import Tables

D = dt.date
TS = dt.datetime


def order(key, qty, status="Delivered", day=TS(2026, 9, 30, 10, 0, 0)):
    return (key, "Aster 200", day, 30, qty, 5, 5, "Dispatched", day, status, day)


def change(cid, batch, staged, key, qty, status="Delivered"):
    return (cid, batch, staged, *order(key, qty, status))


def stored_frame(spark):
    rows = [order("00000001", 1), order("00000002", 2), order("00000002", 2), order("00000003", 3, None)]
    return spark.createDataFrame([r[:9] + (r[9], None if r[9] is None else r[10]) for r in rows], ORDER_SCHEMA)


def changes_frame(spark):
    rows = [
        change(10, D(2026, 10, 1), TS(2026, 10, 2, 1), "00000002", 20),
        change(10, D(2026, 10, 1), TS(2026, 10, 2, 1), "00000002", 20),  # redelivered copy
        change(11, D(2026, 10, 1), TS(2026, 10, 2, 3), "00000003", 30),
        change(12, D(2026, 10, 1), TS(2026, 10, 2, 2), "00000003", 31),  # staged earlier, loses
        change(13, D(2026, 10, 1), TS(2026, 10, 2, 4), None, 99),  # no key: rejected
        change(14, D(2026, 10, 2), TS(2026, 10, 3, 1), "00000004", 40),
        change(15, D(2026, 10, 2), TS(2026, 10, 2, 23), "00000002", 21),  # later batch wins
    ]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def test_merge_follows_the_winner_rules(spark):
    merged = merge_changes(stored_frame(spark), changes_frame(spark))
    got = {(r["order_number"], r["order_quantity"]) for r in merged.collect()}
    assert merged.count() == 4
    assert got == {("00000001", 1), ("00000002", 21), ("00000003", 30), ("00000004", 40)}


def test_reloading_the_same_changes_changes_nothing(spark):
    once = merge_changes(stored_frame(spark), changes_frame(spark))
    twice = merge_changes(once, changes_frame(spark))
    assert as_multiset(once.collect()) == as_multiset(twice.collect())


def test_stored_repeats_without_changes_are_kept(spark):
    stored = stored_frame(spark)
    merged = merge_changes(stored, changes_frame(spark).where(F.col("order_number") != "00000002"))
    assert merged.where(F.col("order_number") == "00000002").count() == 2


def test_batch_by_batch_equals_all_at_once(spark):
    stored, changes = stored_frame(spark), changes_frame(spark)
    step = stored
    for day in (D(2026, 10, 1), D(2026, 10, 2)):
        batch = changes.where(F.col("batch_date") == F.lit(day))
        step = upsert(step, latest_per_key(batch, order=("staged_at", "change_id")))
    assert as_multiset(step.collect()) == as_multiset(merge_changes(stored, changes).collect())


def test_load_job_quarantines_and_reruns_without_loading_twice(spark):
    root = new_run_dir(spark, "test_load")
    stored, changes = stored_frame(spark), changes_frame(spark)
    first = loads.load_changes(spark, root, stored, changes).collect()
    loaded, files = loads.OrdersLoad(spark, root).loaded(), data_files(root)
    again = loads.load_changes(spark, root, stored, changes).collect()
    assert as_multiset(first) == as_multiset(again)
    assert loads.OrdersLoad(spark, root).loaded() == loaded and data_files(root) == files
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.count() == 1 and quarantined.first()["change_id"] == 13
    open_rows = loading.open_orders_table(spark, root).collect()
    assert {r["order_number"] for r in open_rows} == {r["order_number"] for r in first if r["delivery_date"] is None}


def test_cold_start_creates_the_table_from_the_first_batch(spark):
    root = new_run_dir(spark, "test_cold_start")
    merged = loads.load_changes(spark, root, None, changes_frame(spark))
    assert {r["order_number"] for r in merged.collect()} == {"00000002", "00000003", "00000004"}


def test_interrupted_replay_resumes_to_the_same_table(spark):
    stored, changes = stored_frame(spark), changes_frame(spark)
    want = as_multiset(merge_changes(stored, changes).collect())
    for k in (0, 1):
        root = new_run_dir(spark, "test_resume")
        partial = loads.replay_batches(spark, root, stored, changes, max_batches=k, interrupt_next_write=True)
        first_days = changes.where(F.col("batch_date") < F.lit(dt.date(2026, 10, 1 + k)))
        assert as_multiset(partial.collect()) == as_multiset(merge_changes(stored, first_days).collect())
        done = loads.replay_batches(spark, root, stored, changes)
        assert as_multiset(done.collect()) == want
        assert loads.OrdersLoad(spark, root).loaded() == ["2026-10-01", "2026-10-02"]


def test_unfinished_loads_are_not_read(spark):
    root = new_run_dir(spark, "test_unfinished")
    load = loads.OrdersLoad(spark, root)
    assert load.create(stored_frame(spark)) and not load.create(stored_frame(spark).limit(1))
    rows = loads.winning_changes(changes_frame(spark))
    load.write(rows, "2026-10-01")
    assert as_multiset(load.read().collect()) == as_multiset(stored_frame(spark).collect())
    load.add(rows.where("change_id = 14"), ["2026-10-02"])
    assert {r["order_number"] for r in load.read().collect()} == {f"0000000{i}" for i in (1, 2, 3, 4)}
    assert load.read().where("order_quantity = 21").isEmpty()


def test_upsert_leaves_untouched_blocks_alone(spark):
    root = new_run_dir(spark, "test_blocks")
    rows = [order(f"{i:08d}", 1) for i in range(40)] + [order("x1", 1), order("00000039", 2)]
    stored = spark.createDataFrame(rows, ORDER_SCHEMA)
    table = BlockedOrders(spark, root, ORDER_SCHEMA, block_orders=10)
    table.create(stored)
    before = data_files(f"{root}/blocks")
    updates = spark.createDataFrame([order("00000012", 9), order("00000039", 8), order("00000045", 7)], ORDER_SCHEMA)
    table.upsert(updates, "one")
    want = as_multiset(upsert(stored, updates).collect())
    assert as_multiset(table.read().collect()) == want
    block = lambda f: f.split("block=")[1].split("/")[0]
    after = data_files(f"{root}/blocks")
    assert {block(f) for f in before & after} == {"-1", "0", "2"} and {block(f) for f in after - before} == {"1", "3", "4"}
    # Repeated after a stop while the blocks were replaced.
    spark.createDataFrame([order("00000012", 1)], ORDER_SCHEMA).write.mode("overwrite").parquet(f"{root}/blocks/block=1")
    table.upsert(updates, "one")
    assert as_multiset(table.read().collect()) == want


def data_files(root: str) -> set[str]:
    found = set()
    for folder, _, names in os.walk(root.removeprefix("file:")):
        found |= {os.path.join(folder, n) for n in names if n.startswith("part-") and "/staging/" not in folder and "/quarantine/" not in folder}
    return found


def test_daily_refresh_same_day_rerun_loads_nothing(spark):
    t = Tables(spark, data_dir("sf0.001"))
    root = new_run_dir(spark, "test_refresh")
    args = (t.path("shop_orders"), t.order_changes, t.intake_lines, t.postcode_ids, "2027-01-09", f"{root}/snapshot")
    first = loading.daily_refresh(spark, root, *args).collect()[0].asDict()
    loaded = loads.OrdersLoad(spark, root).loaded()
    assert "intake-2027-01-09" in loaded
    second = loading.daily_refresh(spark, root, *args).collect()[0].asDict()
    assert first == second
    assert loads.OrdersLoad(spark, root).loaded() == loaded


@pytest.mark.parametrize("job", [loading.apply_increment_job, loading.increment_with_drawn_outcomes_job])
def test_increment_leaves_no_older_order_open(spark, job):
    path = data_dir("sf0.01")
    last = job(spark, path).selectExpr(
        "max(CAST(order_date AS DATE)) AS day", "max(CASE WHEN delivery_date IS NULL THEN CAST(order_date AS DATE) END) AS open",
        "min(CASE WHEN delivery_date IS NULL THEN CAST(order_date AS DATE) END) AS first_open",
    ).first()
    assert last["day"] == last["open"] == last["first_open"]


def test_increment_rows(spark):
    open_order = lambda key, day: (*order(key, 1, None, day)[:7], "Order Received", day, None, None)
    old, new = TS(2026, 10, 1, 9), TS(2026, 10, 3, 9)
    orders = spark.createDataFrame([open_order("00000001", old), open_order("00000002", new), order("00000003", 1)], ORDER_SCHEMA)
    batch = spark.createDataFrame([open_order("00000004", old), open_order("00000005", new), order("00000001", 5)], ORDER_SCHEMA)
    assert as_multiset(loads.apply_increment(orders, batch.limit(0)).collect()) == as_multiset(orders.collect())
    rows = {r["order_number"]: r for r in loads.apply_increment(orders, batch).collect()}
    assert {k for k, r in rows.items() if r["delivery_date"] is None} == {"00000002", "00000005"}
    assert rows["00000001"]["order_quantity"] == 5
    assert (rows["00000004"]["dispatch_status"], rows["00000004"]["delivery_status"]) == ("Dispatched", "Delivered")


def test_late_change_set_never_wins_over_a_newer_row(spark):
    stored, changes = stored_frame(spark), changes_frame(spark)
    want = as_multiset(merge_changes(stored, changes).collect())
    early, late = (changes.where(f"batch_date {op} DATE'2026-10-02'") for op in ("<", ">="))
    root = new_run_dir(spark, "test_late")
    loads.load_changes(spark, root, stored, late)
    assert as_multiset(loads.load_changes(spark, root, stored, early).collect()) == want
    # A daily load goes on where a replay stopped.
    root = new_run_dir(spark, "test_late")
    loads.replay_batches(spark, root, stored, changes, max_batches=1)
    assert as_multiset(loads.load_changes(spark, root, stored, changes).collect()) == want


def test_only_pending_change_sets_are_staged(spark):
    root, changes = new_run_dir(spark, "test_pending"), changes_frame(spark)
    load = loads.OrdersLoad(spark, root)
    loads.load_changes(spark, root, stored_frame(spark), changes.where("batch_date < DATE'2026-10-02'"))
    assert loads._stage_pending(load, changes)[1] == ["2026-10-02"]
    loads.load_changes(spark, root, None, changes)
    assert loads._stage_pending(load, changes)[1] == []


def test_open_orders_catch_up_after_a_stop(spark, monkeypatch):
    root, changes = new_run_dir(spark, "test_stop"), changes_frame(spark)
    loads.load_changes(spark, root, stored_frame(spark), changes.where("batch_date < DATE'2026-10-02'"))

    def stop(self):
        raise RuntimeError("stopped between the table and its side table")

    with monkeypatch.context() as patch:
        patch.setattr(loads.OrdersLoad, "refresh_open_orders", stop)
        with pytest.raises(RuntimeError):
            loads.load_changes(spark, root, None, changes)
    table = loads.load_changes(spark, root, None, changes)
    want = as_multiset(table.where("delivery_date IS NULL").collect())
    assert as_multiset(loading.open_orders_table(spark, root).collect()) == want


def test_loaded_table_does_not_depend_on_its_input(spark):
    root = new_run_dir(spark, "test_own")
    stored_frame(spark).write.parquet(f"{root}/input")
    want = as_multiset(loads.load_changes(spark, root, f"{root}/input", changes_frame(spark)).collect())
    stored_frame(spark).limit(1).write.mode("overwrite").parquet(f"{root}/input")
    assert as_multiset(loads.load_changes(spark, root, None, changes_frame(spark)).collect()) == want


def test_live_postcodes_go_by_position(spark):
    root = new_run_dir(spark, "test_positions")
    rows = [("QK1 1AA", "live", "small"), ("QK1 1AB", "terminated", "small"), ("qk1 ", "live", None)]
    spark.createDataFrame(rows, "code string, state string, kind string").write.parquet(f"{root}/postcode_feed.parquet")
    found = auditing.postcode_live_extract_job(spark, root).collect()
    assert sorted(r["postcode"] for r in found) == ["QK1 1AA", "qk1 "]
    spark.createDataFrame(rows, "a string, b string, c string").write.option("ignoreTrailingWhiteSpace", False).csv(f"{root}/feed")
    assert as_multiset(auditing.live_postcodes_of_csv(spark, f"{root}/feed").collect()) == as_multiset(found)


def test_report_adds_the_text_null_to_missing_values(spark):
    orders = stored_frame(spark).withColumn("delivery_status", F.when(F.col("order_number") > "00000002", F.lit("null")))
    report = sales_report(orders, spark.createDataFrame([], "id long, postcode string")).first()
    assert report["delivery_status"] == {"null": 4}
    counts = spark.createDataFrame([("null", 2), (None, 3), ("a", 1)], "k string, n long")
    assert counts_to_map(counts, "k", "n").first()["counts"] == {"null": 5, "a": 1}
