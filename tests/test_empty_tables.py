"""Every job with reference SQL gives DuckDB's answer on empty tables too:
no rows, or the one-row defaults (zero totals, cold-start resume point)."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_over
from shopflow.sources.store import new_run_dir
from shopflow.sources.tables import SCHEMAS
from test_reference_sql import CASES


@pytest.fixture(scope="module")
def empty_folder(spark):
    folder = new_run_dir(spark, "empty_tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder.removeprefix("file:")


@pytest.mark.parametrize("name", sorted(CASES))
def test_empty_tables_match_reference_sql(spark, empty_folder, name):
    job, sql = CASES[name]
    df = job(spark, empty_folder)
    assert_same_rows(df.collect(), duck_over(empty_folder).sql(sql).fetchall(), df.columns)


OTHER_JOBS = [
    "sales_report", "merged_sales_report", "report_snapshot_publish", "daily_refresh", "apply_increment",
    "approx_distinct_delivery_postcodes", "approx_lead_time_quantiles", "approx_top_postcodes",
    "delivery_failure_model", "stream_report_refresh",
]


@pytest.mark.parametrize("name", OTHER_JOBS)
def test_other_jobs_run_on_empty_tables(spark, empty_folder, name):
    from shopflow.plans import fulfilment, loading, reporting
    from shopflow.streaming import changes

    jobs = {
        "sales_report": reporting.sales_report_job,
        "merged_sales_report": reporting.merged_sales_report_job,
        "report_snapshot_publish": reporting.report_snapshot_publish_job,
        "daily_refresh": loading.daily_refresh_job,
        "apply_increment": loading.apply_increment_job,
        "approx_distinct_delivery_postcodes": reporting.approx_distinct_delivery_postcodes_job,
        "approx_lead_time_quantiles": reporting.approx_lead_time_quantiles_job,
        "approx_top_postcodes": reporting.approx_top_postcodes_job,
        "delivery_failure_model": fulfilment.delivery_failure_model_job,
        "stream_report_refresh": changes.stream_report_refresh_job,
    }
    rows = jobs[name](spark, empty_folder).collect()
    if name in ("sales_report", "merged_sales_report", "report_snapshot_publish", "daily_refresh", "stream_report_refresh"):
        assert len(rows) == 1 and rows[0]["full_total"] == 0 and rows[0]["ages"] == {}
    else:
        assert rows == []
