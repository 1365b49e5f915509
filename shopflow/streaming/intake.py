"""Streaming raw intake lines: parse and validate each micro-batch, send bad
lines to quarantine and keep the good rows, one per distinct submission.

A resent line may arrive far from its first copy, in either order. The
stream therefore writes each micro-batch's good rows to a folder named by its number,
and readers keep the smallest line_id of equal submissions over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.intake import (
    INTAKE_COLUMNS,
    bad_lines,
    classify_lines,
    drop_resent,
    good_rows,
    product_spellings,
)
from shopflow.schema import INTAKE_LINE_SCHEMA
from shopflow.sources.store import new_run_dir
from shopflow.sources.tables import Tables
from shopflow.streaming.common import file_stream, run_until_caught_up


def intake_stream(
    spark: SparkSession,
    lines_path: str,
    orders: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the intake line files under ``lines_path`` and return the good
    submissions: one per distinct set of parsed values, with its smallest line id. Bad
    lines go to a quarantine folder per micro-batch."""
    # The product spellings come from the stored orders; computed once and
    # kept for the life of the stream (a few rows).
    spellings = product_spellings(orders).cache()
    empty = good_rows(classify_lines(spark.createDataFrame([], INTAKE_LINE_SCHEMA), spellings))
    # So that there is something to read if no line ever comes.
    empty.write.mode("overwrite").parquet(f"{root}/good/batch=-1")

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch, spellings)
        bad_lines(classified).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        drop_resent(good_rows(classified)).write.mode("overwrite").parquet(f"{root}/good/batch={batch_id}")

    stream = file_stream(spark, lines_path, INTAKE_LINE_SCHEMA, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(process), f"{root}/checkpoint")
    spellings.unpersist()
    return drop_resent(spark.read.schema(empty.schema).parquet(f"{root}/good")).select(*INTAKE_COLUMNS)


def stream_intake_conform_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    root = new_run_dir(spark, "stream_intake_conform")
    return intake_stream(spark, t.path("intake_lines"), t.shop_orders, root)
