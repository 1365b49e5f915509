"""Streaming the request log into hourly counts per route.

A plain streaming aggregation: Spark keeps the running counts per
(hour, route) in its state store and checkpoints them, so a restart resumes
with the counts intact. There is no watermark - late rows still count - and
the state holds one row per hour and route, which grows with time only.
Each trigger writes the complete result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.expressions import hour_start
from shopflow.operators.requests import validate_requests
from shopflow.schema import REQUEST_SCHEMA
from shopflow.sources.store import new_run_dir, path_exists
from shopflow.sources.tables import Tables
from shopflow.streaming.common import file_stream, run_until_caught_up


def hourly_request_counts(requests: DataFrame) -> DataFrame:
    judged = validate_requests(requests)
    return judged.groupBy(hour_start("requested_at").alias("hour_start"), "route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("valid")).alias("invalid"),
    )


def request_count_stream(
    spark: SparkSession, requests_path: str, root: str, max_files_per_trigger: int | None = None
) -> str:
    """Run the stream; returns the folder holding the latest complete counts."""
    result = f"{root}/counts"
    stream = file_stream(spark, requests_path, REQUEST_SCHEMA, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    writer = hourly_request_counts(stream).writeStream.outputMode("complete").foreachBatch(publish)
    run_until_caught_up(writer, f"{root}/checkpoint")
    return result


def stream_request_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    root = new_run_dir(spark, "stream_request_counts")
    path = request_count_stream(spark, t.path("query_requests"), root)
    if not path_exists(spark, path):
        return hourly_request_counts(spark.createDataFrame([], REQUEST_SCHEMA))
    return spark.read.parquet(path)
