"""Running Structured Streaming queries over file sources.

Streams read Parquet files from a folder with an explicit schema, a bounded
number of files per micro-batch, and a checkpoint folder that records which
files each micro-batch consumed. A restart with the same checkpoint resumes
after the last committed micro-batch, so no row is read twice or skipped.

Sinks written from ``foreachBatch`` put each micro-batch in a folder named by its
number: one that is repeated after a failure replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from shopflow.sources.store import is_file


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of the folder ``path``. A path naming a single
    file streams that file (and later files of the same name pattern) from its
    folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the
    source's limits give, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
