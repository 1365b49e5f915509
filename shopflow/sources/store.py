"""Where jobs write, and how they tell finished folders from half-written ones.

Spark puts a ``_SUCCESS`` file in a folder once all of a write is there (not when it
replaces single partitions). Folders that
hold several writes, one per load, have an empty file per finished load beside them.
Readers take only what is marked, so a write that stopped is never seen; the next run
writes it again in full.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    On a cluster this must be a path every executor can reach (HDFS, object
    store); a machine-local temporary folder would lose data with an executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no spark.checkpoint.dir is set; set it to a shared folder "
            "(SparkContext.setCheckpointDir) before running jobs that write"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, under :func:`work_root`."""
    return f"{work_root(spark)}/shopflow/{name}-{uuid.uuid4().hex[:12]}"


class _FS:
    """Thin access to the Hadoop file system of a path, through the JVM."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._Path(path).getFileSystem(conf)

    def path(self, p: str):
        return self._Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self._Path(p)))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self._Path(p))]


def mark_done(spark: SparkSession, folder: str, name: str) -> None:
    """Record that the write ``name`` is complete, as an empty file in ``folder``."""
    fs = _FS(spark, folder)
    fs.fs.create(fs.path(f"{folder}/{name}"), True).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    return path_exists(spark, f"{path}/_SUCCESS")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling run has made."""
    fs = _FS(spark, path)
    fs.fs.delete(fs.path(path), True)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _FS(spark, path).exists(path)


def write_clustered(
    df: DataFrame, path: str, partition_col: str, spread: list[str], replace_partitions: bool = False
) -> None:
    """Write ``df`` partitioned by ``partition_col`` after range-partitioning
    it on (partition_col, *spread): each task then writes few partition
    folders (few files), while a very large partition value still spreads
    over several tasks. Replaces what is at ``path``; with ``replace_partitions`` only
    the partitions present in ``df`` replace earlier ones and the others stay."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = df.repartitionByRange(n, partition_col, *spread)
    mode = "dynamic" if replace_partitions else "static"
    clustered.write.partitionBy(partition_col).mode("overwrite").option("partitionOverwriteMode", mode).parquet(path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    return _FS(spark, path).list_names(path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs = _FS(spark, path)
    return fs.exists(path) and bool(fs.fs.getFileStatus(fs.path(path)).isFile())
