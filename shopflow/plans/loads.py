"""Loading change sets and new orders into the orders table.

Under a load's root folder::

    stored/        the orders the table began with
    changes/       the winning rows of each load, one partition per load
    loaded/        an empty file per finished load
    open_orders/   orders still open after the load, for the next day's run
    staging/       valid change rows, one partition per batch day
    quarantine/    change rows rejected for a missing order number

The table is the stored orders with the newest change of each order in place of its
rows. Readers take only loads marked as finished, and a rerun after a stop skips those
and writes the others again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.expressions import date_lit, parse_order_id
from shopflow.operators.lifecycle import advance_open_orders, age_out_orders, dispatched_at, open_orders
from shopflow.operators.sampling import AGED_EARLY_WEIGHTS, AGED_LATE_WEIGHTS, drawn_outcome
from shopflow.operators.upsert import (
    CHANGE_ORDER,
    drop_redelivered,
    latest_per_key,
    merge_changes,
    reject_null_keys,
    upsert,
)
from shopflow.schema import CHANGE_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA, conform
from shopflow.sources.blocks import BLOCK_ORDERS, BlockedOrders
from shopflow.sources.store import (
    is_complete,
    list_names,
    mark_done,
    path_exists,
    remove_folder,
    write_clustered,
)

WINNER_COLUMNS = [*CHANGE_ORDER, *ORDER_COLUMNS]
LOADED_SCHEMA = T.StructType([*(CHANGE_SCHEMA[c] for c in WINNER_COLUMNS), T.StructField("load", T.StringType())])


@dataclass
class OrdersLoad:
    """The folders of one orders table and its side tables."""

    spark: SparkSession
    root: str

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def new_stage(self) -> tuple[str, str]:
        """Fresh (staging, quarantine) folders for one run."""
        run = uuid.uuid4().hex[:12]
        return f"{self.root}/staging/run={run}", self.quarantine_path

    def create(self, first: DataFrame | str) -> bool:
        """Begin the table with ``first``, a table or its path, only when it does not
        exist yet. Returns whether it wrote; a later call changes nothing. The rows are
        copied, so the table does not depend on where they came from."""
        if is_complete(self.spark, f"{self.root}/stored"):
            return False
        if isinstance(first, str):
            first = self.spark.read.schema(ORDER_SCHEMA).parquet(first)
        conform(first).write.mode("overwrite").parquet(f"{self.root}/stored")
        return True

    def loaded(self) -> list[str]:
        """The names of the finished loads; those of change sets are their batch days."""
        return sorted(list_names(self.spark, f"{self.root}/loaded"))

    def write(self, winners: DataFrame, load: str) -> None:
        """Write one load's rows, with the columns that order them, in place of
        those that a stopped run may have left."""
        winners.select(*WINNER_COLUMNS).write.mode("overwrite").parquet(f"{self.root}/changes/load={load}")

    def add(self, winners: DataFrame, loads: list[str]) -> None:
        """Write the rows of a load, or of the change sets of several days, and mark
        them as loaded."""
        if len(loads) == 1:
            self.write(winners, loads[0])
        else:
            rows = winners.select(*WINNER_COLUMNS, F.col("batch_date").cast("string").alias("load"))
            write_clustered(rows, f"{self.root}/changes", "load", ["order_number"], replace_partitions=True)
        for load in loads:
            mark_done(self.spark, f"{self.root}/loaded", load)

    def read(self) -> DataFrame:
        """The orders table as of the finished loads."""
        stored = self.spark.read.schema(ORDER_SCHEMA).parquet(f"{self.root}/stored")
        loads = self.loaded()
        if not loads:
            return stored
        changes = self.spark.read.schema(LOADED_SCHEMA).parquet(f"{self.root}/changes")
        return merge_changes(stored, changes.where(F.col("load").isin(loads)))

    def add_increment(self, updates: DataFrame, load: str, day: dt.date | str) -> DataFrame:
        """Add an increment (one row per order number), write the open orders beside
        the table, and return the table.

        An increment ranks among the change sets as the first row staged after
        the end of ``day``: it wins over earlier days' changes, and that day's
        own change set and later ones win over it."""
        ranked = conform(updates).select(
            date_lit(day).alias("batch_date"),
            F.date_add(date_lit(day), 1).cast("timestamp_ntz").alias("staged_at"),
            F.lit(-1).cast("bigint").alias("change_id"),
            *ORDER_COLUMNS,
        )
        self.add(ranked, [load])
        self.refresh_open_orders()
        return self.read()

    def stage_increment(self, batch: DataFrame) -> DataFrame:
        """Write a built increment once and read it back, so the later steps
        (last order day, advancing, the load) reuse it instead of
        re-parsing and re-numbering the intake, and lineage stops here."""
        path = f"{self.root}/increments/run={uuid.uuid4().hex[:12]}"
        conform(batch).write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(ORDER_SCHEMA).parquet(path)

    def _open_orders_path(self) -> str:
        return f"{self.root}/open_orders/loads={len(self.loaded())}"

    def refresh_open_orders(self) -> None:
        """Write the orders with no delivery date as a side table, unless there is one
        for the loads so far: a load that stopped before this step is caught up by the
        next run."""
        path = self._open_orders_path()
        if not is_complete(self.spark, path):
            open_orders(self.read()).write.mode("overwrite").parquet(path)

    def open_orders(self) -> DataFrame:
        return self.spark.read.schema(ORDER_SCHEMA).parquet(self._open_orders_path())


def write_overwrite(df: DataFrame, path: str) -> None:
    """Replace the whole content of the Parquet table at ``path``."""
    conform(df).write.mode("overwrite").parquet(path)


def write_if_absent(spark: SparkSession, df: DataFrame, path: str) -> bool:
    """Create the Parquet table at ``path`` from ``df`` unless it exists; the
    existence test comes first, and the write mode ignores a table that
    appears in between."""
    if path_exists(spark, path):
        return False
    conform(df).write.mode("ignore").parquet(path)
    return True


def stage_changes(changes: DataFrame, staging_path: str, quarantine_path: str) -> None:
    """Quarantine keyless rows (once each, replacing the quarantine of the
    same batch days, so reruns do not repeat them) and stage the others, one
    partition per batch day, into a fresh folder (staging is rebuilt from the
    change feed on every run, so it never needs to be overwritten).

    Rows are range-partitioned on (batch_date, change_id) before the write:
    each task then holds a few consecutive days and writes few files, and a
    very large day still spreads over several tasks. The same partitioning
    serves the removal of redelivered copies (copies share both values), so
    the stage costs one shuffle.
    """
    valid, rejected = reject_null_keys(changes)
    write_clustered(drop_redelivered(rejected), quarantine_path, "batch_date", ["change_id"], replace_partitions=True)
    n = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = valid.repartitionByRange(n, "batch_date", "change_id").dropDuplicates(["batch_date", "change_id"])
    clustered.write.mode("errorifexists").partitionBy("batch_date").parquet(staging_path)


def read_staged(spark: SparkSession, staging_path: str) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(staging_path)


def staged_batch_dates(spark: SparkSession, staging_path: str) -> list[str]:
    """Batch days present in a staging folder, from its partition folders."""
    prefix = "batch_date="
    names = list_names(spark, staging_path)
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))


def _stage_pending(load: OrdersLoad, changes: DataFrame) -> tuple[str, list[str]]:
    """Stage the change sets not loaded yet; returns the folder and its batch days. A
    run's work follows what is new, not the history."""
    loaded = [date_lit(b) for b in load.loaded() if b[:1].isdigit()]
    staging, quarantine = load.new_stage()
    stage_changes(changes.where(~F.col("batch_date").isin(loaded)) if loaded else changes, staging, quarantine)
    return staging, staged_batch_dates(load.spark, staging)


def winning_changes(rows: DataFrame) -> DataFrame:
    """The winning change row of every key, with the columns that order changes."""
    return latest_per_key(rows, columns=WINNER_COLUMNS)


def load_changes(spark: SparkSession, root: str, stored: DataFrame | str | None, changes: DataFrame) -> DataFrame:
    """Apply every change set not yet loaded to the orders table under
    ``root``, and return the table.

    When the table does not exist yet it is created from ``stored`` (a table or
    its path) or, on a cold start without one, from the first change set. Only
    pending change sets are staged. They are merged in one plan - the winner of a
    key over many batches is the winner of its newest batch - so a day's load writes
    the size of its changes, not of the table. The open orders are written beside the
    table for the next day's run, also after an earlier run stopped before that. The
    staging folder is deleted at the end.
    """
    load = OrdersLoad(spark, root)
    staging, pending = _stage_pending(load, changes)
    load.create(stored if stored is not None else spark.createDataFrame([], ORDER_SCHEMA))
    if pending:
        load.add(winning_changes(read_staged(spark, staging)), pending)
    load.refresh_open_orders()
    remove_folder(spark, staging)
    return load.read()


def upsert_one_batch(
    spark: SparkSession,
    root: str,
    stored: DataFrame,
    changes: DataFrame,
    batch_date: dt.date | str,
    block_orders: int = BLOCK_ORDERS,
) -> DataFrame:
    """Upsert the change set of one batch day onto the orders table under ``root``, which
    begins with ``stored``, and return it; keyless rows of that batch go to quarantine.
    Only blocks of order numbers with a change are written anew."""
    batch = changes.where(F.col("batch_date") == date_lit(batch_date))
    valid, rejected = reject_null_keys(batch)
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine/batch_date={batch_date}")
    table = BlockedOrders(spark, f"{root}/orders", ORDER_SCHEMA, block_orders)
    table.create(conform(stored))
    table.upsert(latest_per_key(valid, order=("staged_at", "change_id")), str(batch_date))
    return table.read()


def replay_batches(
    spark: SparkSession,
    root: str,
    stored: DataFrame | str,
    changes: DataFrame,
    max_batches: int | None = None,
    interrupt_next_write: bool = False,
) -> DataFrame:
    """Load the change sets one batch day at a time, in batch order: each day's
    winning rows are computed, written and marked as loaded before the next day is
    touched.

    Days already loaded are skipped, so a rerun after a stop resumes at the
    first day that is not, and :func:`load_changes` can go on from there too.
    ``max_batches`` stops after that many days in this run; with
    ``interrupt_next_write`` the next day's rows are written but never
    marked, as a crash right after the write would leave them.
    """
    load = OrdersLoad(spark, root)
    load.create(stored)
    staging, todo = _stage_pending(load, changes)
    staged = read_staged(spark, staging)  # listed once; each day reads its own folder
    for i, batch_day in enumerate(todo):
        winners = winning_changes(staged.where(F.col("batch_date") == date_lit(batch_day)))
        if max_batches is not None and i >= max_batches:
            if interrupt_next_write:
                load.write(winners, batch_day)
            break
        load.add(winners, [batch_day])
    remove_folder(spark, staging)
    return load.read()


def resume_point(orders: DataFrame | None) -> DataFrame:
    """next_date (day after the newest order day) and next_id (greatest numeric
    order number plus one); 2022-01-01 and 1 on a cold start."""
    spark = SparkSession.getActiveSession()
    if orders is None:
        return spark.range(1).select(
            F.lit(dt.date(2022, 1, 1)).alias("next_date"), F.lit(1).cast("bigint").alias("next_id")
        )
    agg = orders.agg(
        F.max("order_date").alias("latest"), F.max(parse_order_id("order_number")).alias("max_id")
    )
    return agg.select(
        F.coalesce(F.date_add(F.to_date("latest"), 1), F.lit(dt.date(2022, 1, 1))).alias("next_date"),
        F.coalesce(F.col("max_id") + 1, F.lit(1)).cast("bigint").alias("next_id"),
    )


def missing_days(resume: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each day from the resume date through ``as_of`` inclusive; none when
    the resume date is after ``as_of`` (never a backward range)."""
    nd = F.col("next_date")
    end = date_lit(as_of)
    days = F.when(nd <= end, F.sequence(nd, end, F.expr("INTERVAL 1 DAY")))
    return resume.select(F.explode(days).alias("load_date"))


@dataclass(frozen=True)
class Outcomes:
    """The delivery outcomes an increment gives: to new orders past the age
    cutoff, to younger ones that arrive dispatched, and to open orders it advances."""

    aged: str | Column = "Delivered"
    young: str | Column = "In Transit"
    advanced: str | Column = "Delivered"


FIXED_OUTCOMES = Outcomes()


def drawn_outcomes() -> Outcomes:
    """Outcomes drawn for each order by the hour it is dispatched."""
    drawn = drawn_outcome(dispatched_at())
    return Outcomes(drawn_outcome(dispatched_at(), AGED_EARLY_WEIGHTS, AGED_LATE_WEIGHTS), drawn, drawn)


def build_increment(numbered: DataFrame, as_of: dt.date | str, outcomes: Outcomes = FIXED_OUTCOMES) -> DataFrame:
    """The new-orders batch: conformed intake rows with their order numbers,
    given aged-out statuses and milestones, as orders rows."""
    staged = numbered.withColumn("delivery_status", F.lit(None).cast("string"))
    return conform(age_out_orders(staged, as_of, outcomes.aged, young_outcome=outcomes.young))


def increment_updates(orders: DataFrame, batch: DataFrame, outcome: str | Column = "Delivered") -> DataFrame:
    """The rows an increment changes, one per order number: the batch, plus the open
    orders of the table. Open orders of either that were placed before the batch's last
    order day are advanced with ``outcome``. A batch row wins over one of the table with
    its key. An empty batch changes nothing."""
    # One scalar: the last order day of the batch.
    last_day = batch.agg(F.max(F.to_date("order_date")).alias("d")).first()["d"]
    if last_day is None:
        return conform(batch).limit(0)
    due = F.to_date("order_date") < F.lit(last_day)
    stays = F.col("delivery_date").isNotNull() | F.coalesce(~due, F.lit(True))
    new = conform(batch.where(stays)).unionByName(advance_open_orders(open_orders(batch).where(due), outcome))
    carried = advance_open_orders(open_orders(orders).where(due), outcome)
    updates = new.withColumn("_new", F.lit(1)).unionByName(carried.withColumn("_new", F.lit(0)))
    # Stale open copies of one key advance to rows that may differ; the greatest stays.
    return latest_per_key(updates, order=("_new",))


def apply_increment(orders: DataFrame, batch: DataFrame, outcome: str = "Delivered") -> DataFrame:
    """The orders table after an increment (see :func:`increment_updates`)."""
    return upsert(orders, increment_updates(orders, batch, outcome))
