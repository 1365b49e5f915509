"""The eleven-metric sales report, computed as one document.

Three scalars (orders, units, orders whose billing and delivery postcode ids
match) and eight breakdowns (per product, delivery status, dispatch status,
day of month, month, two-digit year, customer age, and the five busiest known
postcodes).

Instead of eleven scans there is one: every order row is exploded into one
(metric, key) pair per breakdown, one per delivery postcode and one grand
total pair, and a single ``groupBy`` counts them all. Map-side partial
aggregation shrinks each task's output to the sum of the breakdowns'
cardinalities plus its distinct postcodes, so a hub postcode with a tenth of
all orders is one partial row per task. The busiest known postcodes are
ranked from the aggregated per-postcode rows (joined to the dimension on one
row per id), and everything is folded into the report row by one global
aggregate, which always yields exactly one row: an empty table gives zeros
and empty maps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.schema import REPORT_SCHEMA

BREAKDOWNS = [
    "type_total",
    "delivery_status",
    "dispatch_status",
    "orders_by_day",
    "orders_by_month",
    "orders_by_year",
    "ages",
]
_TOTAL = "__total__"
_TOP = "top_postcodes"


_POSTCODE = "__postcode__"


def _group_sets_sql() -> str:
    """SQL for the (metric, key, num) group sets of one order row: one per
    breakdown, one per delivery postcode (feeding the top postcodes) and the
    grand total. Date parts and ages are grouped as numbers and turned into
    text after the aggregation. Built as one expression string so that the
    whole tree reaches the JVM in one call."""
    text, num = "CAST(NULL AS STRING)", "CAST(NULL AS BIGINT)"
    sets = [
        ("type_total", "product_type", num),
        ("delivery_status", "delivery_status", num),
        ("dispatch_status", "dispatch_status", num),
        ("orders_by_day", text, "CAST(dayofmonth(order_date) AS BIGINT)"),
        ("orders_by_month", text, "CAST(month(order_date) AS BIGINT)"),
        ("orders_by_year", text, "CAST(year(order_date) % 100 AS BIGINT)"),
        ("ages", text, "CAST(customer_age AS BIGINT)"),
        (_POSTCODE, text, "CAST(delivery_postcode AS BIGINT)"),
        (_TOTAL, text, num),
    ]
    structs = ", ".join(f"named_struct('metric', '{m}', 'key', {k}, 'num', {n})" for m, k, n in sets)
    return f"explode(array({structs})) AS g"


_GROUP_KEY_TEXT_SQL = """
CASE WHEN metric IN ('orders_by_day', 'orders_by_month', 'orders_by_year') THEN lpad(CAST(num AS STRING), 2, '0')
     WHEN metric = 'ages' THEN CAST(num AS STRING)
     ELSE key END
"""


def breakdown_counts(orders: DataFrame, sign: str = "1") -> DataFrame:
    """(metric, key, num, orders, units, matches, rank) for every breakdown
    group, every delivery postcode and the grand total, from one scan and
    one aggregation. ``key`` is the group's text ('null' is applied later).
    A row counts ``sign`` times: -1 takes away what it had counted for."""
    exploded = orders.selectExpr(
        _group_sets_sql(),
        f"{sign} AS n",
        f"{sign} * order_quantity AS order_quantity",
        f"CASE WHEN delivery_postcode = billing_postcode THEN {sign} ELSE 0 END AS m",
    )
    # A stored text 'null' counts with the NULLs, which the report shows as 'null'.
    counted = exploded.groupBy("g.metric", F.expr("nullif(g.key, 'null') AS key"), "g.num").agg(
        F.expr("CAST(sum(n) AS BIGINT) AS orders"),
        F.expr("CAST(sum(order_quantity) AS BIGINT) AS units"),
        F.expr("CAST(sum(m) AS BIGINT) AS matches"),
    )
    return counted.selectExpr(
        "metric", f"{_GROUP_KEY_TEXT_SQL} AS key", "num", "orders", "units", "matches", "CAST(NULL AS INT) AS rank"
    )


def merged_counts(counts: DataFrame) -> DataFrame:
    """Breakdown counts of several sets of rows as those of all of them together."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("orders", "units", "matches")]
    merged = counts.groupBy("metric", "key", "num").agg(*sums).where("orders > 0")
    return merged.withColumn("rank", F.lit(None).cast("int"))


def _top_entries(counts: DataFrame, postcodes: DataFrame, k: int) -> DataFrame:
    """The top ``k`` known postcodes, from the per-postcode counts, as report
    entries. Unknown ids are dropped before ranking. When two ranked ids
    share a text, the lower-ranked count is the one kept under that text."""
    # The condition reads an aggregated column, so the optimizer keeps it
    # above the shared aggregation (one scan and one shuffle for the whole
    # report) instead of pushing it down into a second scan.
    postcode_rows = F.when(F.col("metric") == _POSTCODE, F.col("orders") > 0).otherwise(F.lit(False))
    # units and matches ride along (and are ignored by the report) so that
    # this branch needs exactly the aggregation the breakdowns use, and the
    # two share one scan and one shuffle.
    # The id is taken through an aggregated column for the same reason: the
    # join's inferred NOT NULL filter on it would otherwise be pushed down too.
    postcode_id = F.when(F.col("orders") > 0, F.col("num"))
    per_id = counts.where(postcode_rows).select(postcode_id.alias("delivery_postcode"), "orders", "units", "matches")
    dim = postcodes.select(F.col("id").alias("delivery_postcode"), "postcode")
    top = (
        per_id.join(dim, "delivery_postcode", "inner")
        .orderBy(F.desc("orders"), F.asc("delivery_postcode"))
        .limit(k)
    )
    w = Window.orderBy(F.desc("orders"), F.asc("delivery_postcode"))
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    last_wins = ranked.groupBy("postcode").agg(
        F.max_by("orders", "rank").alias("orders"),
        F.max_by("units", "rank").alias("units"),
        F.max_by("matches", "rank").alias("matches"),
        F.max("rank").alias("rank"),
    )
    return last_wins.selectExpr(
        f"'{_TOP}' AS metric", "postcode AS key", "CAST(NULL AS BIGINT) AS num", "orders", "units", "matches", "rank"
    )


def _map_of(metric: str) -> Column:
    """Fold the entries of one metric into a map<string, bigint>, keyed by the
    value as text ('null' for NULL) and ordered NULL first, then ages by
    number, other keys by text, top postcodes by rank."""
    return F.expr(
        "map_from_entries(transform(array_sort(collect_list(CASE WHEN metric = "
        f"'{metric}' THEN named_struct('r', rank, 'present', key IS NOT NULL, 'n', num, 'k', key, "
        "'key', coalesce(key, 'null'), 'value', orders) END)), "
        f"e -> named_struct('key', e.key, 'value', e.value))) AS {metric}"
    )


def _scalar(field: str, name: str) -> Column:
    return F.expr(f"CAST(coalesce(max(CASE WHEN metric = '{_TOTAL}' THEN {field} END), 0) AS BIGINT) AS {name}")


def sales_report(orders: DataFrame, postcodes: DataFrame, k: int = 5) -> DataFrame:
    """One row with the eleven report fields, in report order."""
    return report_from_counts(breakdown_counts(orders), postcodes, k)


def report_from_counts(counts: DataFrame, postcodes: DataFrame, k: int = 5) -> DataFrame:
    # Per-postcode rows pass through; the map folds below only pick their
    # own metric.
    entries = counts.unionByName(_top_entries(counts, postcodes, k))
    return entries.agg(*_report_fields()).selectExpr(*_TYPED_FIELDS)


_TYPED_FIELDS = [f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in REPORT_SCHEMA.fields]


def _report_fields() -> list[Column]:
    return [
        _scalar("orders", "full_total"),
        _scalar("units", "total_units"),
        _map_of("type_total"),
        _map_of("delivery_status"),
        _map_of("dispatch_status"),
        _map_of("orders_by_day"),
        _map_of("orders_by_month"),
        _map_of("orders_by_year"),
        _map_of(_TOP),
        _scalar("matches", "bill_match_deliv"),
        _map_of("ages"),
    ]


def possibly_top(states: DataFrame, days: int, k: int) -> DataFrame:
    """The states (num, first, last, orders) that may be among a day's ``k`` greatest:
    ``orders`` of ``num`` on the days from first to last.

    If k numbers have at least b orders on every day, a state below b is never among the
    greatest. Most numbers have few orders, so few states are left to spread over days.
    """
    steady = states.groupBy("num").agg(F.min("orders").alias("least"), F.expr("sum(last - first + 1)").alias("days"))
    best = steady.where(F.col("days") == days).orderBy(F.desc("least")).limit(k)
    bound = best.agg(F.when(F.count("*") == k, F.min("least")).alias("bound"))
    return states.where(F.col("orders") >= F.coalesce(bound.scalar(), F.lit(0)))


def report_history(versions: DataFrame, days: Sequence[dt.date], postcodes: DataFrame, k: int = 5) -> DataFrame:
    """The report as of each of ``days``, from the orders' versions (see
    :func:`shopflow.operators.history.order_versions`).

    A version adds to its groups' counts on the day it becomes valid and takes the
    same away on the day it is replaced. One aggregation sums these changes by
    group and day; a running sum over a group's days, of which there are at most
    ``len(days)``, gives its count on each of them.
    """
    spark, last = versions.sparkSession, len(days)
    numbered = spark.createDataFrame(list(enumerate(sorted(days), 1)), "day int, batch_date date")
    changes = versions.selectExpr(
        "*",
        "explode(array_compact(array(named_struct('at', valid_from, 'sign', 1), "
        "CASE WHEN valid_to IS NOT NULL THEN named_struct('at', valid_to, 'sign', -1) END))) AS c",
    ).selectExpr(
        _group_sets_sql(),
        "c.at AS batch_date",
        "c.sign",
        "c.sign * order_quantity AS units",
        "CASE WHEN delivery_postcode = billing_postcode THEN c.sign ELSE 0 END AS matches",
    )
    sums = [F.sum(c).alias(n) for c, n in (("sign", "orders"), ("units", "units"), ("matches", "matches"))]
    group = ["metric", "key", "num"]
    per_day = changes.groupBy("g.metric", F.expr("nullif(g.key, 'null') AS key"), "g.num", "batch_date").agg(*sums)
    # One row per batch day: a bounded broadcast. Stored orders are valid from day 0.
    per_day = per_day.join(F.broadcast(numbered), "batch_date", "left").withColumn("day", F.coalesce("day", F.lit(0)))
    by_day = Window.partitionBy(*group).orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    states = per_day.select(
        *group,
        *[F.sum(c).over(upto).alias(c) for c in ("orders", "units", "matches")],
        F.greatest("day", F.lit(1)).alias("first"),
        (F.lead("day", 1, last + 1).over(by_day) - 1).alias("last"),
    ).where("orders > 0 AND first <= last")
    each_day = F.explode(F.sequence("first", "last")).alias("day")
    counts = ["orders", "units", "matches"]

    groups = states.where(F.col("metric") != _POSTCODE).select(each_day, *group, *counts)
    groups = groups.withColumn("key", F.expr(_GROUP_KEY_TEXT_SQL)).withColumn("rank", F.lit(None).cast("int"))
    known = states.where(F.col("metric") == _POSTCODE).join(postcodes.withColumnRenamed("id", "num"), "num")
    known = possibly_top(known, last, k)
    busiest = Window.partitionBy("day").orderBy(F.desc("orders"), F.asc("num"))
    top = known.select(each_day, "num", "postcode", *counts).withColumn("rank", F.row_number().over(busiest))
    # Two ranked ids with one text: the lower-ranked count is kept, as in the report.
    top = top.where(F.col("rank") <= k).groupBy("day", F.col("postcode").alias("key")).agg(
        *[F.max_by(c, "rank").alias(c) for c in counts], F.max("rank").alias("rank")
    )
    entries = groups.unionByName(top.withColumn("metric", F.lit(_TOP)), allowMissingColumns=True)
    # Days on which the table is empty have a report too.
    entries = entries.unionByName(numbered.select("day"), allowMissingColumns=True)
    reports = entries.groupBy("day").agg(*_report_fields())
    return reports.join(F.broadcast(numbered), "day").selectExpr("batch_date", *_TYPED_FIELDS)


def counts_to_map(counts: DataFrame, key: str, value: str, name: str = "counts") -> DataFrame:
    """Fold a small (key, value) result into one row holding a
    map<string, bigint>: keys as text, 'null' for a NULL key, empty map for no
    rows. Meant for aggregated results only (one row per key); a text key 'null'
    is added to the NULL key."""
    own = F.when(F.col(key).cast("string") != "null", F.col(key)).alias(key)
    counts = counts.groupBy(own).agg(F.sum(value).alias(value))
    entry = F.struct(
        F.col(key).isNotNull().alias("present"),
        F.col(key).alias("sort_key"),
        F.coalesce(F.col(key).cast("string"), F.lit("null")).alias("key"),
        F.col(value).cast("bigint").alias("value"),
    )
    pairs = F.transform(F.array_sort(F.collect_list(entry)), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    return counts.agg(F.map_from_entries(pairs).alias(name))


def report_entries(report: DataFrame) -> DataFrame:
    """Flatten a report row to (metric, key, value) rows, scalars with a NULL
    key, for comparing reports row by row."""
    scalars = [
        F.struct(F.lit(n).alias("metric"), F.lit(None).cast("string").alias("key"), F.col(n).alias("value"))
        for n in ("full_total", "total_units", "bill_match_deliv")
    ]
    def as_entry(metric: str):
        return lambda e: F.struct(F.lit(metric).alias("metric"), e["key"].alias("key"), e["value"].alias("value"))

    maps = [F.transform(F.map_entries(F.col(m)), as_entry(m)) for m in BREAKDOWNS + [_TOP]]
    flat = F.concat(F.array(*scalars), *maps)
    return report.select(F.explode(flat).alias("e")).select("e.metric", "e.key", "e.value")
