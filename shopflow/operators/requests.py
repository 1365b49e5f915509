"""The logged count requests: validation, answers and volume.

Requests are judged with the rules of the two count queries: the total-orders
query takes a product label (or 'all') and an optional group flag that must
be exactly 'true' or 'false'; the by-period query takes exactly 'day',
'month' or 'year'.

Answering every logged request does not run one query per request. The
orders are aggregated once into a small answer table - counts per product
spelling and per period value, a bounded number of rows whatever the size of
the orders table - and the requests are joined to it on their normalised
arguments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.expressions import (
    day_of_month_text,
    month_text,
    normalize_label,
    two_digit_year_text,
)

ROUTES = ("/total", "/sort")


def validate_requests(requests: DataFrame) -> DataFrame:
    """request_id, valid, reason ('route', 'group', 'period' or NULL) and the
    product filter of valid total requests."""
    route = F.col("route")
    group = F.col("arg_group")
    period = F.col("arg_type")
    reason = (
        F.when(~F.coalesce(route.isin(*ROUTES), F.lit(False)), F.lit("route"))
        .when((route == "/total") & group.isNotNull() & ~group.isin("true", "false"), F.lit("group"))
        .when((route == "/sort") & ~F.coalesce(period.isin("day", "month", "year"), F.lit(False)), F.lit("period"))
    )
    label = normalize_label("arg_type")
    judged = requests.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    type_filter = F.when(
        F.col("valid") & (route == "/total") & label.isNotNull() & (label != "all"), label
    )
    return judged.withColumn("type_filter", type_filter)


def _request_parts() -> Column:
    """The kinds of answers an order counts for, and its key in each."""
    keys = {
        "product": F.col("product_type"),
        "day": day_of_month_text("order_date"),
        "month": month_text("order_date"),
        "year": two_digit_year_text("order_date"),
    }
    return F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in keys.items()]))


def _answer_table(counts: DataFrame, *by: str) -> DataFrame:
    """(kind, filter, result_key, total) for every answer a request can get, from the
    counts (kind, key, total) of :func:`_request_parts`; one such table per value of ``by``.

    kinds: 'count' (ungrouped total, filter = label or NULL for all),
    'group' (per-product rows, filter = label or NULL), 'day'/'month'/'year'
    (period rows).
    """
    none, label = F.lit(None).cast("string"), F.lower("key")
    answer = lambda rows, kind, chosen, key: rows.select(
        *by, kind.alias("kind"), chosen.alias("filter"), key.alias("result_key"), F.col("total").cast("bigint").alias("total")
    )
    products, total = counts.where(F.col("kind") == "product"), F.sum("total").alias("total")
    answers = answer(products, F.lit("group"), none, F.col("key"))
    answers = answers.unionByName(answer(products, F.lit("group"), label, F.col("key")))
    answers = answers.unionByName(answer(products.groupBy(*by).agg(total), F.lit("count"), none, none))
    one = products.groupBy(*by, label.alias("label")).agg(total)
    answers = answers.unionByName(answer(one, F.lit("count"), F.col("label"), none))
    return answers.unionByName(answer(counts.where(F.col("kind") != "product"), F.col("kind"), none, F.col("key")))


def _answered(requests: DataFrame, answers: DataFrame, *by: str) -> DataFrame:
    """The valid ``requests`` with their answers; both have the columns ``by``."""
    judged = validate_requests(requests).where(F.col("valid"))
    kind = (
        F.when(F.col("route") == "/sort", F.col("arg_type"))
        .when(F.col("arg_group") == "true", F.lit("group"))
        .otherwise(F.lit("count"))
    )
    asks = judged.select("request_id", *by, kind.alias("kind"), F.col("type_filter").alias("filter"))
    cond = (asks["kind"] == answers["kind"]) & asks["filter"].eqNullSafe(answers["filter"])
    for column in by:
        cond &= asks[column] == answers[column]
    joined = asks.join(answers, cond, "left")
    # An ungrouped total with an unknown label still answers 0; other misses
    # (grouped or period with no rows) give no rows.
    result = joined.where(answers["total"].isNotNull() | (asks["kind"] == "count"))
    return result.select(
        asks["request_id"],
        answers["result_key"],
        F.coalesce(answers["total"], F.lit(0)).cast("bigint").alias("total"),
    )


def answer_requests(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """request_id, result_key, total for every valid request."""
    parts = orders.select(_request_parts().alias("p"))
    return _answered(requests, _answer_table(parts.groupBy("p.kind", "p.key").agg(F.count("*").alias("total"))))


def answer_requests_as_of(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """The answer each valid request should have got on its own day: from the orders
    placed before that day, as the loads of earlier days had left them.

    ``versions`` are the orders' versions with the batch days between which they were
    valid. Each adds to its counts on the first day it can be seen and takes the same
    away when its successor can. Running sums of these changes give the counts of every
    day, and a request looks up those of its own. There is a row per key and day, which
    grows with the calendar, not with the orders.
    """
    requests = requests.withColumn("asked", F.to_date("requested_at"))
    seen = versions.selectExpr(
        "*", "date_add(greatest(valid_from, CAST(order_date AS DATE)), 1) AS since", "date_add(valid_to, 1) AS until"
    ).where("until IS NULL OR since < until")
    steps = "array_compact(array(named_struct('at', since, 'n', 1), IF(until IS NULL, NULL, named_struct('at', until, 'n', -1))))"
    parts = seen.select(_request_parts().alias("p"), F.expr(steps).alias("steps")).selectExpr("p", "inline(steps)")
    changes = parts.groupBy("p.kind", "p.key", "at").agg(F.sum("n").alias("n"))
    by_day = Window.partitionBy("kind", "key").orderBy("at")
    end = requests.agg(F.date_add(F.max("asked"), 1)).scalar()
    counts = changes.select(
        "kind", "key", "at", F.sum("n").over(by_day).alias("total"), F.coalesce(F.lead("at").over(by_day), end).alias("next")
    ).where("total > 0 AND at < next")
    counts = counts.select("kind", "key", "total", F.explode(F.sequence("at", F.date_sub("next", 1))).alias("asked"))
    # Only days with requests.
    counts = counts.join(requests.select("asked").distinct(), "asked", "left_semi")
    return _answered(requests, _answer_table(counts, "asked"), "asked")


def request_volume(requests: DataFrame) -> DataFrame:
    judged = validate_requests(requests)
    return judged.groupBy(F.to_date("requested_at").alias("request_day"), "route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_distinct("client_ref").alias("clients"),
    )
