"""Counts and breakdowns over the orders table, and the two parameterised
count queries (total orders, orders by period).

Every breakdown is a ``groupBy`` over a low-cardinality key, so Spark's
map-side partial aggregation shrinks each task's output to one row per key
before the shuffle; a hot key (a parcel hub taking a tenth of all orders)
costs nothing extra. Joins to the postcode dimension happen after
aggregation, on one row per postcode id.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.expressions import day_of_month_text, month_text, two_digit_year_text

PERIOD_UNITS = {"day": day_of_month_text, "month": month_text, "year": two_digit_year_text}
GROUP_VALUES = ("true", "false")


def billing_matches(delivery: str = "delivery_postcode", billing: str = "billing_postcode") -> Column:
    """True when both ids are equal; a NULL id never matches."""
    return F.coalesce(F.col(delivery) == F.col(billing), F.lit(False))


DIMENSIONS = ("product_type", "order_year", "order_month", "order_day", "dispatch_status", "delivery_status")


def count_cube(orders: DataFrame) -> DataFrame:
    """Orders, units and matching postcodes for every combination of the report's
    dimensions. ``grouped_by`` names a row's dimensions; the others are NULL.

    The rows are counted once, at the finest grain, and the 64 groupings are summed
    from those counts.
    """
    dimensions = {
        "product_type": F.col("product_type"),
        "order_year": two_digit_year_text("order_date"),
        "order_month": month_text("order_date"),
        "order_day": day_of_month_text("order_date"),
        "dispatch_status": F.col("dispatch_status"),
        "delivery_status": F.col("delivery_status"),
    }
    counts = ["orders", "units", "matching_postcodes"]
    cells = orders.groupBy(*[c.alias(name) for name, c in dimensions.items()]).agg(
        F.count("*").alias("orders"),
        F.sum("order_quantity").alias("units"),
        F.count_if(billing_matches()).alias("matching_postcodes"),
    )
    cube = cells.cube(*dimensions).agg(F.grouping_id().alias("left_out"), *[F.sum(c).alias(c) for c in counts])
    # The first dimension has the highest bit, set where it is left out.
    bits = {name: 1 << i for i, name in enumerate(reversed(dimensions))}
    names = [F.when(F.col("left_out").bitwiseAND(bits[name]) == 0, F.lit(name)) for name in dimensions]
    return cube.select(F.concat_ws(",", *names).alias("grouped_by"), *dimensions, *counts)


def parse_count_request(request: str) -> tuple[dict[str, str | None], list[str]] | None:
    """The filters and the groupings of a request such as
    ``order_month=12&group=product_type,delivery_status``, or None if it is not valid.

    Names are those of :data:`DIMENSIONS` or 'group'. No name is repeated, nor is a
    grouping. Filter values are read as product labels are (see :func:`filter_by_type`).
    """
    filters: dict[str, str | None] = {}
    groups: list[str] = []
    for part in request.split("&") if request else []:
        name, equals, value = part.partition("=")
        if not equals or name in filters or (name == "group" and groups):
            return None
        if name == "group":
            groups = value.split(",")
            if len({*groups} & {*DIMENSIONS}) < len(groups):
                return None
        elif name in DIMENSIONS:
            filters[name] = type_filter_value(value)
        else:
            return None
    return filters, groups


def answer_count_requests(cube: DataFrame, requests: Sequence[str]) -> DataFrame:
    """The answers to custom count requests, from the saved counts of
    :func:`count_cube` alone: orders and units per request and combination of the
    dimensions it groups by. A request without groupings always has one row, and one
    that is not valid a row with valid false and all else NULL."""
    answers = []
    for request in dict.fromkeys(requests):
        parsed = parse_count_request(request)
        valid = [F.lit(request).alias("request"), F.lit(parsed is not None).alias("valid")]
        none = [F.lit(None).cast("string").alias(name) for name in DIMENSIONS]
        if parsed is None:
            counts = [F.lit(None).cast("bigint").alias(name) for name in ("orders", "units")]
            answers.append(cube.sparkSession.range(1).select(*valid, *none, *counts))
            continue
        filters, groups = {name: value for name, value in parsed[0].items() if value is not None}, parsed[1]
        # The saved rows that have just the dimensions asked for.
        rows = cube.where(F.col("grouped_by") == ",".join(d for d in DIMENSIONS if d in filters or d in groups))
        for name, value in filters.items():
            rows = rows.where(F.lower(name) == value)
        sums = [F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in ("orders", "units")]
        shown = [F.col(name) if name in groups else empty for name, empty in zip(DIMENSIONS, none, strict=True)]
        answers.append(rows.groupBy(*groups).agg(*sums).select(*valid, *shown, "orders", "units"))
    return reduce(DataFrame.unionByName, answers)


def parse_group_flag(group) -> bool:
    """The ``group`` argument: absent, a boolean, or exactly 'true'/'false'."""
    if group is None:
        return False
    if isinstance(group, bool):
        return group
    if isinstance(group, str) and group in GROUP_VALUES:
        return group == "true"
    raise ValueError("group must be one of true, false")


def type_filter_value(type_arg: str | None) -> str | None:
    """Normalise the product argument; None means no filter."""
    if type_arg is None:
        return None
    value = type_arg.lower().replace("_", " ")
    return None if value == "all" else value


def filter_by_type(orders: DataFrame, type_arg: str | None) -> DataFrame:
    """Rows of one product: the argument lower-cased with '_' as a space
    equals the lower-cased stored label (no trimming); None or 'all' keeps
    every row. The label is passed as a literal, never spliced into SQL."""
    wanted = type_filter_value(type_arg)
    if wanted is None:
        return orders
    return orders.where(F.lower(F.col("product_type")) == F.lit(wanted))


def dimension_lookup(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join a fact table to a dimension on one key (inner drops facts
    whose id the dimension lacks). Aggregate the fact side first where the
    result needs one row per id: the join then meets one row per id on each
    side, whatever the skew of the facts."""
    return fact.join(dim.withColumnRenamed(dim_key, fact_key), fact_key, how)


def totals(orders: DataFrame, type_arg: str | None = None, group=None) -> DataFrame:
    """Total orders, optionally for one product and optionally per product.

    The product argument is lower-cased with '_' as a space and compared with
    the lower-cased stored label, without trimming; 'all' or None means every
    row. Ungrouped: one row (product_type NULL, total), 0 when nothing
    matches. Grouped: one row per stored spelling among matching rows.
    """
    grouped = parse_group_flag(group)
    rows = filter_by_type(orders, type_arg)
    if grouped:
        return rows.groupBy("product_type").agg(F.count(F.lit(1)).alias("total"))
    return rows.agg(F.lit(None).cast("string").alias("product_type"), F.count(F.lit(1)).alias("total"))


def period_counts(orders: DataFrame, unit) -> DataFrame:
    """Orders per two-digit day of month, month or year, pooled over the other
    date parts and sorted by the period text."""
    if not isinstance(unit, str) or unit not in PERIOD_UNITS:
        raise ValueError("unit must be one of day, month, year")
    period = PERIOD_UNITS[unit](F.col("order_date"))
    return (
        orders.groupBy(period.alias("period"))
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy("period")
    )


def postcode_order_counts(orders: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Orders, units and billing matches per delivery postcode id, with the
    dimension text where known."""
    counts = orders.groupBy("delivery_postcode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_quantity").cast("bigint").alias("units"),
        F.count_if(billing_matches()).alias("billing_matches"),
    )
    known = dimension_lookup(counts, postcodes.select("id", "postcode"), "delivery_postcode", "id", "left")
    return known.select("delivery_postcode", "postcode", "orders", "units", "billing_matches")


def ranked_postcodes(
    orders: DataFrame, postcodes: DataFrame, k: int = 5, by: list[str] | None = None
) -> DataFrame:
    """The ``k`` busiest known delivery postcodes (per ``by`` group if given),
    ranked by count descending then id ascending. Unknown ids are dropped
    before ranking, so they can never take a place in the top ``k``."""
    by = by or []
    counts = orders.groupBy(*by, "delivery_postcode").agg(F.count(F.lit(1)).alias("orders"))
    dim = postcodes.select(F.col("id").alias("delivery_postcode"), "postcode")
    known = counts.join(dim, "delivery_postcode", "inner")
    w = Window.partitionBy(*by).orderBy(F.desc("orders"), F.asc("delivery_postcode"))
    ranked = known.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*by, "rank", "delivery_postcode", "postcode", "orders")


def share_within(df: DataFrame, count_col: str, by: list[str], name: str = "share") -> DataFrame:
    """``count_col`` divided by its total within each ``by`` group. Used on
    already-aggregated (small) results only."""
    w = Window.partitionBy(*by)
    return df.withColumn(name, F.col(count_col) / F.sum(count_col).over(w))
