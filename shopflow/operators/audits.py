"""Data-quality audits of the orders table, the change feed and the postcode
data.

All are aggregations. Where a count of distinct values is needed per group,
it is computed in two levels (group by the value first, then by the group),
so no group's values are ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.expressions import postcode_key
from shopflow.operators.metrics import billing_matches
from shopflow.schema import ORDER_COLUMNS


def duplicate_order_numbers(orders: DataFrame) -> DataFrame:
    """Order numbers stored more than once: copies, distinct versions (all 11
    columns, NULL equal to NULL) and open copies."""
    by_version = (
        orders.repartition("order_number")
        .groupBy(*ORDER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_key = by_version.groupBy("order_number").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(F.col("delivery_date").isNull(), F.col("n")).otherwise(0)).alias("open_copies"),
    )
    return per_key.where(F.col("copies") >= 2).select(
        "order_number",
        F.col("copies").cast("bigint"),
        F.col("versions").cast("bigint"),
        F.col("open_copies").cast("bigint"),
    )


def distinct_order_numbers(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Every non-NULL order-number text, and where it occurs. One shuffle: a
    union of both key columns grouped once."""
    keys = stored.select("order_number", F.lit(True).alias("s"), F.lit(False).alias("c")).unionByName(
        changes.select("order_number", F.lit(False).alias("s"), F.lit(True).alias("c"))
    )
    return (
        keys.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.bool_or("s").alias("in_stored"), F.bool_or("c").alias("in_changes"))
    )


def postcode_live_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Postcodes that are live in one gazetteer export and terminated in the
    other. Within an export a postcode with any live row is live. One shuffle: both
    exports are grouped together, by the postcode without case and spacing."""
    rows = earlier.select("postcode", "status", F.lit(False).alias("later")).unionByName(
        later.select("postcode", "status", F.lit(True).alias("later"))
    )
    # 'live' sorts before 'terminated', so the least status of an export is its own.
    status = lambda when: F.min(F.when(when, F.col("status")))
    return (
        rows.where(F.col("status").isin("live", "terminated"))
        .groupBy(postcode_key("postcode").alias("postcode_key"))
        .agg(status(~F.col("later")).alias("status_before"), status(F.col("later")).alias("status_after"))
        .where("status_before <> status_after")
    )


def change_feed_audit(changes: DataFrame) -> DataFrame:
    """Per change set: rows, redelivered copies, keyless staged rows, distinct
    keys, keys staged more than once, and the staging time span."""
    per_change = changes.groupBy("batch_date", "change_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("order_number", ignorenulls=True).alias("order_number"),
        F.min("staged_at").alias("first_staged"),
        F.max("staged_at").alias("last_staged"),
    )
    per_key = per_change.groupBy("batch_date", "order_number").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("ids"),
        F.min("first_staged").alias("first_staged"),
        F.max("last_staged").alias("last_staged"),
    )
    keyed = F.col("order_number").isNotNull()
    return per_key.groupBy("batch_date").agg(
        F.sum("rows").cast("bigint").alias("change_rows"),
        (F.sum("rows") - F.sum("ids")).cast("bigint").alias("redelivered"),
        F.coalesce(F.sum(F.when(~keyed, F.col("ids"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(keyed).alias("orders"),
        F.count_if(keyed & (F.col("ids") >= 2)).alias("repeated_keys"),
        F.min("first_staged").alias("first_staged"),
        F.max("last_staged").alias("last_staged"),
    )


def billing_mismatch_by_postcode(orders: DataFrame, postcodes: DataFrame) -> DataFrame:
    counts = orders.groupBy("delivery_postcode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(~billing_matches()).alias("mismatched"),
    )
    dim = postcodes.select(F.col("id").alias("delivery_postcode"), "postcode")
    return (
        counts.where(F.col("mismatched") > 0)
        .join(dim, "delivery_postcode", "left")
        .select(
            "delivery_postcode",
            "postcode",
            "orders",
            "mismatched",
            (F.col("mismatched") / F.col("orders")).alias("share"),
        )
    )


def unknown_postcode_orders(orders: DataFrame, postcodes: DataFrame) -> DataFrame:
    counts = orders.groupBy("delivery_postcode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    dim = postcodes.select(F.col("id").alias("delivery_postcode"))
    return counts.join(dim, "delivery_postcode", "left_anti").where(F.col("delivery_postcode").isNotNull())


def postcode_text_conflicts(postcodes: DataFrame) -> DataFrame:
    """Normalised postcode texts held under two or more ids. Keys are counted
    first, and only keys that repeat collect their (few) ids."""
    keyed = postcodes.select("id", "postcode", postcode_key("postcode").alias("postcode_key"))
    repeated = keyed.groupBy("postcode_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    rows = keyed.join(repeated.select("postcode_key"), "postcode_key", "left_semi")
    return rows.groupBy("postcode_key").agg(
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.count(F.lit(1)).alias("n_ids"),
        F.count_distinct("postcode").alias("spellings"),
    )


def feed_status_audit(feed: DataFrame) -> DataFrame:
    status = F.col("status")
    per_text = feed.groupBy("status", "postcode").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("status").agg(
        F.sum("n").cast("bigint").alias("feed_rows"),
        F.count("postcode").alias("distinct_postcodes"),
    ).select(
        "status",
        "feed_rows",
        "distinct_postcodes",
        F.coalesce(status == "live", F.lit(False)).alias("kept"),
        F.coalesce((F.lower(F.trim(status)) == "live") & (status != "live"), F.lit(False)).alias("near_live"),
    )


def live_feed_keys(feed: DataFrame) -> DataFrame:
    """Distinct normalised texts of feed rows whose status is exactly 'live'."""
    return feed.where(F.col("status") == "live").select(postcode_key("postcode").alias("postcode_key")).distinct()


def retired_dimension_postcodes(postcodes: DataFrame, feed: DataFrame) -> DataFrame:
    """Dimension ids whose text matches no live feed row, with the statuses of
    the feed rows it does match (few per text)."""
    feed_keys = feed.select(postcode_key("postcode").alias("postcode_key"), "status")
    per_key = feed_keys.groupBy("postcode_key").agg(
        F.array_sort(F.collect_set("status")).alias("feed_status"),
        F.bool_or(F.coalesce(F.col("status") == "live", F.lit(False))).alias("has_live"),
    )
    dim = postcodes.select("id", "postcode", postcode_key("postcode").alias("postcode_key"))
    joined = dim.join(per_key, "postcode_key", "left")
    return joined.where(~F.coalesce(F.col("has_live"), F.lit(False))).select(
        "id",
        "postcode",
        F.coalesce(F.col("feed_status"), F.array().cast("array<string>")).alias("feed_status"),
    )


def orders_to_retired_postcodes(orders: DataFrame, postcodes: DataFrame, feed: DataFrame) -> DataFrame:
    counts = orders.groupBy("delivery_postcode").agg(
        F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last_order")
    )
    dim = postcodes.select(
        F.col("id").alias("delivery_postcode"), "postcode", postcode_key("postcode").alias("postcode_key")
    )
    retired = dim.join(live_feed_keys(feed), "postcode_key", "left_anti")
    return counts.join(retired, "delivery_postcode", "inner").select(
        "delivery_postcode", "postcode", "orders", "last_order"
    )


def mistyped_order_numbers(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """New order numbers that differ in one character from a stored one of the same
    order date and delivery postcode: (order_number, stored_number).

    Two such numbers are equal once that character is left out, so each number is joined
    by its text without the first, the second ... character, and not compared with all.
    That makes a row of every character, so only orders that share their date and postcode
    with one of the other side are taken that far.
    """
    place = ["order_date", "delivery_postcode"]

    def placed(rows: DataFrame) -> DataFrame:
        return rows.where("order_number <> ''").select("order_number", *place).dropna()

    def shortened(rows: DataFrame, name: str) -> DataFrame:
        left_out = F.explode(F.sequence(F.lit(1), F.length("order_number"))).alias("left_out")
        rest = F.expr("concat(left(order_number, left_out - 1), '_', substr(order_number, left_out + 1))").alias("rest")
        rows = rows.distinct().select("*", left_out)
        return rows.select(F.col("order_number").alias(name), *place, "left_out", rest)

    new = placed(changes).join(stored.select("order_number"), "order_number", "left_anti")
    near = placed(stored).join(new.select(*place), place, "left_semi")
    new = new.join(near.select(*place), place, "left_semi")
    pairs = shortened(new, "order_number").join(shortened(near, "stored_number"), [*place, "left_out", "rest"])
    return pairs.select("order_number", "stored_number").distinct()
