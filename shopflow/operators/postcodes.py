"""Postcodes beyond their ids: keeping the id dimension up to date and
reporting deliveries by district."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.expressions import postcode_key
from shopflow.operators.keys import with_global_index
from shopflow.operators.places import nearest_places


def with_new_postcodes(dimension: DataFrame, live: DataFrame) -> DataFrame:
    """``dimension`` (id, postcode) plus the ``live`` postcodes it lacks.

    Postcodes that differ in white space or case are the same; the least text is
    taken. New ids follow the greatest one without gaps, in postcode order. Rows
    already there stay, also when their postcode is no longer live, so adding the
    same postcodes again changes nothing.
    """
    texts = live.where("postcode IS NOT NULL").groupBy(postcode_key("postcode").alias("key"))
    known = dimension.select(postcode_key("postcode").alias("key"))
    new = texts.agg(F.min("postcode").alias("postcode")).join(known, "key", "left_anti")
    greatest = dimension.agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")).first()["id"]
    added = with_global_index(new, ["key"]).select((F.col("idx") + greatest + 1).cast("long").alias("id"), "postcode")
    return dimension.select("id", "postcode").unionByName(added)


def district_deliveries(orders: DataFrame, postcodes: DataFrame, feed: DataFrame) -> DataFrame:
    """Orders and delivery outcomes per district (country, district).

    Orders are counted per postcode id first, so the joins that lead from the id to
    its text and on to the gazetteer's district see one row per id. Orders whose
    postcode is in neither form one row without a district. Where gazetteer rows
    of one postcode disagree, the least (country, district) counts.
    """
    outcomes = {"in_transit": "In Transit", "delivered": "Delivered", "unsuccessful": "Unsuccessful"}
    status = F.col("delivery_status")
    per_id = orders.groupBy(F.col("delivery_postcode").alias("id")).agg(
        F.count("*").alias("orders"), *[F.count_if(status == text).alias(name) for name, text in outcomes.items()]
    )
    areas = feed.groupBy(postcode_key("postcode").alias("key")).agg(F.min(F.struct("country", "district")).alias("area"))
    placed = postcodes.select("id", postcode_key("postcode").alias("key")).join(areas, "key").select("id", "area")
    counts = per_id.join(placed, "id", "left").groupBy("area.country", "area.district").agg(
        *[F.sum(c).alias(c) for c in ("orders", *outcomes)]
    )
    return counts.withColumn("failure_rate", F.try_divide("unsuccessful", F.col("delivered") + F.col("unsuccessful")))


def nearest_live_postcodes(feed: DataFrame, folder: str) -> DataFrame:
    """For each terminated postcode of a gazetteer export the nearest live one:
    (postcode_key, nearest_key, distance_m), the last two null if none is live.

    A postcode, without case and spacing, is live if any of its rows is; it lies at the
    least (easting, northing) of its rows. ``folder`` is a new one for intermediate tables.
    """
    known = F.min(F.when(F.col("status").isin("live", "terminated"), F.col("status")))  # 'live' is the lesser
    keys = feed.groupBy(postcode_key("postcode").alias("key")).agg(
        known.alias("status"), F.min(F.struct("easting", "northing")).alias("place")
    ).select("key", "status", F.col("place.easting").alias("x"), F.col("place.northing").alias("y"))
    ended = keys.where("status = 'terminated'")
    found = nearest_places(ended, keys.where("status = 'live'"), folder).withColumnRenamed("key", "nearest_key")
    return ended.join(found, ["x", "y"], "left").selectExpr("key AS postcode_key", "nearest_key", "distance AS distance_m")
