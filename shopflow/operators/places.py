"""The nearest of many places to each of many others, however dense or far apart.

Places lie on a grid whose cells fall into sixteen smaller ones, and those again. For
each query, cells that may hold its nearest place are followed from large to small: a
cell is left once its nearest corner is farther away than the farthest one of another.
A crowded cell is therefore split until few places are left to compare, and an empty
region costs nothing. Each step is a join on the cell's number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SMALLEST = 64  # metres; a cell of this size holds at most 4,096 different places
PARTS = 4  # a cell's side is split in so many


def _square(length: str) -> Column:
    return F.expr(length) * F.expr(length)


def _cells(places: DataFrame, sizes: list[int]) -> DataFrame:
    """(size, cx, cy, x0, x1, y0, y1): the cells that hold places, and the bounds of those."""
    sized = places.select("x", "y", F.explode(F.array(*[F.lit(s).cast("long") for s in sizes])).alias("size"))
    return sized.groupBy("size", F.expr("floor(x / size) AS cx"), F.expr("floor(y / size) AS cy")).agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")
    )


def nearest_places(queries: DataFrame, places: DataFrame, folder: str) -> DataFrame:
    """(x, y, key, distance) for each different (x, y) of ``queries``: the nearest of
    ``places`` (x, y, key) in a straight line, of equally near ones the least key. Whole
    coordinates. No row for queries without coordinates, or if there are no places.
    Different places and their cells are written to ``folder`` for the steps to read."""
    spark = places.sparkSession
    places.where("x IS NOT NULL AND y IS NOT NULL").groupBy("x", "y").agg(F.min("key").alias("key")).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    bounds = places.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    asked = queries.select(F.col("x").cast("long").alias("x"), F.col("y").cast("long").alias("y")).dropna().distinct()
    if bounds[0] is None:
        return asked.selectExpr("x", "y", "CAST(NULL AS STRING) AS key", "CAST(NULL AS DOUBLE) AS distance").limit(0)
    size, sizes = SMALLEST, []
    while size < max(bounds[1] - bounds[0], bounds[3] - bounds[2]):
        sizes.append(size)
        size *= PARTS
    _cells(places, sizes or [SMALLEST]).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    # All places lie in four cells of the greatest size at most.
    x0, x1, y0, y1 = (b // size for b in bounds)
    top = [F.struct(F.lit(cx).alias("cx"), F.lit(cy).alias("cy")) for cx in range(x0, x1 + 1) for cy in range(y0, y1 + 1)]
    near = asked.select("x", "y", F.explode(F.array(*top)).alias("c")).selectExpr("x", "y", "CAST(c.cx AS BIGINT) AS cx", "CAST(c.cy AS BIGINT) AS cy")
    closest = _square("greatest(x0 - x, 0, x - x1)") + _square("greatest(y0 - y, 0, y - y1)")
    farthest = _square("greatest(abs(x - x0), abs(x - x1))") + _square("greatest(abs(y - y0), abs(y - y1))")
    for size in reversed(sizes):
        parts = cells.where(f"size = {size}").selectExpr(
            f"floor(cx / {PARTS}) AS px", f"floor(cy / {PARTS}) AS py", "cx", "cy", "x0", "x1", "y0", "y1"
        )
        found = near.withColumnsRenamed({"cx": "px", "cy": "py"}).join(parts, ["px", "py"])
        found = found.select("x", "y", "cx", "cy", closest.alias("closest"), farthest.alias("farthest"))
        least = F.min("farthest").over(Window.partitionBy("x", "y"))
        near = found.withColumn("least", least).where("closest <= least").select("x", "y", "cx", "cy")
    size = sizes[0] if sizes else SMALLEST
    own = places.selectExpr(f"floor(x / {size}) AS cx", f"floor(y / {size}) AS cy", "x AS px", "y AS py", "key")
    distance = (_square("x - px") + _square("y - py")).alias("square")
    best = near.join(own, ["cx", "cy"]).groupBy("x", "y").agg(F.min(F.struct(distance, "key")).alias("best"))
    return best.select("x", "y", "best.key", F.sqrt("best.square").alias("distance"))

