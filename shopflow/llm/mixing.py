"""Mixing sources to target weights on a low-discrepancy schedule.

The mix is a row of slots of equal word counts. Slot numbers, read with their
bits reversed, are the van der Corput points of the unit interval; each source
owns the points in its share of the interval, so its slots lie evenly through the
whole mix and every stretch of the mix has the target weights. A source's
documents are shuffled and laid end to end, as often as its target asks, and cut
into blocks of a slot's size; its n-th block goes to its n-th slot.

All of it is column expressions, joins and windows. Running totals are summed in
two levels, over buckets of the shuffled order and within each bucket, so no task
gets all rows of a large source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import read, stored

WORD = r"[^\x20\x09-\x0D]+"
SLOT_WORDS = 1024
ORDER_BITS = 63


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A key that joins null with null, sorted by code point with null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def running_total(
    rows: DataFrame, value: str, order: str, bits: int, count: int, per_key: DataFrame | None = None
) -> DataFrame:
    """``rows`` with ``before``, the sum of ``value`` over the rows of the same
    key that come earlier by ``order`` (a number of ``bits`` bits), ``row``, unique
    within a key, and the columns of ``per_key``, which has a row for each key.
    Buckets of the order hold about the square root of ``count`` rows each."""
    bucket_bits = min(bits, math.ceil(math.log2(max(count, 2)) / 2))
    rows = stored(rows.withColumn("bucket", F.shiftright(order, bits - bucket_bits)), "mix-rows")
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("key", "bucket").agg(F.sum(value).alias("words"))
    sums = sums.select("key", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    if per_key is not None:
        sums = sums.join(per_key, "key")
    inside = Window.partitionBy("key", "bucket").orderBy(order, value)
    rows = rows.join(sums, ["key", "bucket"])
    return rows.select(
        *[c for c in rows.columns if c not in ("bucket", "base")],
        (F.col("base") + F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(value)).alias("before"),
        (F.shiftleft(F.col("bucket").cast("long"), 32) + F.row_number().over(inside)).alias("row"),
    )


def source_targets(sources: DataFrame, total: float, most_repeats: int) -> DataFrame:
    """Add each source's target to (key, source_size, weight).

    Targets share ``total`` words by weight. A target stops at ``most_repeats``
    times the source's size and the excess is shared again among the others:
    all end at the lesser of their limit and one common level times their weight.
    """
    limits = sources.withColumn("limit", (most_repeats * F.col("source_size")).cast("double"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    capped = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.lit(float(total)) - capped) / open_weight
    levels = limits.withColumn("level", level).withColumn("level", F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level")))
    share = F.max("level").over(Window.partitionBy()) * F.col("weight")
    return levels.withColumn("target", F.least("limit", F.coalesce(share, "limit"))).drop("limit", "level")


def _slots(targets: DataFrame, total: float, bits: int) -> DataFrame:
    """(key, slot) for the 2 ** bits slots of the mix."""
    size = 1 << bits
    upto = F.sum("target").over(Window.orderBy("key"))
    edge = lambda c: F.least(F.ceil(c / total * size), F.lit(size)).cast("long")
    ranges = targets.select("key", edge(upto - F.col("target")).alias("low"), edge(upto).alias("high")).where("low < high")
    chunks = ranges.select("key", "high", F.explode(F.expr("sequence(low, high - 1, 4096)")).alias("low")).repartition("key", "low")
    points = chunks.select("key", F.explode(F.expr("sequence(low, least(low + 4096, high) - 1)")).alias("point"))
    return points.select("key", F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long").alias("slot"))


def schedule(targets: DataFrame, total: float, bits: int, block: int) -> DataFrame:
    """(key, block, slot): where in the mix each block of ``block`` words of each source
    goes. A source's n-th block goes to its n-th slot. Blocks beyond its last slot, one
    or two by rounding, close the mix."""
    points = _slots(targets, total, bits).withColumn("one", F.lit(1))
    slots = stored(running_total(points, "one", "slot", bits, 1 << bits).selectExpr("key", "before AS block", "slot"), "mix-slots")
    owned = targets.join(slots.groupBy("key").agg(F.count("*").alias("owned")), "key", "left")
    blocks = F.ceil(F.round("target") / block)
    missing = owned.select("key", F.coalesce("owned", F.lit(0)).alias("owned"), blocks.alias("blocks")).where("owned < blocks")
    closing = missing.selectExpr("key", "explode(sequence(owned, blocks - 1)) AS block", f"{1 << bits} AS slot")
    return slots.unionByName(closing)


def mix(docs: DataFrame, weights: DataFrame, factor: float = 1.5, most_repeats: int = 2, slot_words: int = SLOT_WORDS) -> DataFrame:
    """Mix documents (doc_id, source, text) by source to ``weights``
    (source, weight > 0), ``factor`` times all their words long.

    Returns a row for each piece of a document that a scheduled block takes: doc_id,
    source_size, target, size, content (hashes of id, source and text), row (tells
    equal rows of a source apart), round (how often the source had been used up
    before), block of the source, words of the piece, and slot, the block's place in the
    mix. A document of which nothing is taken in a round has one row with 0 words and no
    slot. Only where a source's target ends is a document cut; it gives its first words.

    The order depends on contents alone, so reruns agree. Null and empty texts have
    no words and are never taken; a null source is a source; sources without a
    weight are left out; an empty table gives no rows.
    """
    sized = docs.select(
        "doc_id",
        _source_key(F.col("source")).alias("key"),
        word_count(F.col("text")).alias("size"),
        _content().alias("content"),
        F.shiftrightunsigned(F.xxhash64(_content(), F.lit("shuffle")), 64 - ORDER_BITS).alias("order"),
    )
    sized = stored(sized, "mix-sizes")
    words, count = sized.agg(F.sum("size"), F.count("*")).first()
    total = factor * (words or 0)
    bits = max(0, math.ceil(math.log2(max(total, 1) / slot_words)))
    block = math.ceil(max(total, 1) / (1 << bits))

    sources = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    weights = weights.select(_source_key(F.col("source")).alias("key"), F.col("weight").cast("double"))
    targets = stored(source_targets(sources.join(weights, "key"), total, most_repeats), "mix-targets")
    slots = schedule(targets, max(total, 1), bits, block)

    placed = running_total(sized, "size", "order", ORDER_BITS, count, targets.drop("weight"))
    rounds = placed.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
    rounds = rounds.withColumn("start", F.col("round") * F.col("source_size") + F.col("before"))
    rounds = rounds.withColumn("end", F.least(F.col("start") + F.col("size"), F.round("target").cast("long")))
    pieces = rounds.withColumn("block", F.expr(f"explode_outer(IF(start < end, sequence(start DIV {block}, (end - 1) DIV {block}), NULL))"))
    mixed = stored(pieces, "mix-pieces").join(slots, ["key", "block"], "left")
    taken = F.expr(f"least(end, (block + 1) * {block}) - greatest(start, block * {block})")
    taken = F.when(F.col("slot").isNull(), 0).otherwise(taken).alias("words")
    return mixed.select("doc_id", "key", "row", "content", "size", "source_size", "target", "round", "block", taken, "slot")


def _content() -> Column:
    """Tells different documents apart, by 96 bits."""
    columns = ("doc_id", "source", "text")
    return F.struct(F.xxhash64(*columns).alias("a"), F.hash(*columns).alias("b"))


def repeating_weights(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Weigh the sources of ``docs``, by code point with null last, by
    ``weights`` in turn."""
    names = docs.select("source").distinct()
    number = F.row_number().over(Window.orderBy(_source_key(F.col("source")))) - 1
    return names.select("source", F.get(F.array(*map(F.lit, weights)), number % len(weights)).alias("weight"))


def mixed_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them, in its order: a document taken twice
    stands twice, where its first block is, and one cut at the end of its source's target
    holds the words taken, joined by spaces. Columns stay, whatever their names; n_chars,
    if there, follows the text."""
    pieces = mix(docs, weights, **options).where("words > 0")
    taken = pieces.groupBy("content", "row", "size", "round", "key").agg(
        F.sum("words").alias("words"), F.min_by("slot", "block").alias("slot")
    )
    copies = docs.select(_content().alias("content"), F.struct("*").alias("doc")).dropDuplicates(["content"])
    text = F.col("doc.text")
    cut = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), F.col("words").cast("int")), " ")
    mixed = copies.join(taken, "content").orderBy("slot", "round", "key", "row")
    mixed = mixed.withColumn("new_text", F.when(F.col("words") < F.col("size"), cut).otherwise(text))
    new = {"text": F.col("new_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("new_text").cast(docs.schema["n_chars"].dataType)
    return mixed.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes, summed over
    the blocks that hold them, and the slot of the first one."""
    docs = read(spark, folder, "documents", "doc_id", "source", "text")
    pieces = mix(docs, repeating_weights(docs))
    own = ["key", "row", "doc_id", "size", "source_size", "target"]
    first = F.min_by("slot", F.struct("round", "block")).alias("first_slot")
    return pieces.groupBy(*own).agg(F.sum("words").alias("taken"), first).drop("key", "row")
