"""Personal data: known forms, and unseen identifiers found by their context.

E-mail and IP addresses, payment cards and phone numbers have forms that
patterns match. They also seed a bootstrap: a label before a seed, such as
``phone:`` or ``account no #``, is a lexical pattern, and a pattern that mostly introduces personal data vouches for the other
identifiers it introduces, which in turn vouch for further patterns. Spark scores
this graph of patterns and instances in rounds; identifiers behind patterns of high
confidence are reported as kind ``identifier``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopflow.llm.common import keeps_other_columns, read, stored

KINDS = ("email", "ip", "card", "phone", "identifier")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
TOKEN = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBERED = re.compile(r"[0-9][A-Za-z0-9-]*")
CONTEXT = re.compile(r"\w+|[^\w\s]")
CONTEXT_CHARACTERS, CONTEXT_WORDS, SHORTEST = 48, 2, 5


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all e-mail and IP addresses, card and phone
    numbers, sorted. Time is linear in the text."""
    found, end = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append((start, 0, end))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def other_identifiers(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Tokens of five characters or more with a digit, outside ``known`` spans."""
    found, end, at = [], 0, 0
    latest = 0  # end of the known spans that start before the token
    for m in NUMBERED.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in TOKEN:
            start -= 1
        end = m.end()
        while at < len(known) and known[at][0] < end:
            latest = max(latest, known[at][2])
            at += 1
        if end - start >= SHORTEST and latest <= start:
            found.append((start, 4, end))
    return found


def _mentions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The spans of each text, with a hash of the value and its context."""
    for frame in frames:
        out = []
        for text in frame["text"].fillna(""):
            known = known_forms(text)
            out.append(
                [
                    {
                        "start": start,
                        "kind": kind,
                        "end": end,
                        "value": xxh64_intdigest(text[start:end].lower().encode("utf-8", "surrogatepass")) >> 1,
                        "context": " ".join(
                            CONTEXT.findall(text[max(0, start - CONTEXT_CHARACTERS) : start].lower())[-CONTEXT_WORDS:]
                        ),
                    }
                    for start, kind, end in [*known, *other_identifiers(text, known)]
                ]
            )
        yield frame.drop(columns="text").assign(mentions=out)


def trusted_contexts(mentions: DataFrame, rounds: int | None, least_seeds: int, least_confidence: float) -> DataFrame:
    """(context, confidence) of the contexts that introduce personal data.

    A context's confidence is the mean confidence of its distinct values, with
    one doubtful value added; a known form has confidence 1 and any other value
    that of its best context. Contexts need ``least_seeds`` values of at least
    ``least_confidence``: known forms in the first round, later also values that
    trusted contexts introduce. Rounds go on until one adds no such context, but for at
    most ``rounds`` if given. Others vouch for nothing, nor do those that end in a word:
    running text leads to all kinds of words, while a colon, equals or number sign marks
    a label.
    """
    edges = mentions.where("context RLIKE '[:=#]$'").groupBy("context", "value").agg(F.min("kind").alias("kind"))
    edges = stored(edges.selectExpr("context", "value", "kind < 4 AS seed"), "identifier-graph")
    values, trusted = None, -1
    for _ in count() if rounds is None else range(rounds):
        known = edges.withColumn("trust", F.col("seed").cast("double"))
        if values is not None:
            known = edges.join(values, "value", "left").withColumn(
                "trust", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("confidence", F.lit(0.0)))
            )
        contexts = known.groupBy("context").agg(
            (F.sum("trust") / (F.count("*") + 1)).alias("confidence"), F.count_if(F.col("trust") >= least_confidence).alias("support")
        )
        contexts = stored(contexts.where(F.col("support") >= least_seeds).drop("support"), "identifier-contexts")
        before, trusted = trusted, contexts.where(F.col("confidence") >= least_confidence).count()
        if trusted <= before:
            break
        values = edges.where("NOT seed").join(contexts, "context").groupBy("value").agg(F.max("confidence").alias("confidence"))
        values = stored(values, "identifier-values")
    return contexts.where(F.col("confidence") >= least_confidence)


@keeps_other_columns("text", adds="found")
def personal_data(
    docs: DataFrame, rounds: int | None = None, least_seeds: int = 5, least_confidence: float = 0.8
) -> DataFrame:
    """``docs`` with ``found``, an array of (start, kind, end) by start and kind
    number (its place in KINDS), in place of text. Null texts count as empty; rows
    and repeats stay. Positions are code points, ends exclusive."""
    columns = [c for c in docs.columns if c != "text"]
    mention = "array<struct<start:int,kind:int,end:int,value:long,context:string>>"
    schema = docs.select(*columns, F.lit(0).cast("long").alias("_row"), F.lit(None).cast(mention).alias("mentions")).schema
    rows = docs.select(*columns, F.monotonically_increasing_id().alias("_row"), "text")
    rows = stored(rows.mapInPandas(_mentions, schema), "identifier-mentions")
    mentions = rows.select("_row", F.explode("mentions").alias("m")).select("_row", "m.*")
    contexts = trusted_contexts(mentions, rounds, least_seeds, least_confidence)
    more = mentions.where("kind = 4").join(contexts, "context").groupBy("_row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    known = F.transform(F.filter("mentions", lambda m: m["kind"] < 4), lambda m: F.struct(m["start"], m["kind"], m["end"]))
    rows = rows.join(stored(more, "identifiers"), "_row", "left")
    return rows.select(*columns, F.array_sort(F.when(F.col("more").isNull(), known).otherwise(F.concat(known, "more"))).alias("found"))


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the known forms, the SHA-256
    of their spans as text (kind:start:end, comma-joined), and all spans."""
    found = personal_data(read(spark, folder, "documents", "doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    as_text = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
    count = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select(
        "doc_id",
        *(count(k) for k in range(4)),
        F.sha2(as_text(F.filter("found", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        as_text("found").alias("spans"),
    )
