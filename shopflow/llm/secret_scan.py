"""Secret scans over every stored version of a text, each text scanned once.

Texts are addressed by their content (SHA-256), so a text that stands under many
paths or in many versions is one blob. A ledger table records which blob was
scanned with which version of which rule and what was found; a scan reads only
pairs the ledger lacks, and findings are joined back to all rows that hold the
blob. Changing a rule means raising its version; only that rule runs again.

All of it is column expressions. Spans are found without positions from the
regular-expression functions: the pieces between matches and the matches
themselves alternate, so running sums of their lengths give every start.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import keeps_other_columns, read, stored
from shopflow.sources.store import new_run_dir, path_exists


class Rule(NamedTuple):
    """A match counts if ``group`` of it has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        shortest=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", group=0, shortest=20),
    Rule("hex", r"[0-9a-f]{24,}", group=0, shortest=24),
)
SPANS = "array<struct<start:int,end:int>>"
LEDGER = f"blob string, rule string, spans {SPANS}"


def _pieces(text: Column, rule: Rule) -> Column:
    """Lengths of the gap before each match, of the match and of the part of it
    that holds the secret; null without a match."""
    lengths = lambda group: F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)), F.length)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    zipped = F.arrays_zip(gaps.alias("gap"), lengths(0).alias("match"), lengths(rule.group).alias("secret"))
    return F.when(text.rlike(rule.pattern), zipped)


def _scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for (blob, text, missing: the keys of the rules to run)."""
    pieces = F.explode(
        F.array(
            *(
                F.struct(F.lit(r.key).alias("rule"), F.lit(r.shortest).alias("shortest"), _pieces(F.col("text"), r).alias("pieces"))
                for r in rules
            )
        )
    )
    rows = blobs.select("blob", "missing", pieces.alias("r")).where("array_contains(missing, r.rule)")
    rows = rows.select("blob", "r.rule", "r.shortest", F.posexplode_outer("r.pieces").alias("i", "p"))
    end = F.sum(F.expr("p.gap + p.match")).over(Window.partitionBy("blob", "rule").orderBy("i")).cast("int")
    span = F.struct((F.col("end") - F.col("p.match")).alias("start"), "end")
    return (
        rows.withColumn("end", end)
        .groupBy("blob", "rule")
        .agg(F.array_sort(F.collect_list(F.when(F.expr("p.secret >= shortest"), span))).alias("spans"))
    )


def scan_texts(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the texts (text, blob: its SHA-256) that the ledger folder lacks and
    record them there. Returns (blob, found) for all blobs of the ledger with
    findings, found being an array of (start, end, kind) by start and then rule
    order. The ledger is created if missing; a run that stops leaves it as it was."""
    spark, keys = texts.sparkSession, F.array(*(F.lit(r.key) for r in rules))
    if path_exists(spark, ledger):
        seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        missing = texts.select("blob").distinct().join(seen, "blob", "left")
        missing = missing.select("blob", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))).alias("missing"))
        unseen = texts.join(stored(missing.where(F.size("missing") > 0), "secret-blobs"), "blob")
    else:
        unseen = texts.withColumn("missing", keys)
    blobs = unseen.groupBy("blob").agg(F.any_value("text").alias("text"), F.any_value("missing").alias("missing"))
    _scan(blobs, rules).write.mode("append").parquet(ledger)

    order = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.key), F.lit(i))))
    hits = (
        spark.read.schema(LEDGER)
        .parquet(ledger)
        .where(F.size("spans") > 0)
        .select("blob", order[F.col("rule")].alias("rank"), F.explode("spans").alias("s"))
        .where("rank IS NOT NULL")
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct("s.start", "rank", "s.end"))).alias("hits"))
    )
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    found = F.transform("hits", lambda h: F.struct(h["start"], h["end"], F.get(kinds, h["rank"]).alias("kind")))
    return stored(hits.select("blob", found.alias("found")), "secret-findings")


def _addressed(versions: DataFrame) -> DataFrame:
    return versions.withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256))


@keeps_other_columns("text", adds="found")
def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All rows of ``versions`` (text and any other columns)
    with ``found`` in place of text, see :func:`scan_texts`. A null text counts as
    empty. Repeated rows stay."""
    texts = _addressed(versions)
    hits = scan_texts(texts.select("blob", F.coalesce("text", F.lit("")).alias("text")), ledger, rules)
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    rows = stored(texts.drop("text"), "secret-paths").join(hits, "blob", "left")
    return rows.withColumn("found", F.coalesce("found", none)).drop("blob")


@keeps_other_columns("text", adds="text")
def mask_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with all secrets in text masked; null texts stay null. Only
    texts that match a rule's pattern meet the findings."""
    texts = _addressed(versions)
    hits = scan_texts(texts.select("blob", F.coalesce("text", F.lit("")).alias("text")), ledger, rules)
    suspect = F.coalesce(F.col("text").rlike("|".join(f"(?:{r.pattern})" for r in rules)), F.lit(False))
    text = F.when(F.col("found").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("found")))
    suspects = texts.where(suspect).join(hits, "blob", "left").withColumn("text", text)
    return suspects.select(versions.columns).unionByName(versions.where(~suspect))


def masked(text: Column, found: Column, mask: str = "[secret]") -> Column:
    """``text`` with each found span, overlapping ones together, replaced."""
    state = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(
        found,
        state,
        lambda a, s: F.when(s["end"] <= a["at"], a)
        .when(s["start"] < a["at"], F.struct(a["out"].alias("out"), s["end"].alias("at")))
        .otherwise(
            F.struct(
                F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mask)).alias("out"),
                s["end"].alias("at"),
            )
        ),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, the spans as text
    (kind:start:end, comma-joined) and the SHA-256 of that text."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    found = scan_versions(docs, new_run_dir(spark, "secret-ledger"))
    spans = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(r.kind) for r in RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
