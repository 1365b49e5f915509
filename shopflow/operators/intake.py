"""Raw order submissions: CSV lines in, typed order rows out.

Each submission file starts with a header line and carries no order number.
Lines are split and validated with built-in string and regex expressions (no
Python per row). A line that fails a rule goes to quarantine with the first
rule it breaks; good lines get the stored spelling of their product and
status. A line resent in a second file counts once, under its smallest
``line_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.schema import DISPATCH_STATUSES

INTAKE_FIELDS = [
    "product_type",
    "order_date",
    "customer_age",
    "order_quantity",
    "delivery_postcode",
    "billing_postcode",
    "dispatch_status",
]
HEADER_LINE = ",".join(INTAKE_FIELDS)
INTAKE_COLUMNS = ["line_id", *INTAKE_FIELDS]

_DIGITS = "^[0-9]+$"
_TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def product_spellings(orders: DataFrame) -> DataFrame:
    """(label_key, product_type): for each lower-cased stored label, its most
    frequent stored spelling (ties to the greatest text)."""
    counts = orders.groupBy("product_type").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("product_type").isNotNull()
    )
    return counts.groupBy(F.lower("product_type").alias("label_key")).agg(
        F.max_by("product_type", F.struct("n", "product_type")).alias("product_type")
    )


def _field(i: int) -> Column:
    # ``get`` gives NULL past the end of a short line instead of failing.
    return F.get(F.col("_f"), i)


def _timestamp(text: Column) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, _TIMESTAMP, i).cast("int")

    valid_shape = text.rlike(_TIMESTAMP) & (part(6) < 60)
    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(valid_shape, ts)


def _stored_status(text: Column) -> Column:
    """The stored spelling of a dispatch status given in any case, else NULL."""
    out = None
    for status in DISPATCH_STATUSES:
        cond = F.lower(text) == F.lit(status.lower())
        out = F.when(cond, F.lit(status)) if out is None else out.when(cond, F.lit(status))
    return out


def _whole(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(_DIGITS), text.try_cast(type_name))


def classify_lines(lines: DataFrame, spellings: DataFrame) -> DataFrame:
    """Parse every non-header, non-blank line; adds the parsed fields and a
    ``reason`` (NULL for a good line)."""
    trimmed = F.trim(F.col("line"))
    content = lines.where(
        (trimmed != "") & (F.regexp_replace(trimmed, r" *, *", ",") != HEADER_LINE)
    )
    fields = content.withColumn("_f", F.transform(F.split(F.col("line"), ",", -1), lambda s: F.trim(s)))
    parsed = fields.withColumns(
        {
            "_n": F.size("_f"),
            "label_key": F.translate(F.lower(_field(0)), "_", " "),
            "p_order_date": _timestamp(_field(1)),
            "p_customer_age": _whole(_field(2), "int"),
            "p_order_quantity": _whole(_field(3), "int"),
            "p_delivery_postcode": _whole(_field(4), "bigint"),
            "p_billing_postcode": F.when(_field(5) == "", F.lit(None).cast("bigint")).otherwise(
                _whole(_field(5), "bigint")
            ),
            "p_billing_ok": (_field(5) == "") | _field(5).rlike(_DIGITS),
            "p_dispatch_status": _stored_status(_field(6)),
        }
    )
    joined = parsed.join(spellings.withColumnRenamed("product_type", "p_product_type"), "label_key", "left")
    reason = (
        F.when(F.col("_n") != 7, F.lit("field_count"))
        .when(F.col("p_product_type").isNull(), F.lit("product_type"))
        .when(F.col("p_order_date").isNull(), F.lit("order_date"))
        .when(F.col("p_customer_age").isNull(), F.lit("customer_age"))
        .when(F.col("p_order_quantity").isNull() | (F.col("p_order_quantity") == 0), F.lit("order_quantity"))
        .when(F.col("p_delivery_postcode").isNull(), F.lit("delivery_postcode"))
        .when(~F.col("p_billing_ok") | (F.col("p_billing_postcode").isNull() & (_field(5) != "")), F.lit("billing_postcode"))
        .when(F.col("p_dispatch_status").isNull(), F.lit("dispatch_status"))
    )
    return joined.withColumn("reason", reason)


def good_rows(classified: DataFrame) -> DataFrame:
    """Typed rows of the good lines, before de-duplication."""
    return classified.where(F.col("reason").isNull()).select(
        "line_id", *[F.col(f"p_{c}").alias(c) for c in INTAKE_FIELDS]
    )


def bad_lines(classified: DataFrame) -> DataFrame:
    cols = [c for c in ("line_id", "file_name", "line_no", "line") if c in classified.columns]
    return classified.where(F.col("reason").isNotNull()).select(*cols, "reason")


def drop_resent(rows: DataFrame) -> DataFrame:
    """Good rows equal in all seven parsed values count once, under the
    smallest line_id (NULL billing equals NULL billing)."""
    return rows.groupBy(*INTAKE_FIELDS).agg(F.min("line_id").alias("line_id")).select(*INTAKE_COLUMNS)


def conform_intake(lines: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined lines) of raw intake lines."""
    classified = classify_lines(lines, product_spellings(orders))
    return drop_resent(good_rows(classified)), bad_lines(classified)
