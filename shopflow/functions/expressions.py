"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_id(c: ColumnOrName) -> Column:
    """Decimal value of an order-number text; NULL unless it is all ASCII digits
    (or too large for a 64-bit integer)."""
    c = _c(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def format_order_number(c: ColumnOrName) -> Column:
    """Order id as decimal text, zero-padded to at least eight digits and never
    truncated (``lpad`` would cut a nine-digit key)."""
    c = _c(c)
    return F.when(c.isNotNull(), F.format_string("%08d", c))


def normalize_label(c: ColumnOrName) -> Column:
    """Request-style label: lower-cased with each '_' turned into a space."""
    return F.translate(F.lower(_c(c)), "_", " ")


def postcode_key(c: ColumnOrName) -> Column:
    """Postcode text with all white space removed and letters upper-cased, so
    'qk12 7tr', 'QK127TR' and 'QK12  7TR ' compare equal."""
    return F.upper(F.regexp_replace(_c(c), r"\s+", ""))


def two_digits(n: ColumnOrName) -> Column:
    """A number 0-99 as two-character text ('05'). Periods stay text so that
    '00' sorts before '95', as the reports show them."""
    return F.lpad(_c(n).cast("string"), 2, "0")


def day_of_month_text(c: ColumnOrName) -> Column:
    """'01'..'31'. Integer date parts avoid a per-row formatter and any
    time-zone conversion of the zone-less timestamp."""
    return two_digits(F.dayofmonth(_c(c)))


def month_text(c: ColumnOrName) -> Column:
    return two_digits(F.month(_c(c)))


def two_digit_year_text(c: ColumnOrName) -> Column:
    return two_digits(F.year(_c(c)) % 100)


def add_minutes(ts: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Zone-less timestamp plus a whole number of minutes; stays zone-less."""
    return _c(ts) + F.make_dt_interval(mins=_c(minutes))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """(end - start) in hours, exact to the microsecond before conversion."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(3_600_000_000.0)


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate a zone-less timestamp to its hour without passing through the
    session time zone."""
    t = _c(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def month_start(ts: ColumnOrName) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def timestamp_lit(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz") if value.tzinfo else F.lit(value)


def repeatable_uniform(seed: int | str, salt: str, key: ColumnOrName) -> Column:
    """A number in [0, 1) that depends only on (seed, salt, key): the first
    eight hex digits of md5('<seed>:<salt>:<key>') read as an unsigned integer
    and divided by 2^32. Unlike ``rand(seed)`` it does not depend on how rows
    are partitioned, so reruns and recomputed tasks draw the same value."""
    text = F.concat(F.lit(f"{seed}:{salt}:"), _c(key).cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("bigint") / F.lit(4294967296.0)


def weighted_choice(u: Column, labels: list[str], weights: list[float]) -> Column:
    """First label whose cumulative weight exceeds ``u``."""
    if len(labels) != len(weights):
        raise ValueError("labels and weights differ in length")
    expr = None
    cumulative = 0.0
    for label, weight in zip(labels, weights):
        cumulative = round(cumulative + weight, 12)
        cond = u < F.lit(cumulative)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
