"""The orders table: its eleven columns, their order and their types.

Every job that reads or writes orders projects onto this schema by name, so a
change set with extra bookkeeping columns (ids, load dates) conforms to the
stored table without relying on column positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("customer_age", T.IntegerType()),
        T.StructField("order_quantity", T.IntegerType()),
        T.StructField("delivery_postcode", T.LongType()),
        T.StructField("billing_postcode", T.LongType()),
        T.StructField("dispatch_status", T.StringType()),
        T.StructField("dispatch_date", T.TimestampNTZType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("delivery_date", T.TimestampNTZType()),
    ]
)

ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("staged_at", T.TimestampNTZType()),
        *ORDER_SCHEMA.fields,
    ]
)

INTAKE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("route", T.StringType()),
        T.StructField("arg_type", T.StringType()),
        T.StructField("arg_group", T.StringType()),
        T.StructField("client_ref", T.StringType()),
    ]
)

POSTCODE_IDS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("postcode", T.StringType())]
)

POSTCODE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("postcode", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("easting", T.LongType()),
        T.StructField("northing", T.LongType()),
        T.StructField("positional_quality", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("district", T.StringType()),
    ]
)

# Status vocabularies of the order lifecycle.
DISPATCH_STATUSES = ["Order Received", "Order Confirmed", "Dispatched"]
DELIVERY_STATUSES = ["In Transit", "Delivered", "Unsuccessful"]

REPORT_MAP = T.MapType(T.StringType(), T.LongType())
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("full_total", T.LongType()),
        T.StructField("total_units", T.LongType()),
        T.StructField("type_total", REPORT_MAP),
        T.StructField("delivery_status", REPORT_MAP),
        T.StructField("dispatch_status", REPORT_MAP),
        T.StructField("orders_by_day", REPORT_MAP),
        T.StructField("orders_by_month", REPORT_MAP),
        T.StructField("orders_by_year", REPORT_MAP),
        T.StructField("top_postcodes", REPORT_MAP),
        T.StructField("bill_match_deliv", T.LongType()),
        T.StructField("ages", REPORT_MAP),
    ]
)


def conform(df: DataFrame, schema: T.StructType = ORDER_SCHEMA) -> DataFrame:
    """Project ``df`` onto ``schema``: columns matched by name, emitted in schema
    order and cast to the schema's types. Other columns are dropped."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def order_struct(prefix: str | None = None) -> Column:
    """All eleven order columns packed in one struct, for carrying a whole row
    through an aggregate such as ``max`` or ``max_by``."""
    cols = [F.col(f"{prefix}.{c}" if prefix else c).alias(c) for c in ORDER_COLUMNS]
    return F.struct(*cols)
