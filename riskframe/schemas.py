"""Declared schemas of the input and stored tables."""

from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_time", T.TimestampNTZType()),
    T.StructField("purchase_time", T.TimestampNTZType()),
    T.StructField("purchase_value", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("ip_address", T.DoubleType()),
    T.StructField("class", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

IP_RANGES = T.StructType([
    T.StructField("lower_bound_ip_address", T.DoubleType()),
    T.StructField("upper_bound_ip_address", T.DoubleType()),
    T.StructField("country", T.StringType()),
])

PARTNER_FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCORE_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

ENRICHED = T.StructType(list(PURCHASES.fields) + list(IP_RANGES.fields))

PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]
RANGE_COLUMNS = [f.name for f in IP_RANGES.fields]
ENRICHED_COLUMNS = PURCHASE_COLUMNS + RANGE_COLUMNS
