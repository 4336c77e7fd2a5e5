"""Parsing the partner shop's raw CSV lines into typed purchase rows.

Each line is cleaned (a leading byte-order mark, a trailing carriage return
and surrounding blanks dropped), split at commas outside double quotes, and
each field is trimmed and unquoted.  Everything is built-in expressions on
the line column, so parsing runs inside generated code with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The header line of every delivered file, in field order.
HEADER_FIELDS = ["user_id", "signup_time", "purchase_time", "purchase_value", "device_id", "source",
                 "browser", "sex", "age", "ip_address", "class"]
HEADER = ",".join(HEADER_FIELDS)

# A comma outside double quotes: followed by an even number of quotes.
_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$"

TYPED_COLUMNS = ["file_name", "line_no", *HEADER_FIELDS]


def clean_line(line: Column) -> Column:
    """The line without byte-order mark, carriage returns and blanks at its ends, in any order."""
    return F.regexp_replace(line, "^[\ufeff \t]+|[ \t\r]+$", "")


def _unquote(field: Column) -> Column:
    trimmed = F.regexp_replace(field, r"^[ \t]+|[ \t]+$", "")
    quoted = trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) >= 2)
    inner = F.regexp_replace(F.substring(trimmed, 2, 2 ** 30), '"$', "")
    inner = F.regexp_replace(inner, r"^[ \t]+|[ \t]+$", "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(trimmed)


def parse_timestamp(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (or with 'T') as a zone-less timestamp; null unless a real time."""
    part = [F.regexp_extract(text, _TIMESTAMP, i).cast("int") for i in range(1, 7)]
    ok = text.rlike(_TIMESTAMP) & (part[5] < 60)
    return F.when(ok, F.try_make_timestamp_ntz(*part))


def _integer(text: Column, cast: str) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast(cast))


def split_lines(feed: DataFrame) -> DataFrame:
    """Distinct (file_name, line_no) lines that are neither empty nor the header, split into fields."""
    lines = (feed.dropDuplicates(["file_name", "line_no"])
             .withColumn("text", clean_line(F.col("line")))
             .filter((F.col("text") != "") & (F.col("text") != HEADER)))
    fields = F.transform(F.split(F.col("text"), _SPLIT, -1), _unquote)
    return lines.withColumn("fields", fields)


def field(i: int) -> Column:
    """Field ``i`` (0-based); empty text becomes null."""
    v = F.try_element_at(F.col("fields"), F.lit(i + 1))
    return F.when(v != "", v)


def typed_lines(feed: DataFrame) -> DataFrame:
    """Every distinct content line typed, with ``reason`` null for good lines."""
    lines = split_lines(feed)
    raw = {name: field(i) for i, name in enumerate(HEADER_FIELDS)}
    typed = {
        "user_id": _integer(raw["user_id"], "long"),
        "signup_time": parse_timestamp(raw["signup_time"]),
        "purchase_time": parse_timestamp(raw["purchase_time"]),
        "purchase_value": _integer(raw["purchase_value"], "long"),
        "device_id": raw["device_id"], "source": raw["source"], "browser": raw["browser"],
        "sex": raw["sex"],
        "age": _integer(raw["age"], "int"),
        "ip_address": F.when(raw["ip_address"].rlike(_DECIMAL), raw["ip_address"].try_cast("double")),
        "class": F.when(raw["class"].isin("0", "1"), raw["class"].cast("int")),
    }
    rules = [
        ("field_count", F.size("fields") != len(HEADER_FIELDS)),
        ("user_id", typed["user_id"].isNull()),
        ("signup_time", typed["signup_time"].isNull()),
        ("purchase_time", typed["purchase_time"].isNull()),
        ("purchase_value", raw["purchase_value"].isNotNull() & typed["purchase_value"].isNull()),
        ("age", raw["age"].isNotNull() & (typed["age"].isNull() | (typed["age"] < 0))),
        ("ip_address", raw["ip_address"].isNotNull() & typed["ip_address"].isNull()),
        ("class", typed["class"].isNull()),
    ]
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(F.coalesce(broken, F.lit(True)), F.lit(name)).otherwise(reason)
    return lines.select("file_name", "line_no", F.col("line"), *[e.alias(n) for n, e in typed.items()],
                        reason.alias("reason"))


def line_counts(feed: DataFrame) -> DataFrame:
    """Per file: physical lines, distinct positions, repeated, skipped, good and bad lines."""
    typed = typed_lines(feed)
    per_file_lines = feed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_no").alias("positions"))
    per_file_typed = typed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("good"),
        F.count_if(F.col("reason").isNotNull()).alias("bad"))
    return (per_file_lines.join(per_file_typed, "file_name", "left")
            .select("file_name", "lines",
                    (F.col("lines") - F.col("positions")).alias("repeated"),
                    (F.col("positions") - F.coalesce("good", F.lit(0)) - F.coalesce("bad", F.lit(0))).alias("skipped"),
                    F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("bad", F.lit(0)).alias("bad")))
