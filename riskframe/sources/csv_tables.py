"""CSV files with a header and a declared schema.

Files are UTF-8, with commas, and double quotes around fields that hold commas,
quotes (doubled) or line breaks.  An empty field is null, ``""`` is empty text.
Each file's header must name the declared columns in their order, in any case;
a file without any text has no records.  A record
with another number of fields, or a value that does not fit its column's type,
is an error that names the file; nothing turns into null in silence.  In files
whose lines end with CR LF, the same pair inside quotes reads as one LF.

Quoted line breaks mean that a file can only be read from its start, so one
task reads each file.  Deliver large tables as many files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The accepted text of each type; the value must fit the type as well.
PATTERNS = {
    T.ByteType: r"[+-]?[0-9]+", T.ShortType: r"[+-]?[0-9]+", T.IntegerType: r"[+-]?[0-9]+", T.LongType: r"[+-]?[0-9]+",
    T.DecimalType: r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)",
    T.FloatType: r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN",
    T.DoubleType: r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN",
    T.BooleanType: r"true|false",
    T.DateType: r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    T.TimestampNTZType: r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}
FORMAT = {"header": "true", "encoding": "UTF-8", "sep": ",", "quote": '"', "escape": '"',
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _typed(name: str, kind: T.DataType, empty: str) -> Column:
    """The column's text as its declared type; text that does not fit raises an error."""
    text = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return F.when(text == empty, F.lit("")).otherwise(text)
    if type(kind) not in PATTERNS:
        raise ValueError(f"column {name}: no CSV form for type {kind.simpleString()}")
    value = F.when(text.rlike(rf"\A(?:{PATTERNS[type(kind)]})\z"), text.try_cast(kind))
    problem = F.concat(F.input_file_name(), F.lit(f": column {name}: '"), text, F.lit(f"' is not a valid {kind.simpleString()}"))
    return (F.when(text.isNull() | (text == empty), F.lit(None).cast(kind)).when(value.isNotNull(), value)
            .otherwise(F.raise_error(problem).cast(kind)))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV file, or a folder of them, with its declared schema."""
    # Spark reads "" as this text.  It is new for each read, so no file can hold it.
    empty = f"empty-{uuid.uuid4().hex}"
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.schema(texts).options(**FORMAT, multiLine="true", mode="FAILFAST", enforceSchema="false",
                                            columnPruning="false", nullValue="", emptyValue=empty).csv(path))
    return raw.select(*[_typed(f.name, f.dataType, empty).alias(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new folder of CSV files that ``read_csv`` reads back unchanged."""
    texts = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    texts.write.options(**FORMAT, nullValue="", emptyValue='""').csv(path)
