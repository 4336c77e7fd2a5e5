"""Input tables with declared schemas: ``<name>.parquet``, or ``<name>.csv`` where there is no Parquet table.

Every reader declares the schema it expects.  The file's own schema (from one
footer, no data scan) is compared with it first, so a missing or mistyped
column fails at once instead of turning into nulls or a silent cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskframe import schemas
from riskframe.sources.csv_tables import read_csv


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


class StoredTableMissingError(FileNotFoundError):
    """A job asked for a stored table that no earlier job has written."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table with a declared schema, failing on a mismatch."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def csv_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` as a CSV file or a folder of CSV files."""
    return f"{data_dir.rstrip('/')}/{name}.csv"


def read_input(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` of a folder, from Parquet if it is there, else from CSV."""
    parquet, csv = table_path(data_dir, name), csv_path(data_dir, name)
    if not exists(spark, parquet) and exists(spark, csv):
        return read_csv(spark, csv, schema)
    return read_declared(spark, parquet, schema)


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "purchases", schemas.PURCHASES)


def read_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ip_ranges", schemas.IP_RANGES)


def read_partner_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "partner_feed", schemas.PARTNER_FEED)


def read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "score_log", schemas.SCORE_LOG)
