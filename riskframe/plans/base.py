"""Shared inputs of the jobs: typed tables, the enriched rows and the feature rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.features import extract_features
from riskframe.operators.range_join import RangePlan, plan_range_join, range_join
from riskframe.schemas import ENRICHED_COLUMNS
from riskframe.sources.store import TableStore, input_signature
from riskframe.sources.tables import csv_path, exists, read_ip_ranges, read_purchases, table_path

# A step whose rows or layout change gets a new name here, so that tables it stored before are not read.
ENRICHED_TABLE = "enriched-by-month"
FEATURES_TABLE = "features"


def store_for(spark: SparkSession, data_dir: str) -> TableStore:
    """The stored tables derived from the current contents of ``data_dir``."""
    inputs = [path(data_dir, name) for name in ("purchases", "ip_ranges") for path in (table_path, csv_path)]
    sig = input_signature(spark, [path for path in inputs if exists(spark, path)])
    return TableStore(spark, data_dir, namespace=sig)


def range_plan(spark: SparkSession, data_dir: str) -> RangePlan:
    ranges = read_ip_ranges(spark, data_dir)
    return plan_range_join(ranges, "lower_bound_ip_address", "upper_bound_ip_address")


def country_number(spark: SparkSession, data_dir: str) -> int:
    """How many countries the range table names.  They stay few however many ranges there are."""
    return read_ip_ranges(spark, data_dir).select("country").distinct().count()


def enriched_rows(spark: SparkSession, data_dir: str, plan: RangePlan | None = None) -> DataFrame:
    """Purchases left-joined to every inclusive address range they fall in."""
    ranges = read_ip_ranges(spark, data_dir)
    if plan is None:
        plan = plan_range_join(ranges, "lower_bound_ip_address", "upper_bound_ip_address")
    return range_join(read_purchases(spark, data_dir), ranges, "ip_address",
                      "lower_bound_ip_address", "upper_bound_ip_address", plan=plan)


def store_enriched(spark: SparkSession, data_dir: str) -> str:
    """Join purchases to ranges and store the result as a new run; returns its path.

    The table is partitioned by month of purchase.  Rows meet by month before
    they are written, as every task would otherwise leave a file in each month;
    Spark splits large months over many tasks.
    """
    rows = enriched_rows(spark, data_dir).withColumn("purchase_month", F.trunc("purchase_time", "month"))
    return store_for(spark, data_dir).write(ENRICHED_TABLE, rows.hint("rebalance", "purchase_month"), ["purchase_month"])


def read_enriched(spark: SparkSession, data_dir: str, since: date | None = None, until: date | None = None) -> DataFrame:
    """The stored enriched rows, or those of purchases from ``since`` to the day before ``until``.

    Only the files of months within these days are read.  Raises
    ``StoredTableMissingError`` if the table was never written.
    """
    rows = store_for(spark, data_dir).read(ENRICHED_TABLE)
    if since is not None:
        rows = rows.where((F.col("purchase_month") >= F.lit(since.replace(day=1))) & (F.col("purchase_time") >= F.lit(since)))
    if until is not None:
        rows = rows.where((F.col("purchase_month") < F.lit(until)) & (F.col("purchase_time") < F.lit(until)))
    return rows.select(*ENRICHED_COLUMNS)


def stored_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored enriched table, written first if no run exists yet."""
    if store_for(spark, data_dir).latest(ENRICHED_TABLE) is None:
        store_enriched(spark, data_dir)
    return read_enriched(spark, data_dir)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table (exploration profile, a superset of the model one).

    Built once from the stored enriched rows and reused by profiling,
    preparation and training, so the joins run once per input.
    """
    store = store_for(spark, data_dir)

    def build() -> DataFrame:
        return extract_features(stored_enriched(spark, data_dir), profile="eda",
                                country_bound=country_number(spark, data_dir))

    return store.get_or_build(FEATURES_TABLE, build)
