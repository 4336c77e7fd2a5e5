"""Reading the inputs and placing purchases in countries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.base import enriched_rows, read_enriched, store_enriched
from riskframe.schemas import ENRICHED_COLUMNS, IP_RANGES, PURCHASES
from riskframe.sources.csv_tables import read_csv
from riskframe.sources.tables import StoredTableMissingError, csv_path, read_ip_ranges, read_purchases

PURCHASES_SQL = "SELECT * FROM purchases"

IP_RANGES_SQL = "SELECT * FROM ip_ranges"

ENRICHED_ROWS_SQL = """
SELECT p.user_id, p.signup_time, p.purchase_time, p.purchase_value, p.device_id, p.source,
       p.browser, p.sex, p.age, p.ip_address, p.class, p.ingested_at,
       r.lower_bound_ip_address, r.upper_bound_ip_address, r.country
FROM purchases p
LEFT JOIN ip_ranges r
  ON p.ip_address >= r.lower_bound_ip_address AND p.ip_address <= r.upper_bound_ip_address
"""

PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({ENRICHED_ROWS_SQL}) e
ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in ENRICHED_COLUMNS)}
LIMIT 5
"""


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored purchase row, with the declared 12-column schema, unchanged."""
    return read_purchases(spark, data_dir)


def scan_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored address range, repeats, overlaps and inverted ones kept."""
    return read_ip_ranges(spark, data_dir)


def import_csv_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the folder's ``purchases.csv``, typed as declared; a misfit is an error."""
    return read_csv(spark, csv_path(data_dir, "purchases"), PURCHASES)


def import_csv_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the folder's ``ip_ranges.csv``, typed as declared; a misfit is an error."""
    return read_csv(spark, csv_path(data_dir, "ip_ranges"), IP_RANGES)


def match_counts(purchases: DataFrame, enriched: DataFrame) -> DataFrame:
    """How many purchase rows of an enriched table matched no, one or several ranges.

    Matches depend on the address alone.  So an address's enriched rows over its
    purchase rows give the matches of each, and repeated purchases count singly.
    """
    bought = purchases.groupBy("ip_address").agg(F.count("*").alias("purchases"))
    placed = enriched.groupBy(F.col("ip_address").alias("placed_address")).agg(
        F.count("*").alias("rows"), F.count("lower_bound_ip_address").alias("matches"))
    both = bought.join(placed, F.col("ip_address").eqNullSafe(F.col("placed_address")))

    def total(column: str, condition: str = "true"):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col(column))), F.lit(0))

    return both.agg(total("purchases").alias("purchase_rows"), total("purchases", "matches > 0").alias("matched_rows"),
                    total("purchases", "matches = 0").alias("unmatched_rows"),
                    total("purchases", "matches >= 2 * purchases").alias("multiply_matched_rows"),
                    total("rows").alias("enriched_rows"))


def enrichment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``match_counts`` of the stored enriched table; fails if none was stored."""
    return match_counts(read_purchases(spark, data_dir), read_enriched(spark, data_dir))


def enrich_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every purchase in a country, store the enriched table and return it.

    Re-running stores a new run that replaces the previous one for every reader.
    ``enrichment_report`` gives its match counts.
    """
    store_enriched(spark, data_dir)
    return read_enriched(spark, data_dir)


def scan_enriched(spark: SparkSession, data_dir: str, since: date | None = None, until: date | None = None) -> DataFrame:
    """Read back the stored enriched table; fails clearly if ``enrich_purchases`` never stored one.

    With days given, only purchases from ``since`` to the day before ``until``.
    """
    return read_enriched(spark, data_dir, since, until)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` enriched rows in the total order of all 15 columns, nulls first."""
    order = [F.col(c).asc_nulls_first() for c in ENRICHED_COLUMNS]
    return read_enriched_or_join(spark, data_dir).orderBy(*order).limit(n)


def read_enriched_or_join(spark: SparkSession, data_dir: str) -> DataFrame:
    try:
        return read_enriched(spark, data_dir)
    except StoredTableMissingError:
        return enriched_rows(spark, data_dir)
