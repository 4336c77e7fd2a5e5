"""Feature jobs: per-entity aggregates and per-purchase time features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import time as tf
from riskframe.operators import features as feat
from riskframe.operators.group_stats import attach_group_stat as attach_stat
from riskframe.operators.encoding import rank_distinct
from riskframe.plans.base import feature_rows, stored_enriched
from riskframe.plans.enrichment import ENRICHED_ROWS_SQL
from riskframe.sources.tables import read_purchases

# Feature rows of the model profile, one per enriched row.
FEATURE_ROWS_SQL = f"""
WITH e AS ({ENRICHED_ROWS_SQL}),
dev AS (SELECT device_id, count(DISTINCT user_id) AS users,
               CAST(coalesce(sum(purchase_value), 0) AS BIGINT) AS total
        FROM e WHERE device_id IS NOT NULL GROUP BY device_id),
cty AS (SELECT country, count(*) AS n FROM e WHERE country IS NOT NULL GROUP BY country),
ipu AS (SELECT ip_address, count(DISTINCT user_id) AS n FROM e
        WHERE ip_address IS NOT NULL GROUP BY ip_address),
ins AS (SELECT purchase_time, count(DISTINCT user_id) AS n FROM e GROUP BY purchase_time)
SELECT e.user_id, e.device_id, e.ip_address, e.country, e.class, e.age, e.source, e.browser,
       e.sex, e.purchase_value,
       dev.users AS device_id_unique_users, dev.total AS total_purchase,
       CAST(dev.total AS DOUBLE) / dev.users AS avg_purchase,
       cty.n AS country_count, ipu.n AS ip_users,
       date_diff('microsecond', e.signup_time, e.purchase_time) / 1e6 AS time_diff,
       coalesce(date_diff('microsecond', e.signup_time, e.purchase_time) = 1000000, false) AS is_flash,
       dayname(e.signup_time) AS DOTW_signup, dayname(e.purchase_time) AS DOTW_purchase,
       CAST(weekofyear(e.signup_time) AS INTEGER) AS WOTY_signup,
       CAST(weekofyear(e.purchase_time) AS INTEGER) AS WOTY_purchase,
       ins.n AS purchase_times, e.purchase_time, e.signup_time, e.ingested_at,
       e.lower_bound_ip_address, e.upper_bound_ip_address
FROM e
LEFT JOIN dev ON e.device_id = dev.device_id
LEFT JOIN cty ON e.country = cty.country
LEFT JOIN ipu ON e.ip_address = ipu.ip_address
LEFT JOIN ins ON e.purchase_time = ins.purchase_time
"""

EXTRACT_FEATURES_SQL = (f"SELECT {', '.join(feat.MODEL_FEATURE_COLUMNS)} "
                        f"FROM ({FEATURE_ROWS_SQL}) f")

EXTRACT_FEATURES_EDA_SQL = (f"SELECT {', '.join(feat.EDA_FEATURE_COLUMNS)} "
                            f"FROM ({FEATURE_ROWS_SQL}) f")

DEVICE_USERS_SQL = """
SELECT device_id, count(DISTINCT user_id) AS device_id_unique_users
FROM purchases WHERE device_id IS NOT NULL GROUP BY device_id
"""

DEVICE_TOTAL_PURCHASE_SQL = f"""
SELECT device_id, CAST(coalesce(sum(purchase_value), 0) AS BIGINT) AS total_purchase
FROM ({ENRICHED_ROWS_SQL}) e WHERE device_id IS NOT NULL GROUP BY device_id
"""

DEVICE_AVG_PURCHASE_SQL = f"""
SELECT device_id, count(DISTINCT user_id) AS users,
       CAST(coalesce(sum(purchase_value), 0) AS BIGINT) AS total_purchase,
       CAST(coalesce(sum(purchase_value), 0) AS DOUBLE) / count(DISTINCT user_id) AS avg_purchase
FROM ({ENRICHED_ROWS_SQL}) e WHERE device_id IS NOT NULL GROUP BY device_id
"""

COUNTRY_COUNT_SQL = f"""
SELECT country, count(*) AS country_count
FROM ({ENRICHED_ROWS_SQL}) e WHERE country IS NOT NULL GROUP BY country
"""

IP_USERS_SQL = """
SELECT ip_address, count(DISTINCT user_id) AS ip_users
FROM purchases WHERE ip_address IS NOT NULL GROUP BY ip_address
"""

SIMULTANEOUS_BUYERS_SQL = """
SELECT purchase_time, count(DISTINCT user_id) AS purchase_times
FROM purchases GROUP BY purchase_time
"""

ATTACH_GROUP_STAT_SQL = f"""
WITH e AS ({ENRICHED_ROWS_SQL}),
s AS (SELECT ip_address, count(DISTINCT user_id) AS stat FROM e
      WHERE ip_address IS NOT NULL GROUP BY ip_address)
SELECT e.user_id, e.ip_address, s.stat FROM e LEFT JOIN s ON e.ip_address = s.ip_address
"""

SIGNUP_PURCHASE_GAP_SQL = """
SELECT user_id, signup_time, purchase_time,
       date_diff('microsecond', signup_time, purchase_time) / 1e6 AS time_diff
FROM purchases
"""

WEEKDAY_NAMES_SQL = """
SELECT user_id, signup_time, purchase_time,
       dayname(signup_time) AS DOTW_signup, dayname(purchase_time) AS DOTW_purchase
FROM purchases
"""

ISO_WEEKS_SQL = """
SELECT user_id, signup_time, purchase_time,
       CAST(weekofyear(signup_time) AS INTEGER) AS WOTY_signup,
       CAST(weekofyear(purchase_time) AS INTEGER) AS WOTY_purchase
FROM purchases
"""

WEEK_AS_CATEGORY_SQL = """
SELECT user_id, CAST(weekofyear(purchase_time) AS VARCHAR) AS WOTY_purchase FROM purchases
"""

FLASH_FLAG_SQL = """
SELECT user_id, date_diff('microsecond', signup_time, purchase_time) / 1e6 AS time_diff, class,
       coalesce(date_diff('microsecond', signup_time, purchase_time) = 1000000, false) AS is_flash
FROM purchases
"""

LABEL_ENCODE_SQL = """
SELECT device_id, CAST(dense_rank() OVER (ORDER BY device_id) - 1 AS BIGINT) AS device_code
FROM (SELECT DISTINCT device_id FROM purchases WHERE device_id IS NOT NULL)
"""


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-profile features of every enriched purchase row (stored for reuse)."""
    return feature_rows(spark, data_dir).select(*feat.MODEL_FEATURE_COLUMNS)


def extract_features_eda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration-profile features: the model set plus simultaneous buyers."""
    return feature_rows(spark, data_dir).select(*feat.EDA_FEATURE_COLUMNS)


def device_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per device, the device-sharing signal."""
    rows = read_purchases(spark, data_dir)
    return feat.device_stats(rows).select("device_id", "device_id_unique_users")


def device_total_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per device over the enriched rows (a double match counts twice)."""
    return feat.device_stats(stored_enriched(spark, data_dir)).select("device_id", "total_purchase")


def device_avg_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device spend divided by the device's distinct users, not by its rows."""
    stats = feat.device_stats(stored_enriched(spark, data_dir))
    return stats.select("device_id", F.col("device_id_unique_users").alias("users"),
                        "total_purchase", "avg_purchase")


def country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows per country."""
    return feat.country_counts(stored_enriched(spark, data_dir))


def ip_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per exact address, the address-sharing signal."""
    return feat.address_users(read_purchases(spark, data_dir))


def simultaneous_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users buying at each exact purchase instant."""
    return feat.instant_buyers(read_purchases(spark, data_dir))


def attach_group_stat(spark: SparkSession, data_dir: str, key: str = "ip_address",
                      stat: str = "distinct_users") -> DataFrame:
    """Every enriched row with a statistic of its key's group; default distinct users per address."""
    rows = stored_enriched(spark, data_dir)
    return attach_stat(rows, key=key, stat=stat, name="stat").select("user_id", key, "stat")


def signup_purchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed signup-to-purchase gap in fractional seconds for every purchase row."""
    return read_purchases(spark, data_dir).select(
        "user_id", "signup_time", "purchase_time",
        tf.signup_purchase_gap("signup_time", "purchase_time").alias("time_diff"))


def weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """English weekday names of signup and purchase."""
    return read_purchases(spark, data_dir).select(
        "user_id", "signup_time", "purchase_time",
        tf.weekday_name("signup_time").alias("DOTW_signup"),
        tf.weekday_name("purchase_time").alias("DOTW_purchase"))


def iso_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO weeks (1 to 53, no year) of signup and purchase."""
    return read_purchases(spark, data_dir).select(
        "user_id", "signup_time", "purchase_time",
        tf.iso_week("signup_time").alias("WOTY_signup"),
        tf.iso_week("purchase_time").alias("WOTY_purchase"))


def week_as_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase week as text, so that it is encoded as a category."""
    return read_purchases(spark, data_dir).select(
        "user_id", tf.iso_week("purchase_time").cast("string").alias("WOTY_purchase"))


def flash_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marks purchases made exactly one second after signup."""
    return read_purchases(spark, data_dir).select(
        "user_id", tf.signup_purchase_gap().alias("time_diff"), "class",
        tf.is_flash().alias("is_flash"))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct device fingerprint's 0-based rank in code-point order."""
    devices = read_purchases(spark, data_dir).select("device_id")
    return rank_distinct(devices, "device_id", "device_code")


def approx_device_users(spark: SparkSession, data_dir: str, log_size: int = 12) -> DataFrame:
    """Estimated distinct users per device, within about 2% at the default sketch size.

    These sketches stay a few bytes for devices with few users.
    """
    rows = read_purchases(spark, data_dir).filter(F.col("device_id").isNotNull())
    return rows.groupBy("device_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)).alias("device_id_unique_users"))
