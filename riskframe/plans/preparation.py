"""Preparation jobs: from feature rows to model-ready columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import prepare as prep
from riskframe.plans.base import feature_rows
from riskframe.plans.features import FEATURE_ROWS_SQL
from riskframe.plans.profiling import BINNED_CTE, IMPUTED_CTE, _ln1p_sql, _skew_sql

IMPUTE_COUNTRY_SQL = "WITH " + IMPUTED_CTE + """
SELECT user_id, device_id, ip_address, country, country_count, device_id_unique_users, ip_users,
       avg_purchase FROM imp
"""

BIN_RARE_COUNTRIES_SQL = "WITH " + BINNED_CTE + "SELECT user_id, country, country_count FROM binned"

_SKEW_CTE = IMPUTED_CTE + ", sk AS (SELECT " + ", ".join(
    f"coalesce(abs({_skew_sql(c, 'imp')}) > 0.5, false) AS {c}" for c in prep.SKEW_CANDIDATES) + """),
rs AS (SELECT imp.user_id, """ + ", ".join(
    f"CASE WHEN sk.{c} THEN {_ln1p_sql(f'CAST(imp.{c} AS DOUBLE)')} ELSE CAST(imp.{c} AS DOUBLE) END AS {c}"
    for c in prep.SKEW_CANDIDATES) + """,
       list_filter([""" + ", ".join(
    f"CASE WHEN sk.{c} THEN '{c}' END" for c in prep.SKEW_CANDIDATES) + """], lambda x: x IS NOT NULL) AS logged
       FROM imp, sk)
"""

REDUCE_SKEW_SQL = "WITH " + _SKEW_CTE + "SELECT * FROM rs"

LOG_SCALE_SQL = "WITH " + _SKEW_CTE + """
SELECT user_id, """ + _ln1p_sql("age") + """ AS age, device_id_unique_users, total_purchase,
       """ + _ln1p_sql("country_count") + """ AS country_count, """ + _ln1p_sql("time_diff") + """ AS time_diff
FROM rs
"""

ONE_HOT_ENCODE_SQL = "WITH " + BINNED_CTE + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM binned" for c in prep.CATEGORICAL) + """)
SELECT feature, value, feature || '_' || value AS indicator, count(*) AS rows
FROM long WHERE value IS NOT NULL GROUP BY feature, value
"""

DROP_COLUMNS_SQL = f"""
SELECT user_id, device_id, ip_address, country, class, age, source, browser, sex,
       device_id_unique_users, total_purchase, country_count, time_diff, is_flash,
       DOTW_purchase, WOTY_purchase
FROM ({FEATURE_ROWS_SQL}) f
"""

ORDER_COLUMNS_SQL = f"""
SELECT user_id, device_id, ip_address, age, device_id_unique_users, total_purchase, country_count,
       time_diff, source, browser, sex, country, DOTW_purchase, WOTY_purchase, class
FROM ({FEATURE_ROWS_SQL}) f
"""

SEGMENT_FILTER_SQL = f"""
SELECT user_id, country, class, is_flash, ip_users, country_count
FROM ({FEATURE_ROWS_SQL}) f
WHERE class = 1 AND country_count > 200
"""


def model_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-profile feature rows (the stored feature table's columns of that profile)."""
    from riskframe.operators.features import MODEL_FEATURE_COLUMNS
    rows = feature_rows(spark, data_dir)
    keep = MODEL_FEATURE_COLUMNS + ["signup_time", "purchase_time", "lower_bound_ip_address",
                                    "upper_bound_ip_address"]
    return rows.select(*keep)


def impute_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing countries become 'unknown' with that group's size; other missing counts 0."""
    rows = prep.impute_country(model_feature_rows(spark, data_dir))
    return rows.select("user_id", "device_id", "ip_address", "country", "country_count",
                       "device_id_unique_users", "ip_users", "avg_purchase")


def bin_rare_countries(spark: SparkSession, data_dir: str, min_count: int = 200) -> DataFrame:
    """Countries with fewer than ``min_count`` rows become 'Small', keeping their size."""
    rows = prep.bin_rare_countries(prep.impute_country(model_feature_rows(spark, data_dir)), min_count)
    return rows.select("user_id", "country", "country_count")


def _reduced(spark: SparkSession, data_dir: str, limit: float = 0.5) -> tuple[DataFrame, list[str]]:
    imputed = prep.impute_country(model_feature_rows(spark, data_dir))
    fitted = prep.SkewReduction.fit(imputed, prep.SKEW_CANDIDATES, limit)
    rows = imputed.withColumns({c: F.col(c).cast("double") for c in prep.SKEW_CANDIDATES})
    return fitted.transform(rows), fitted.logged


def reduce_skew(spark: SparkSession, data_dir: str, limit: float = 0.5) -> DataFrame:
    """Candidate columns with absolute skewness above ``limit`` replaced by ln(1 + x)."""
    rows, logged = _reduced(spark, data_dir, limit)
    logged_col = F.array(*[F.lit(c) for c in logged]).cast("array<string>")
    return rows.select("user_id", *prep.SKEW_CANDIDATES, logged_col.alias("logged"))


def log_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + x) of age, gap and country size after skew reduction (possibly twice)."""
    rows, _ = _reduced(spark, data_dir)
    return prep.log_scale(rows).select("user_id", *prep.SKEW_CANDIDATES)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted one-hot vocabulary: every category value, its indicator and row count."""
    rows = prep.bin_rare_countries(prep.impute_country(model_feature_rows(spark, data_dir)))
    return prep.fit_vocabulary(prep.week_as_category(rows))


def drop_columns(spark: SparkSession, data_dir: str, profile: str = "model") -> DataFrame:
    """Feature rows without the profile's unused columns."""
    return prep.drop_columns(model_feature_rows(spark, data_dir), profile)


def order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows as identifiers, model inputs, label."""
    return prep.order_columns(model_feature_rows(spark, data_dir))


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns of the model-profile rows other than the label and flash flag."""
    rows = prep.drop_columns(model_feature_rows(spark, data_dir)).drop("is_flash")
    return prep.numeric_columns(rows)


def segment_filter(spark: SparkSession, data_dir: str, label: int | None = 1,
                   non_flash: bool = False, shared_ip: bool = False,
                   min_country_rows: int | None = 200) -> DataFrame:
    """Feature rows matching every given segment condition (a null value fails it)."""
    rows = model_feature_rows(spark, data_dir)
    cond = F.lit(True)
    if label is not None:
        cond = cond & (F.col("class") == label)
    if non_flash:
        cond = cond & ~F.col("is_flash")
    if shared_ip:
        cond = cond & (F.col("ip_users") > 1)
    if min_country_rows is not None:
        cond = cond & (F.col("country_count") > min_country_rows)
    return rows.filter(F.coalesce(cond, F.lit(False))).select(
        "user_id", "country", "class", "is_flash", "ip_users", "country_count")
