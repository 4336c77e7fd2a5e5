"""Per-purchase behavioural features (device, address, country, timing).

Every aggregate spans all enriched rows, repeats and later purchases included,
and is computed once from the same base rows, then attached with a left join
(`group_stats`).  Two profiles exist: ``model`` and ``eda``; the exploration
profile adds ``purchase_times`` (distinct users buying at the same instant).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.time import is_flash, iso_week, signup_purchase_gap, weekday_name
from riskframe.operators.group_stats import attach, key_stats

MODEL_FEATURE_COLUMNS = [
    "user_id", "device_id", "ip_address", "country", "class", "age", "source", "browser",
    "sex", "purchase_value", "device_id_unique_users", "total_purchase", "avg_purchase",
    "country_count", "ip_users", "time_diff", "is_flash", "DOTW_signup", "DOTW_purchase",
    "WOTY_signup", "WOTY_purchase",
]
EDA_FEATURE_COLUMNS = MODEL_FEATURE_COLUMNS + ["purchase_times", "purchase_time"]


def device_stats(rows: DataFrame, sized: bool = False) -> DataFrame:
    """Distinct users and total spend per device (one aggregate for both)."""
    return key_stats(
        rows, "device_id", sized,
        device_id_unique_users=F.count_distinct("user_id"),
        total_purchase=F.coalesce(F.sum("purchase_value"), F.lit(0).cast("long")),
    ).withColumn("avg_purchase",
                 F.try_divide(F.col("total_purchase").cast("double"),
                              F.col("device_id_unique_users").cast("double")))


def country_counts(rows: DataFrame) -> DataFrame:
    """Rows (not users) per country."""
    return key_stats(rows, "country", country_count=F.count(F.lit(1)))


def address_users(rows: DataFrame, sized: bool = False) -> DataFrame:
    """Distinct users per exact numeric address."""
    return key_stats(rows, "ip_address", sized, ip_users=F.count_distinct("user_id"))


def instant_buyers(rows: DataFrame, sized: bool = False) -> DataFrame:
    """Distinct users per exact purchase instant."""
    return key_stats(rows, "purchase_time", sized, purchase_times=F.count_distinct("user_id"))


def with_time_features(df: DataFrame) -> DataFrame:
    """Gap, flash flag, weekday names and ISO weeks of signup and purchase."""
    return df.withColumns({
        "time_diff": signup_purchase_gap("signup_time", "purchase_time"),
        "is_flash": is_flash("signup_time", "purchase_time"),
        "DOTW_signup": weekday_name("signup_time"),
        "DOTW_purchase": weekday_name("purchase_time"),
        "WOTY_signup": iso_week("signup_time"),
        "WOTY_purchase": iso_week("purchase_time"),
    })


def extract_features(enriched: DataFrame, profile: str = "model",
                     country_bound: int | None = None) -> DataFrame:
    """All enriched columns plus the profile's features, one row per enriched row.

    ``country_bound`` bounds the number of countries; it lets the country table
    be broadcast.
    """
    if profile not in ("model", "eda"):
        raise ValueError("profile must be 'model' or 'eda'")
    out = attach(enriched, device_stats(enriched, sized=True), "device_id")
    out = attach(out, country_counts(enriched), "country", key_bound=country_bound)
    out = attach(out, address_users(enriched, sized=True), "ip_address")
    if profile == "eda":
        out = attach(out, instant_buyers(enriched, sized=True), "purchase_time")
    return with_time_features(out)
