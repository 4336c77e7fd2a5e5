"""Profiling jobs: label balance, uniqueness, distributions and country reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.time import is_flash, signup_purchase_gap
from riskframe.operators import importance as imp
from riskframe.operators import prepare as prep
from riskframe.operators import profile as prof
from riskframe.operators.group_stats import attach, key_stats
from riskframe.plans.base import country_number, feature_rows
from riskframe.plans.features import FEATURE_ROWS_SQL
from riskframe.sources.tables import read_purchases

EDA_DENSITY_DIMENSIONS = {
    "all": ["purchase_times", "WOTY_purchase", "sex", "source", "browser", "DOTW_purchase"],
    "non_flash": ["WOTY_purchase", "sex", "source", "browser", "DOTW_purchase"],
}


def _skew_sql(col: str, src: str) -> str:
    return (f"(SELECT avg(power(x - m, 3)) / nullif(power(avg(power(x - m, 2)), 1.5), 0) "
            f"FROM (SELECT CAST({col} AS DOUBLE) AS x, avg(CAST({col} AS DOUBLE)) OVER () AS m "
            f"FROM {src} WHERE {col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE))))")


def _ln1p_sql(x: str) -> str:
    return f"CASE WHEN {x} > -1 THEN ln(1 + {x}) END"


# Feature rows after imputation: null country -> 'unknown' with the null
# group's size, null user counts and average spend -> 0.
IMPUTED_CTE = f"""
f AS ({FEATURE_ROWS_SQL}),
imp AS (
  SELECT * REPLACE (
    coalesce(country, 'unknown') AS country,
    CASE WHEN country IS NULL THEN (SELECT count(*) FROM f WHERE country IS NULL)
         ELSE country_count END AS country_count,
    coalesce(device_id_unique_users, 0) AS device_id_unique_users,
    coalesce(ip_users, 0) AS ip_users,
    coalesce(avg_purchase, 0) AS avg_purchase)
  FROM f)
"""

# Imputed rows with every skewed exploration column replaced by ln(1 + x).
PREPARED_CTE = IMPUTED_CTE + """,
prep AS (
  SELECT * REPLACE (""" + ",\n    ".join(
    f"CASE WHEN abs({_skew_sql(c, 'imp')}) > 0.5 THEN {_ln1p_sql(f'CAST({c} AS DOUBLE)')} "
    f"ELSE CAST({c} AS DOUBLE) END AS {c}" for c in prep.EDA_SKEW_CANDIDATES) + """)
  FROM imp)
"""

# Imputed rows with rare countries binned to 'Small'.
BINNED_CTE = IMPUTED_CTE + """,
binned AS (
  SELECT * REPLACE (CASE WHEN country_count < 200 THEN 'Small' ELSE country END AS country)
  FROM imp)
"""

CLASS_COUNTS_SQL = "SELECT class, count(*) AS rows FROM purchases GROUP BY class"

FRAUD_RATE_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE class = 1) AS fraud_rows,
       count(*) FILTER (WHERE class = 1) / count(*) AS fraud_rate
FROM purchases
"""

COLUMN_UNIQUENESS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, count(*) AS rows, "
    f"count(DISTINCT {c}) / count(*) AS ratio FROM purchases"
    for c in ["user_id", "signup_time", "purchase_time", "purchase_value", "device_id", "source",
              "browser", "sex", "age", "ip_address", "class", "ingested_at"])

FLASH_FRAUD_SHARE_SQL = """
WITH t AS (SELECT class, coalesce(date_diff('microsecond', signup_time, purchase_time) = 1000000, false) AS fl
           FROM purchases)
SELECT count(*) AS rows, count(*) FILTER (WHERE fl) AS flash_rows,
       count(*) FILTER (WHERE fl AND class = 1) AS flash_fraud_rows,
       count(*) FILTER (WHERE fl AND class = 1) / count(*) AS share
FROM t
"""

SINGLE_USER_DEVICE_SHARE_SQL = """
WITH d AS (SELECT device_id, count(DISTINCT user_id) AS users FROM purchases
           WHERE device_id IS NOT NULL GROUP BY device_id)
SELECT count(*) AS rows, count(*) FILTER (WHERE d.users = 1) AS single_rows,
       count(*) FILTER (WHERE d.users = 1) / count(*) AS share
FROM purchases p LEFT JOIN d ON p.device_id = d.device_id
"""

GAP_PROFILE_SQL = """
SELECT date_diff('microsecond', signup_time, purchase_time) / 1e6 AS time_diff,
       count(*) AS rows, count(*) FILTER (WHERE class = 1) AS fraud_rows,
       count(*) FILTER (WHERE class = 1) / count(*) AS fraud_rate
FROM purchases GROUP BY 1 HAVING count(*) >= 100
"""

_IMPORTANCE_CTE = """
base AS (SELECT source, browser, sex, dayname(purchase_time) AS DOTW_purchase, class,
                coalesce(date_diff('microsecond', signup_time, purchase_time) = 1000000, false) AS fl
         FROM purchases),
pop AS (SELECT 'full' AS variant, * FROM base UNION ALL
        SELECT 'nonflash' AS variant, * FROM base WHERE NOT fl),
feat AS (SELECT variant, 'source_' || source AS feature, class FROM pop WHERE source IS NOT NULL
         UNION ALL SELECT variant, 'browser_' || browser, class FROM pop WHERE browser IS NOT NULL
         UNION ALL SELECT variant, 'sex_' || sex, class FROM pop WHERE sex IS NOT NULL
         UNION ALL SELECT variant, 'DOTW_purchase_' || DOTW_purchase, class FROM pop),
tot AS (SELECT variant, count(*) FILTER (WHERE class = 1) AS fraud FROM pop GROUP BY variant),
imp AS (SELECT feat.variant, feature,
               CASE WHEN tot.fraud > 0 THEN count(*) FILTER (WHERE class = 1) / tot.fraud END AS importance
        FROM feat JOIN tot USING (variant) GROUP BY feat.variant, feature, tot.fraud),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY variant
                          ORDER BY importance DESC NULLS LAST, feature) AS INTEGER) AS rank FROM imp)
"""

TOP_FEATURES_SQL = ("WITH " + _IMPORTANCE_CTE +
                    "SELECT variant, rank, feature, importance FROM ranked WHERE rank <= 20")

COMPARE_IMPORTANCE_SQL = ("WITH " + _IMPORTANCE_CTE + """
SELECT coalesce(a.rank, b.rank) AS rank, a.feature AS full_feature, a.importance AS full_importance,
       b.feature AS nonflash_feature, b.importance AS nonflash_importance
FROM (SELECT * FROM ranked WHERE variant = 'full' AND rank <= 10) a
FULL OUTER JOIN (SELECT * FROM ranked WHERE variant = 'nonflash' AND rank <= 10) b ON a.rank = b.rank
""")

NUMERIC_SUMMARY_SQL = "WITH " + PREPARED_CTE + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(x) AS n, avg(x) AS mean, "
    f"CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev, min(x) AS min, "
    f"quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, "
    f"max(x) AS max FROM (SELECT CAST({c} AS DOUBLE) AS x FROM prep WHERE NOT isnan(CAST({c} AS DOUBLE)))"
    for c in prep.EDA_NUMERIC)

CORRELATION_MATRIX_SQL = "WITH " + PREPARED_CTE + " " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS corr FROM prep"
    for a in prep.EDA_NUMERIC for b in prep.EDA_NUMERIC)

SKEWNESS_PROFILE_SQL = "WITH " + IMPUTED_CTE + ", sk AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_skew_sql(c, 'imp')} AS skewness"
    for c in prep.EDA_SKEW_CANDIDATES + ["WOTY_signup"]) + """)
SELECT column_name, skewness,
       CAST(row_number() OVER (ORDER BY skewness ASC NULLS LAST, column_name) AS INTEGER) AS rank
FROM sk
"""

_RATES_CTE = ("WITH " + f"f AS ({FEATURE_ROWS_SQL}), long AS (" + " UNION ALL ".join(
    [f"SELECT 'all' AS population, '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, class FROM f"
     for d in EDA_DENSITY_DIMENSIONS["all"]]
    + [f"SELECT 'non_flash', '{d}', CAST({d} AS VARCHAR), class FROM f WHERE NOT is_flash"
       for d in EDA_DENSITY_DIMENSIONS["non_flash"]]) + """),
rates AS (SELECT population, dimension, value, count(*) AS rows, avg(class) AS fraud_rate
          FROM long WHERE value IS NOT NULL GROUP BY population, dimension, value)
""")

FRAUD_RATE_BY_DIMENSION_SQL = _RATES_CTE + "SELECT * FROM rates"

FRAUD_RATE_INTERVAL_SQL = _RATES_CTE + """
SELECT *, greatest(0.0, fraud_rate - 1.96 * sqrt(fraud_rate * (1 - fraud_rate) / rows)) AS low,
          least(1.0, fraud_rate + 1.96 * sqrt(fraud_rate * (1 - fraud_rate) / rows)) AS high
FROM rates
"""

_DENSITY_CURVES = [
    ("all", "time_diff", _ln1p_sql("time_diff")), ("all", "age", "age"),
    ("all", "country_count", _ln1p_sql("country_count")),
    ("all", "device_id_unique_users", "device_id_unique_users"),
    ("all", "total_purchase", "total_purchase"), ("all", "avg_purchase", "avg_purchase"),
    ("non_flash", "time_diff", _ln1p_sql("time_diff")), ("non_flash", "age", "age"),
    ("non_flash", "country_count", _ln1p_sql("country_count")),
    ("non_flash", "device_id_unique_users", "device_id_unique_users"),
    ("non_flash", "total_purchase", "total_purchase"),
]

CLASS_DENSITY_SQL = "WITH " + PREPARED_CTE + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{pop}' AS population, '{feature}' AS feature, class, CAST({expr} AS DOUBLE) AS v FROM prep"
    + ("" if pop == "all" else " WHERE NOT is_flash")
    for pop, feature, expr in _DENSITY_CURVES) + """),
vals AS (SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v)),
st AS (SELECT population, feature, class, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi
       FROM vals GROUP BY population, feature, class HAVING count(*) >= 2 AND max(v) > min(v)),
g AS (SELECT st.*, sd * power(n, -0.2) AS h, t.i AS point FROM st, range(100) t(i)),
gx AS (SELECT *, (lo - 3 * h) + point * ((hi + 3 * h) - (lo - 3 * h)) / 99 AS x FROM g)
SELECT gx.population, gx.feature, gx.class, CAST(gx.point AS INTEGER) AS point, gx.x,
       sum(exp(-power((gx.x - vals.v) / gx.h, 2) / 2)) / (gx.n * gx.h * sqrt(2 * pi())) AS density
FROM gx JOIN vals USING (population, feature, class)
GROUP BY gx.population, gx.feature, gx.class, gx.point, gx.x, gx.n, gx.h
"""

DEVICE_IP_JOINT_SQL = f"""
WITH f AS ({FEATURE_ROWS_SQL}),
k AS (SELECT device_id_unique_users AS d, ip_users AS i FROM f
      WHERE ip_users > 1 AND device_id_unique_users IS NOT NULL),
c AS (SELECT CASE WHEN regr_count(i, d) >= 2 AND regr_sxx(i, d) > 0 AND regr_syy(i, d) > 0
                  THEN regr_sxy(i, d) / sqrt(regr_sxx(i, d) * regr_syy(i, d)) END AS corr FROM k)
SELECT CASE grouping(d, i) WHEN 0 THEN 'joint' WHEN 1 THEN 'device' WHEN 2 THEN 'ip' ELSE 'all' END AS level,
       d AS device_users, i AS ip_users, count(*) AS rows, (SELECT corr FROM c) AS corr
FROM k GROUP BY CUBE (d, i)
"""

SIGNUP_PURCHASE_WEEK_JOINT_SQL = f"""
WITH f AS ({FEATURE_ROWS_SQL})
SELECT CASE grouping(WOTY_signup, WOTY_purchase) WHEN 0 THEN 'joint' WHEN 1 THEN 'signup'
            WHEN 2 THEN 'purchase' ELSE 'all' END AS level,
       WOTY_signup, WOTY_purchase, count(*) AS rows
FROM f GROUP BY CUBE (WOTY_signup, WOTY_purchase)
"""

COUNTRY_FRAUD_COUNTS_SQL = "WITH " + BINNED_CTE + """
SELECT country, count(*) AS fraud_rows FROM binned
WHERE class = 1 AND country_count > 200 GROUP BY country
"""

COUNTRY_CLASS_PERCENT_SQL = "WITH " + BINNED_CTE + """
SELECT country, country_count, count(*) AS fraud_rows, 100.0 * count(*) / country_count AS percent
FROM binned WHERE class = 1 AND country_count > 200 GROUP BY country, country_count
"""

ATTACH_COMPOSITE_STAT_SQL = "WITH " + BINNED_CTE + """
SELECT user_id, country, class, country_count,
       count(*) OVER (PARTITION BY country, class) AS country_class
FROM binned
"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value."""
    return prof.class_counts(read_purchases(spark, data_dir))


def fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of purchase rows labelled fraud."""
    return prof.fraud_rate(read_purchases(spark, data_dir))


def column_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per purchase column and their ratio to all rows."""
    return prof.column_uniqueness(read_purchases(spark, data_dir))


def approx_column_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per purchase column (HyperLogLog++), exact row count."""
    return prof.column_uniqueness(read_purchases(spark, data_dir), approx=True)


def flash_fraud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all rows that are both fraud and flash."""
    rows = read_purchases(spark, data_dir).select("class", is_flash().alias("is_flash"))
    return prof.flash_fraud_share(rows)


def single_user_device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose device has exactly one distinct user."""
    return prof.single_user_device_share(read_purchases(spark, data_dir))


def gap_profile(spark: SparkSession, data_dir: str, min_rows: int = 100) -> DataFrame:
    """Rows and fraud rate per frequent exact signup-to-purchase gap."""
    rows = read_purchases(spark, data_dir).select(signup_purchase_gap().alias("time_diff"), "class")
    return prof.gap_profile(rows, min_rows)


def top_features(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most important category features of each population."""
    return imp.top_features(imp.category_fraud_shares(read_purchases(spark, data_dir)), k)


def compare_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two populations' ten most important features side by side."""
    return imp.compare_importance(imp.category_fraud_shares(read_purchases(spark, data_dir)))


def imputed_eda_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration feature rows after imputation."""
    return prep.impute_country(feature_rows(spark, data_dir))


def prepared_eda_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed exploration rows with skewed columns logged (fitted on the same rows)."""
    imputed = imputed_eda_rows(spark, data_dir)
    return prep.SkewReduction.fit(imputed, prep.EDA_SKEW_CANDIDATES).transform(imputed)


def binned_eda_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed exploration rows with rare countries binned to 'Small'."""
    return prep.bin_rare_countries(imputed_eda_rows(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, deviation, extremes and quartiles of the prepared numeric columns."""
    return prof.numeric_summary(prepared_eda_rows(spark, data_dir), prep.EDA_NUMERIC, exact=True)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with sketch quartiles (rank error well under 1%)."""
    return prof.numeric_summary(prepared_eda_rows(spark, data_dir), prep.EDA_NUMERIC, exact=False)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of prepared numeric columns."""
    return prof.correlation_matrix(prepared_eda_rows(spark, data_dir), prep.EDA_NUMERIC)


def skewness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness of each exploration column, ranked ascending."""
    return prof.skewness_profile(imputed_eda_rows(spark, data_dir),
                                 prep.EDA_SKEW_CANDIDATES + ["WOTY_signup"])


def fraud_rate_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate by simultaneous buyers, week, sex, source, browser and weekday."""
    return prof.rates_by_dimension(feature_rows(spark, data_dir), EDA_DENSITY_DIMENSIONS)


def fraud_rate_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rates with their 95% normal-approximation intervals."""
    return prof.with_rate_interval(fraud_rate_by_dimension(spark, data_dir))


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curves per label of the prepared timing, age, country and device columns."""
    rows = prepared_eda_rows(spark, data_dir)
    curves = []
    for population in ("all", "non_flash"):
        curves += [(population, "time_diff", prep.log1p_or_null(F.col("time_diff"))),
                   (population, "age", F.col("age")),
                   (population, "country_count", prep.log1p_or_null(F.col("country_count"))),
                   (population, "device_id_unique_users", F.col("device_id_unique_users")),
                   (population, "total_purchase", F.col("total_purchase"))]
    curves.append(("all", "avg_purchase", F.col("avg_purchase")))
    return prof.class_density(rows, curves)


def device_ip_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per device against users per address, for shared addresses, with correlation."""
    kept = feature_rows(spark, data_dir).filter(
        (F.col("ip_users") > 1) & F.col("device_id_unique_users").isNotNull()).select(
        F.col("device_id_unique_users").alias("device_users"), "ip_users")
    joint = prof.joint_distribution(kept, "device_users", "ip_users",
                                    {0: "joint", 1: "device", 2: "ip", 3: "all"})
    corr = kept.agg(prof.pearson(F.col("device_users").cast("double"),
                                 F.col("ip_users").cast("double")).alias("corr"))
    return joint.join(F.broadcast(corr), how="left").select(
        "level", "device_users", "ip_users", "rows", "corr")


def signup_purchase_week_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup week against purchase week, joint and marginal counts."""
    rows = feature_rows(spark, data_dir).select("WOTY_signup", "WOTY_purchase")
    return prof.joint_distribution(rows, "WOTY_signup", "WOTY_purchase",
                                   {0: "joint", 1: "signup", 2: "purchase", 3: "all"})


def country_fraud_counts(spark: SparkSession, data_dir: str, min_rows: int = 200) -> DataFrame:
    """Fraud rows per country holding more than ``min_rows`` rows."""
    rows = binned_eda_rows(spark, data_dir)
    return (rows.filter((F.col("class") == 1) & (F.col("country_count") > min_rows))
            .groupBy("country").agg(F.count(F.lit(1)).alias("fraud_rows")))


def country_class_percent(spark: SparkSession, data_dir: str, min_rows: int = 200) -> DataFrame:
    """Percentage of each large country's rows that are fraud (exploration only)."""
    rows = binned_eda_rows(spark, data_dir)
    return (rows.filter((F.col("class") == 1) & (F.col("country_count") > min_rows))
            .groupBy("country", "country_count").agg(F.count(F.lit(1)).alias("fraud_rows"))
            .withColumn("percent", 100.0 * F.col("fraud_rows") / F.col("country_count")))


def attach_composite_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared row with the size of its (country, label) group.

    There are at most two groups for each country, so rows stay where they are.
    """
    rows = binned_eda_rows(spark, data_dir)
    sizes = key_stats(rows, ["country", "class"], country_class=F.count("*"))
    countries = country_number(spark, data_dir) + 2  # with those unknown and those binned
    return attach(rows, sizes, ["country", "class"], key_bound=2 * countries).select(
        "user_id", "country", "class", "country_count", "country_class")


COUNTRY_FRAUD_PROFILE_SQL = f"""
WITH f AS ({FEATURE_ROWS_SQL})
SELECT coalesce(country, 'unknown') AS country, count(*) AS rows,
       count(*) FILTER (WHERE class = 1) AS fraud_rows,
       count(*) FILTER (WHERE class = 1) / count(*) AS fraud_rate,
       count(*) FILTER (WHERE is_flash) AS flash_rows,
       count(*) FILTER (WHERE is_flash AND class = 1) AS flash_fraud_rows,
       CASE WHEN count(*) FILTER (WHERE class = 1) > 0
            THEN count(*) FILTER (WHERE is_flash AND class = 1) / count(*) FILTER (WHERE class = 1) END
         AS flash_share_of_fraud
FROM f GROUP BY 1
"""


def country_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which countries have the highest fraud rate, and how much of it is flash purchases.

    One row per country ('unknown' for purchases placed nowhere): rows, fraud
    rows and rate, flash rows, flash fraud rows and the flash share of fraud.
    """
    rows = feature_rows(spark, data_dir).withColumn(
        "country", F.coalesce(F.col("country"), F.lit(prep.UNKNOWN_COUNTRY)))
    fraud = F.col("class") == 1
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(fraud).alias("fraud_rows"),
        F.avg(fraud.cast("double")).alias("fraud_rate"),
        F.count_if(F.col("is_flash")).alias("flash_rows"),
        F.count_if(F.col("is_flash") & fraud).alias("flash_fraud_rows"),
    ).withColumn("flash_share_of_fraud", F.try_divide(F.col("flash_fraud_rows").cast("double"),
                                                       F.col("fraud_rows").cast("double")))
