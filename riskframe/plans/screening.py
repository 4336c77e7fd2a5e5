"""Jobs for those who review users and look for new signs of fraud."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.time import signup_purchase_gap
from riskframe.operators import bursts, calibration, drift, review, rules
from riskframe.plans.base import feature_rows, stored_enriched
from riskframe.plans.evaluation import RISK_TIERS_SQL, risk_tiers, scored
from riskframe.plans.features import FEATURE_ROWS_SQL
from riskframe.sources.tables import read_purchases

SIGNUP_BURSTS_SQL = """
WITH signups AS (SELECT device_id, user_id, signup_time, bool_or(class = 1) AS fraud FROM purchases WHERE device_id IS NOT NULL GROUP BY 1, 2, 3),
gaps AS (SELECT *, date_diff('microsecond', lag(signup_time) OVER (PARTITION BY device_id ORDER BY signup_time, user_id), signup_time) / 1e6 AS gap
         FROM signups),
runs AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 60) OVER (PARTITION BY device_id ORDER BY signup_time, user_id
         ROWS UNBOUNDED PRECEDING) AS run FROM gaps)
SELECT device_id, min(signup_time) AS first_signup, max(signup_time) AS last_signup, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE fraud) AS fraud_users,
       min(gap) FILTER (WHERE gap <= 60) AS min_gap_seconds, max(gap) FILTER (WHERE gap <= 60) AS max_gap_seconds
FROM runs GROUP BY device_id, run HAVING count(DISTINCT user_id) > 1
"""

REVIEW_HELD_USERS_SQL = f"""
WITH held AS (SELECT user_id, score FROM ({RISK_TIERS_SQL}) WHERE tier = 'hold'),
early AS (SELECT user_id, min(purchase_time) AS bought_at FROM purchases GROUP BY 1),
files AS (SELECT user_id, any_value(score) AS score, bought_at, max(device_id) AS device_id, max(ip_address) AS ip_address
          FROM held JOIN early USING (user_id) JOIN purchases p USING (user_id) WHERE p.purchase_time = bought_at GROUP BY user_id, bought_at),
device AS (SELECT f.user_id, count(DISTINCT p.user_id) AS users, count(DISTINCT p.user_id) FILTER (WHERE p.class = 1) AS fraud
           FROM files f JOIN purchases p ON p.device_id = f.device_id AND p.purchase_time < bought_at GROUP BY 1),
ip AS (SELECT f.user_id, count(DISTINCT p.user_id) AS users, count(DISTINCT p.user_id) FILTER (WHERE p.class = 1) AS fraud
       FROM files f JOIN purchases p ON p.ip_address = f.ip_address AND p.purchase_time < bought_at GROUP BY 1)
SELECT f.*, coalesce(device.users, 0) AS device_users, coalesce(device.fraud, 0) AS device_fraud_users,
       coalesce(ip.users, 0) AS ip_users, coalesce(ip.fraud, 0) AS ip_fraud_users
FROM files f LEFT JOIN device USING (user_id) LEFT JOIN ip USING (user_id)
"""

_GROUPINGS = ", ".join(f"({', '.join(some)})" for size in range(4) for some in combinations(rules.TRAITS, size))
_WITHIN = " AND ".join(f"(p.{t} IS NULL OR p.{t} = r.{t})" for t in rules.TRAITS)

# Compares all rules with each other, so this suits small tables only.
MINE_FRAUD_RULES_SQL = f"""
WITH features AS ({FEATURE_ROWS_SQL}),
traits AS (SELECT * REPLACE (class = 1 AS class), device_id_unique_users > 1 AS device_shared, ip_users > 1 AS ip_shared
           FROM features WHERE NOT is_flash),
found AS (
  SELECT {', '.join(rules.TRAITS)}, count(*) AS rows, count(*) FILTER (WHERE class) AS fraud_rows,
         {' + '.join(f"1 - grouping({t})" for t in rules.TRAITS)} AS conditions
  FROM traits GROUP BY GROUPING SETS ({_GROUPINGS}) HAVING count(*) >= 200),
known AS (SELECT *, fraud_rows / rows AS fraud_rate FROM found
          WHERE conditions = {' + '.join(f"({t} IS NOT NULL)::INT" for t in rules.TRAITS)})
SELECT * EXCLUDE (conditions) FROM known r
WHERE conditions > 0 AND fraud_rate > (SELECT max(p.fraud_rate) FROM known p WHERE p.conditions < r.conditions AND {_WITHIN})
"""


def signup_bursts(spark: SparkSession, data_dir: str, max_gap: float = 60.0) -> DataFrame:
    """Runs of different users signing up on one device within moments: automated accounts, whatever they buy."""
    return bursts.signup_bursts(read_purchases(spark, data_dir), max_gap)


def review_held_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case file of every user on hold: earlier buyers on their device and address, and the fraud among them."""
    return review.case_files(risk_tiers(spark, data_dir).where("tier = 'hold'"), read_purchases(spark, data_dir))


def mine_fraud_rules(spark: SparkSession, data_dir: str, min_rows: int = 200) -> DataFrame:
    """Combinations of up to three traits with more fraud than any part of them, among purchases that are not flash."""
    return rules.mine_rules(rules.with_sharing(feature_rows(spark, data_dir)).where("not is_flash"), min_rows=min_rows)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud probability behind every logged score of every model version."""
    return calibration.calibrate(calibration.score_outcomes(scored(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's purchases moved from all earlier months, to tell when models need new training."""
    gap = signup_purchase_gap("signup_time", "purchase_time")
    return drift.feature_drift(stored_enriched(spark, data_dir).withColumn("time_diff", gap))
