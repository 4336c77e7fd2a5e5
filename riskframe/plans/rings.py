"""Fraud rings among the shop's users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import rings
from riskframe.plans.base import store_for
from riskframe.sources.tables import read_purchases

MEMBERS_TABLE = "ring_members"

# Labels spread from user to user until none changes, so this suits small tables only.
FRAUD_RINGS_SQL = """
WITH RECURSIVE ip AS (SELECT ip_address FROM purchases GROUP BY 1 HAVING count(DISTINCT user_id) <= 100),
hubs AS (
  SELECT DISTINCT user_id, 'd' || device_id AS hub FROM purchases WHERE device_id IS NOT NULL
  UNION SELECT DISTINCT user_id, 'i' || ip_address FROM purchases JOIN ip USING (ip_address)),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM hubs a JOIN hubs b USING (hub) WHERE a.user_id <> b.user_id),
reached AS (SELECT DISTINCT a AS node, a AS seen FROM links UNION SELECT node, b FROM reached JOIN links ON seen = a),
members AS (SELECT node AS user_id, min(seen) AS ring_id FROM reached GROUP BY 1)
SELECT ring_id, count(DISTINCT user_id) AS users, count(DISTINCT device_id) AS devices, count(DISTINCT ip_address) AS ip_addresses,
       count(DISTINCT user_id) FILTER (WHERE class = 1) AS fraud_users,
       count(DISTINCT user_id) FILTER (WHERE date_diff('microsecond', signup_time, purchase_time) = 1000000) AS flash_users
FROM purchases JOIN members USING (user_id) GROUP BY 1
"""


def ring_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored membership table (user_id, ring_id), found on first use."""
    return store_for(spark, data_dir).get_or_build(MEMBERS_TABLE, lambda: rings.ring_members(read_purchases(spark, data_dir)))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, shared keys and fraud of every ring; stores each ring user with their ring."""
    return rings.ring_report(read_purchases(spark, data_dir), ring_members(spark, data_dir))
