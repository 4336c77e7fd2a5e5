"""Case files: who bought on a user's device and address before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordered import running_totals


def first_purchase_keys(purchases: DataFrame) -> DataFrame:
    """Each user's earliest purchase time with the greatest device and address used then."""
    at = purchases.groupBy("user_id", "purchase_time").agg(F.max("device_id").alias("device_id"), F.max("ip_address").alias("ip_address"))
    return at.groupBy("user_id").agg(F.min(F.struct("purchase_time", "device_id", "ip_address")).alias("first")).select(
        "user_id", F.col("first.purchase_time").alias("bought_at"), "first.device_id", "first.ip_address")


def with_earlier_buyers(users: DataFrame, purchases: DataFrame, key: str, total: str, fraud: str) -> DataFrame:
    """``users`` with the distinct buyers who used their ``key`` before ``bought_at``, and those of them with fraud by then.

    Each buyer of a key counts from one instant on, so the counts are running
    totals over the key's instants, however busy it is.  A user's own purchases
    start at ``bought_at`` and never count.
    """
    buyers = purchases.where(F.col(key).isNotNull()).groupBy(key, "user_id").agg(
        F.min("purchase_time").alias("seen"), F.min(F.when(F.col("class") == 1, F.col("purchase_time"))).alias("caught"))
    events = buyers.select(key, F.inline(F.array(
        F.struct(F.col("seen").alias("bought_at"), F.lit(1).alias("buyers"), F.lit(0).alias("frauds")),
        F.struct(F.col("caught").alias("bought_at"), F.lit(0).alias("buyers"), F.lit(1).alias("frauds"))))).where("bought_at is not null")
    instants = events.groupBy(key, "bought_at").agg(F.sum("buyers").alias("buyers"), F.sum("frauds").alias("frauds"))
    earlier = running_totals(instants, [key], "bought_at", ["buyers", "frauds"]).select(
        key, "bought_at", F.col("buyers_before").alias(total), F.col("frauds_before").alias(fraud))
    # The user's own purchase is an instant of the key, so every user with a key finds theirs.
    return users.join(earlier, [key, "bought_at"], "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in (total, fraud)})


def case_files(held: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row for each of the ``held`` users (user_id, score) with the earlier buyers on their device and address."""
    files = held.select("user_id", "score").join(first_purchase_keys(purchases), "user_id")
    files = with_earlier_buyers(files, purchases, "device_id", "device_users", "device_fraud_users")
    files = with_earlier_buyers(files, purchases, "ip_address", "ip_users", "ip_fraud_users")
    return files.select("user_id", "score", "bought_at", "device_id", "ip_address",
                        "device_users", "device_fraud_users", "ip_users", "ip_fraud_users")
