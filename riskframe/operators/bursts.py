"""Bursts of signups: different users who sign up on one device within moments of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordered import running_totals, with_previous


def signup_bursts(purchases: DataFrame, max_gap: float = 60.0) -> DataFrame:
    """Runs of signups at most ``max_gap`` seconds apart on a device, with two users or more.

    Instants, not users, are put in order, over ranges of devices and times, so
    one device with a third of all signups is spread over many tasks.
    """
    signups = purchases.where("device_id is not null").groupBy("device_id", "user_id", "signup_time").agg(
        F.max((F.col("class") == 1).cast("int")).alias("fraud"))
    instants = with_previous(signups.groupBy("device_id", "signup_time").agg(F.count("*").alias("signups")), ["device_id"], "signup_time")
    gap = F.timestamp_diff("MICROSECOND", F.col("signup_time_previous"), F.col("signup_time")) / 1e6
    instants = instants.withColumn("gap", F.when(gap <= max_gap, gap)).withColumn("begins", F.col("gap").isNull().cast("int"))
    runs = running_totals(instants, ["device_id"], "signup_time", ["begins"]).select(
        "device_id", "signup_time", (F.col("begins_before") + F.col("begins")).alias("run"),
        F.when(F.col("signups") > 1, 0.0).otherwise(F.col("gap")).alias("least"),
        F.coalesce("gap", F.when(F.col("signups") > 1, 0.0)).alias("most"))
    users = signups.join(runs, ["device_id", "signup_time"]).groupBy("device_id", "run", "user_id").agg(
        F.max("fraud").alias("fraud"), F.min("signup_time").alias("first"), F.max("signup_time").alias("last"),
        F.min("least").alias("least"), F.max("most").alias("most"))
    return users.groupBy("device_id", "run").agg(
        F.min("first").alias("first_signup"), F.max("last").alias("last_signup"), F.count("user_id").alias("users"),
        F.count_if(F.col("fraud") == 1).alias("fraud_users"), F.min("least").alias("min_gap_seconds"),
        F.max("most").alias("max_gap_seconds")).where("users > 1").drop("run")
