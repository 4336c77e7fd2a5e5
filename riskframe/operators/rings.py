"""Rings of users who share devices and addresses, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.time import is_flash
from riskframe.operators.components import connected_components

MAX_IP_USERS = 100  # busier addresses are carrier gateways


def user_links(purchases: DataFrame, key: str, max_users: int | None = None) -> DataFrame:
    """Each user of a key linked to the key's smallest user, so n users need n - 1 links.

    Keys with more than ``max_users`` distinct users link nobody.
    """
    pairs = purchases.where(F.col(key).isNotNull() & F.col("user_id").isNotNull()).select(key, "user_id").distinct()
    keys = pairs.groupBy(key).agg(F.min("user_id").alias("b"), F.count("*").alias("users")).where("users > 1")
    if max_users is not None:
        keys = keys.where(F.col("users") <= max_users)
    return pairs.join(keys, key).where("user_id <> b").select(F.col("user_id").alias("a"), "b")


def ring_members(purchases: DataFrame, max_ip_users: int = MAX_IP_USERS) -> DataFrame:
    """(user_id, ring_id) of every user linked to another; a ring is named by its smallest user."""
    links = user_links(purchases, "device_id").unionByName(user_links(purchases, "ip_address", max_ip_users))
    return connected_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("ring_id"))


def ring_report(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Users, devices, addresses, fraud users and flash users of each ring."""
    rows = purchases.join(members, "user_id")
    users = rows.groupBy("ring_id", "user_id").agg(
        F.max((F.col("class") == 1).cast("int")).alias("fraud"), F.max(is_flash().cast("int")).alias("flash"))
    people = users.groupBy("ring_id").agg(
        F.count("*").alias("users"), F.sum("fraud").alias("fraud_users"), F.sum("flash").alias("flash_users"))
    keys = rows.groupBy("ring_id").agg(
        F.count_distinct("device_id").alias("devices"), F.count_distinct("ip_address").alias("ip_addresses"))
    return people.join(keys, "ring_id").select(
        "ring_id", "users", "devices", "ip_addresses",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("fraud_users", "flash_users")])
