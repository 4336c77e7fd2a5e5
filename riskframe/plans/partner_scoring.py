"""Scoring another shop's purchases with the models trained on this shop's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import model as md
from riskframe.operators.features import device_stats
from riskframe.operators.group_stats import attach
from riskframe.operators.range_join import range_join
from riskframe.plans.base import range_plan
from riskframe.plans.modelling import published_model
from riskframe.plans.quality import ingest_partner_feed
from riskframe.sources.tables import read_ip_ranges


def in_first_country(rows: DataFrame, ranges: DataFrame, plan=None) -> DataFrame:
    """Each distinct row with the first of its address's countries by code point; null if there is none."""
    placed = range_join(rows, ranges, "ip_address", "lower_bound_ip_address", "upper_bound_ip_address", plan=plan)
    return placed.groupBy(*rows.columns).agg(F.min("country").alias("country"))


def score_partner_purchases(spark: SparkSession, data_dir: str, trees: int = md.TREES) -> DataFrame:
    """Country, flash flag, hybrid score and risk tier of every good line of the partner feed.

    Uses the published models and their preparation and trains nothing; fails
    if none were published.  A device's users and spend are those in the feed;
    countries are as large as in the shop's own purchases.
    """
    model = published_model(spark, data_dir, trees)
    lines = ingest_partner_feed(spark, data_dir)
    placed = attach(in_first_country(lines, read_ip_ranges(spark, data_dir), range_plan(spark, data_dir)),
                    device_stats(lines, sized=True), "device_id").withColumn("placed_in", F.col("country"))
    scored = model.score(placed, ["file_name", "line_no", "user_id", "placed_in"])
    return scored.select("file_name", "line_no", "user_id", F.col("placed_in").alias("country"), "is_flash", "score", "tier")
