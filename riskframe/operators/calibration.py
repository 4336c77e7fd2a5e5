"""Fraud probabilities from logged scores, by isotonic regression."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.scores import NONFLASH_MODEL
from riskframe.session import checkpoint_root


def score_outcomes(scored: DataFrame) -> DataFrame:
    """Users and fraud users at each score of each model version; the non-flash model judges no flash users."""
    judged = scored.where((F.col("model_version") != NONFLASH_MODEL) | ~F.col("is_flash"))
    return judged.groupBy("model_version", "score").agg(F.count("*").alias("users"), F.count_if(F.col("class") == 1).alias("fraud_users"))


def calibrate(outcomes: DataFrame) -> DataFrame:
    """``outcomes`` with ``calibrated``: per version, the rising function of the score that fits the labels best.

    Scores are pooled range by range before the ranges are merged on Spark's
    driver.  Pools have rising rates of whole users, and n users allow only some
    n^(2/3) different ones, so few are left to merge.  One model is fitted for
    each version deployed.
    """
    checkpoint_root(outcomes.sparkSession)
    rates = outcomes.withColumn("rate", F.col("fraud_users") / F.col("users")).checkpoint()
    regression = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="users", predictionCol="calibrated")
    fitted = [rates.where("false").withColumn("calibrated", F.lit(0.0))]
    for version in rates.select("model_version").distinct().collect():
        own = rates.where(F.col("model_version") == version["model_version"])
        fitted.append(regression.fit(own).transform(own))
    return reduce(DataFrame.unionByName, fitted).select("model_version", "score", "users", "fraud_users", "calibrated")
