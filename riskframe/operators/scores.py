"""Scored users, model variants and the flash rule.

A user's label and flash flag come from their earliest purchase: on a tie in
purchase time the greatest label wins, and the user is flash if any tied row
is.  Both are taken with one hash aggregate of ordered structs (mergeable
map-side, so a user with very many rows is pre-aggregated).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.time import is_flash

FULL_MODEL = "full_a"
NONFLASH_MODEL = "nonflash_a"


def user_labels(purchases: DataFrame) -> DataFrame:
    """One row per user: class and is_flash of the earliest purchase."""
    rows = purchases.select("user_id", "purchase_time", "class", is_flash().alias("_flash"))
    agg = rows.groupBy("user_id").agg(
        F.min(F.struct("purchase_time", (-F.col("class")).alias("neg_class"))).alias("_c"),
        F.min(F.struct("purchase_time", (~F.col("_flash")).alias("not_flash"))).alias("_f"))
    return agg.select("user_id", (-F.col("_c.neg_class")).cast("int").alias("class"),
                      (~F.col("_f.not_flash")).alias("is_flash"))


def evaluation_split(user_id: Column | None = None) -> Column:
    """The split of a logged score: 'test' when user_id mod 100 is below 33, else 'val'."""
    uid = F.col("user_id") if user_id is None else user_id
    return F.when(uid % 100 < 33, F.lit("test")).otherwise(F.lit("val"))


def score_pairs(score_log: DataFrame) -> DataFrame:
    """One row per (user, model version) with a non-null score; repeats count once.

    ``scored_at`` is the earliest time logged for the pair.
    """
    return score_log.groupBy("user_id", "model_version").agg(
        F.max("score").alias("score"), F.min("scored_at").alias("scored_at")).filter(
        F.col("score").isNotNull())


def scored_users(score_log: DataFrame, purchases: DataFrame) -> DataFrame:
    """Score pairs of known users with label, flash flag and split."""
    return (score_pairs(score_log).join(user_labels(purchases), "user_id", "inner")
            .withColumn("split", evaluation_split()))


def hybrid_scores(scored: DataFrame) -> DataFrame:
    """Flash users score 1.0 by rule; others keep their non-flash model score.

    One row per user having any scored pair that is flash or has a non-flash
    model score; ``decided_by`` is 'rule' or 'model'.
    """
    per_user = scored.groupBy("user_id", "split", "class", "is_flash").agg(
        F.max(F.when(F.col("model_version") == NONFLASH_MODEL, F.col("score"))).alias("_nf"))
    kept = per_user.filter(F.col("is_flash") | F.col("_nf").isNotNull())
    return kept.select(
        "user_id", "split", "class", "is_flash",
        F.when(F.col("is_flash"), F.lit(1.0)).otherwise(F.col("_nf")).alias("score"),
        F.when(F.col("is_flash"), F.lit("rule")).otherwise(F.lit("model")).alias("decided_by"))


def variant_scores(scored: DataFrame) -> DataFrame:
    """The three variants in one table: variant, split, user_id, class, score.

    full: the full model's scores of all users; nonflash: the non-flash
    model's scores of non-flash users; hybrid: the flash rule plus the
    non-flash model.
    """
    cols = ["variant", "split", "user_id", "class", "score"]
    full = scored.filter(F.col("model_version") == FULL_MODEL).withColumn("variant", F.lit("full"))
    nonflash = scored.filter((F.col("model_version") == NONFLASH_MODEL) & ~F.col("is_flash")).withColumn(
        "variant", F.lit("nonflash"))
    hybrid = hybrid_scores(scored).withColumn("variant", F.lit("hybrid"))
    return full.select(*cols).unionByName(nonflash.select(*cols)).unionByName(hybrid.select(*cols))


def union_cohorts(scored: DataFrame) -> DataFrame:
    """The model-scored non-flash cohort appended to the rule-scored flash cohort."""
    hybrid = hybrid_scores(scored)
    model = hybrid.filter(~F.col("is_flash")).withColumn("cohort", F.lit("model"))
    rule = hybrid.filter(F.col("is_flash")).withColumn("cohort", F.lit("rule"))
    cols = ["user_id", "split", "class", "is_flash", "score", "cohort"]
    return model.select(*cols).unionByName(rule.select(*cols))


def threshold_prediction(scored: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Predict fraud when the score is strictly above ``threshold``."""
    return scored.select("user_id", "model_version", "split", "class", "is_flash", "score",
                         (F.col("score") > F.lit(threshold)).alias("prediction"))


def risk_tiers(scores: DataFrame, low: float = 0.1, high: float = 0.5) -> DataFrame:
    """'allow' up to ``low``, 'verify' up to ``high``, 'hold' above; boundaries take the lower tier."""
    tier = (F.when(F.col("score") <= low, F.lit("allow"))
            .when(F.col("score") <= high, F.lit("verify"))
            .otherwise(F.lit("hold")))
    return scores.withColumn("tier", F.when(F.col("score").isNotNull(), tier))
