"""Ranking features by importance, per model variant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.time import is_flash, weekday_name

CATEGORY_COLUMNS = ["source", "browser", "sex", "DOTW_purchase"]


def category_fraud_shares(purchases: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """An importance table built from the data: each category value's share of fraud rows.

    Populations: 'full' (all rows) and 'nonflash' (rows not purchased exactly
    one second after signup).  Importance of feature ``column_value`` is the
    population's fraud rows having that value over all its fraud rows (null
    when the population has none).  Columns: variant, feature, importance.
    """
    rows = purchases.select(*[c for c in columns if c != "DOTW_purchase"], "class",
                            weekday_name("purchase_time").alias("DOTW_purchase"),
                            is_flash().alias("is_flash"))
    populations = F.array(F.lit("full"), F.when(~F.col("is_flash"), F.lit("nonflash")))
    entries = F.array(*[F.when(F.col(c).isNotNull(), F.concat_ws("_", F.lit(c), F.col(c)))
                        for c in columns])
    long = (rows.select(F.explode(populations).alias("variant"), entries.alias("_entries"), "class")
            .filter(F.col("variant").isNotNull())
            .select("variant", F.explode("_entries").alias("feature"), "class")
            .filter(F.col("feature").isNotNull()))
    fraud = rows.select(F.explode(populations).alias("variant"), "class").filter(
        F.col("variant").isNotNull()).groupBy("variant").agg(
        F.count_if(F.col("class") == 1).alias("_fraud"))
    counts = long.groupBy("variant", "feature").agg(F.count_if(F.col("class") == 1).alias("_hits"))
    return counts.join(F.broadcast(fraud), "variant").select(
        "variant", "feature",
        F.try_divide(F.col("_hits").cast("double"), F.col("_fraud").cast("double")).alias("importance"))


def rank_importance(table: DataFrame) -> DataFrame:
    """Adds ``rank`` per variant: importance descending (nulls last), then feature name.

    An importance table has one row per (variant, feature), so each variant's
    window is bounded by the model's input count.
    """
    w = Window.partitionBy("variant").orderBy(F.col("importance").desc_nulls_last(), F.col("feature"))
    return table.withColumn("rank", F.row_number().over(w).cast("int"))


def top_features(table: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most important features of each variant."""
    return rank_importance(table).filter(F.col("rank") <= k).select("variant", "rank", "feature", "importance")


def compare_importance(table: DataFrame, k: int = 10, left: str = "full",
                       right: str = "nonflash") -> DataFrame:
    """Two variants' top ``k`` features side by side by rank."""
    ranked = rank_importance(table).filter(F.col("rank") <= k)
    a = ranked.filter(F.col("variant") == left).select(
        "rank", F.col("feature").alias(f"{left}_feature"), F.col("importance").alias(f"{left}_importance"))
    b = ranked.filter(F.col("variant") == right).select(
        "rank", F.col("feature").alias(f"{right}_feature"), F.col("importance").alias(f"{right}_importance"))
    return a.join(b, "rank", "full_outer").select(
        "rank", f"{left}_feature", f"{left}_importance", f"{right}_feature", f"{right}_importance")
