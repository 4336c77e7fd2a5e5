"""Evaluation and decision jobs over the logged model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import evaluate as ev
from riskframe.operators import scores as sc
from riskframe.plans.base import store_for
from riskframe.sources.tables import read_purchases, read_score_log

# Scored users (label and flash flag from the earliest purchase, split by
# user id) and the three variants, as DuckDB CTEs.
SCORED_CTE = """
first_t AS (SELECT user_id, min(purchase_time) AS t FROM purchases GROUP BY user_id),
lab AS (SELECT p.user_id, CAST(max(p.class) AS INTEGER) AS class,
               bool_or(coalesce(date_diff('microsecond', p.signup_time, p.purchase_time) = 1000000, false)) AS is_flash
        FROM purchases p JOIN first_t f ON p.user_id = f.user_id AND p.purchase_time = f.t
        GROUP BY p.user_id),
pairs AS (SELECT user_id, model_version, max(score) AS score FROM score_log
          WHERE score IS NOT NULL GROUP BY user_id, model_version),
sc AS (SELECT pairs.*, lab.class, lab.is_flash,
              CASE WHEN pairs.user_id % 100 < 33 THEN 'test' ELSE 'val' END AS split
       FROM pairs JOIN lab USING (user_id)),
hyb AS (SELECT user_id, any_value(split) AS split, any_value(class) AS class,
               any_value(is_flash) AS is_flash,
               CASE WHEN any_value(is_flash) THEN 1.0
                    ELSE max(score) FILTER (WHERE model_version = 'nonflash_a') END AS score,
               CASE WHEN any_value(is_flash) THEN 'rule' ELSE 'model' END AS decided_by
        FROM sc GROUP BY user_id
        HAVING any_value(is_flash) OR max(score) FILTER (WHERE model_version = 'nonflash_a') IS NOT NULL),
v AS (SELECT 'full' AS variant, split, user_id, class, score FROM sc WHERE model_version = 'full_a'
      UNION ALL SELECT 'nonflash', split, user_id, class, score FROM sc
                WHERE model_version = 'nonflash_a' AND NOT is_flash
      UNION ALL SELECT 'hybrid', split, user_id, class, score FROM hyb),
conf AS (SELECT variant, split,
                count(*) FILTER (WHERE class = 0 AND NOT score > 0.1) AS tn,
                count(*) FILTER (WHERE class = 0 AND score > 0.1) AS fp,
                count(*) FILTER (WHERE class = 1 AND NOT score > 0.1) AS fn,
                count(*) FILTER (WHERE class = 1 AND score > 0.1) AS tp
         FROM v GROUP BY variant, split),
cnt AS (SELECT variant, split, score, count(*) FILTER (WHERE class = 1) AS pos,
               count(*) FILTER (WHERE class = 0) AS neg
        FROM v WHERE score IS NOT NULL GROUP BY variant, split, score),
run AS (SELECT *,
          coalesce(sum(pos) OVER (PARTITION BY variant, split ORDER BY score DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_before,
          coalesce(sum(neg) OVER (PARTITION BY variant, split ORDER BY score DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
        FROM cnt),
tot AS (SELECT variant, split, sum(pos) AS P, sum(neg) AS N FROM cnt GROUP BY variant, split),
auc AS (SELECT variant, split,
               CASE WHEN P > 0 AND N > 0 THEN sum(neg * (pos_before + pos / 2.0)) / (P * N) END AS auc
        FROM run JOIN tot USING (variant, split) GROUP BY variant, split, P, N)
"""

THRESHOLD_PREDICTION_SQL = "WITH " + SCORED_CTE + """
SELECT user_id, model_version, split, class, is_flash, score, score > 0.1 AS prediction FROM sc
"""

HYBRID_SCORE_SQL = "WITH " + SCORED_CTE + "SELECT user_id, split, class, is_flash, score, decided_by FROM hyb"

UNION_COHORTS_SQL = "WITH " + SCORED_CTE + """
SELECT user_id, split, class, is_flash, score, decided_by AS cohort FROM hyb
"""

POLICY_IMPACT_SQL = "WITH " + SCORED_CTE + """,
val AS (SELECT p.user_id, coalesce(max(p.purchase_value), 0) AS value
        FROM purchases p JOIN first_t f ON p.user_id = f.user_id AND p.purchase_time = f.t GROUP BY p.user_id),
u AS (SELECT CASE WHEN score <= 0.1 THEN 'allow' WHEN score <= 0.5 THEN 'verify' ELSE 'hold' END AS tier, class, value
      FROM hyb JOIN val USING (user_id))
SELECT tier, count(value) AS users, count(value) FILTER (WHERE class = 1) AS fraud_users,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS value, CAST(coalesce(sum(value) FILTER (WHERE class = 1), 0) AS BIGINT) AS fraud_value
FROM (VALUES ('allow'), ('verify'), ('hold')) t(tier) LEFT JOIN u USING (tier) GROUP BY tier
"""

RISK_TIERS_SQL = "WITH " + SCORED_CTE + """
SELECT user_id, score, CASE WHEN score <= 0.1 THEN 'allow' WHEN score <= 0.5 THEN 'verify'
                            ELSE 'hold' END AS tier
FROM hyb
"""

CONFUSION_COUNTS_SQL = "WITH " + SCORED_CTE + "SELECT * FROM conf"

ACCURACY_SQL = "WITH " + SCORED_CTE + """
SELECT variant, split, (tp + tn) / (tn + fp + fn + tp) AS accuracy FROM conf
"""

PRECISION_SQL = "WITH " + SCORED_CTE + """
SELECT variant, split, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision FROM conf
"""

RECALL_SQL = "WITH " + SCORED_CTE + """
SELECT variant, split, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM conf
"""

ROC_POINTS_SQL = "WITH " + SCORED_CTE + """
SELECT run.variant, run.split, run.score AS threshold,
       CASE WHEN N > 0 THEN (neg_before + neg) / N END AS fpr,
       CASE WHEN P > 0 THEN (pos_before + pos) / P END AS tpr
FROM run JOIN tot USING (variant, split)
UNION ALL
SELECT variant, split, 'Infinity'::DOUBLE, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM tot
"""

ROC_AUC_SQL = "WITH " + SCORED_CTE + "SELECT variant, split, auc FROM auc"

METRICS_REPORT_SQL = "WITH " + SCORED_CTE + """,
m AS (SELECT variant, split, tn, fp, fn, tp,
             (tp + tn) / (tn + fp + fn + tp) AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
             CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
             auc.auc
      FROM conf LEFT JOIN auc USING (variant, split)),
long AS (UNPIVOT (SELECT variant, split, CAST(tn AS DOUBLE) AS tn, CAST(fp AS DOUBLE) AS fp,
                         CAST(fn AS DOUBLE) AS fn, CAST(tp AS DOUBLE) AS tp, accuracy, precision,
                         recall, f1, auc FROM m)
         ON tn, fp, fn, tp, accuracy, precision, recall, f1, auc INTO NAME metric VALUE value)
SELECT variant, metric, max(value) FILTER (WHERE split = 'val') AS val,
       max(value) FILTER (WHERE split = 'test') AS test
FROM long GROUP BY variant, metric
"""

COMPARE_VARIANTS_SQL = "WITH " + SCORED_CTE + """,
sz AS (SELECT variant, split, count(*) AS users, count(*) FILTER (WHERE class = 1) AS fraud_users
       FROM v GROUP BY variant, split)
SELECT sz.variant, sz.split, sz.users, sz.fraud_users, a.auc, a.auc - b.auc AS auc_gain
FROM sz LEFT JOIN auc a USING (variant, split)
LEFT JOIN (SELECT split, auc FROM auc WHERE variant = 'full') b ON sz.split = b.split
"""

THRESHOLD_SWEEP_SQL = "WITH " + SCORED_CTE + """,
th AS (SELECT round(i * 0.05, 2) AS threshold FROM range(21) t(i)),
sw AS (SELECT variant, split, threshold,
              CAST(sum(CASE WHEN score > threshold THEN pos ELSE 0 END) AS BIGINT) AS tp,
              CAST(sum(CASE WHEN score > threshold THEN neg ELSE 0 END) AS BIGINT) AS fp,
              CAST(sum(pos) - sum(CASE WHEN score > threshold THEN pos ELSE 0 END) AS BIGINT) AS fn
       FROM cnt, th GROUP BY variant, split, threshold)
SELECT variant, split, threshold, tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
FROM sw
"""

CLEAN_SCORE_LOG_SQL = """
WITH users AS (SELECT DISTINCT user_id FROM purchases)
SELECT s.user_id, s.model_version, max(s.score) AS score, min(s.scored_at) AS scored_at,
       bool_or(u.user_id IS NOT NULL) AS known_user
FROM score_log s LEFT JOIN users u ON s.user_id = u.user_id
GROUP BY s.user_id, s.model_version HAVING max(s.score) IS NOT NULL
"""

CLEAN_SCORES_TABLE = "clean_scores"


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users' score pairs with label, flash flag and split."""
    return sc.scored_users(read_score_log(spark, data_dir), read_purchases(spark, data_dir))


def variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of (variant, split, user_id, class, score) for the three variants."""
    return sc.variant_scores(scored(spark, data_dir))


def clean_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score per (user, model version), flagging users absent from purchases; stored."""
    pairs = sc.score_pairs(read_score_log(spark, data_dir))
    users = read_purchases(spark, data_dir).select("user_id").distinct().withColumn("known_user", F.lit(True))
    cleaned = pairs.join(users, "user_id", "left").select(
        "user_id", "model_version", "score", "scored_at",
        F.coalesce("known_user", F.lit(False)).alias("known_user"))
    store = store_for(spark, data_dir)
    store.write(CLEAN_SCORES_TABLE, cleaned)
    return store.read(CLEAN_SCORES_TABLE)


def threshold_prediction(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Fraud prediction of every logged score: score strictly above the threshold."""
    return sc.threshold_prediction(scored(spark, data_dir), threshold)


def hybrid_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flash users score 1.0 by rule, others their non-flash model score."""
    return sc.hybrid_scores(scored(spark, data_dir))


def union_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule-scored flash cohort appended to the model-scored non-flash cohort."""
    return sc.union_cohorts(scored(spark, data_dir))


def risk_tiers(spark: SparkSession, data_dir: str, low: float = 0.1, high: float = 0.5) -> DataFrame:
    """allow, verify or hold for each user by hybrid score."""
    return sc.risk_tiers(sc.hybrid_scores(scored(spark, data_dir)), low, high).select(
        "user_id", "score", "tier")


def policy_impact(spark: SparkSession, data_dir: str, low: float = 0.1, high: float = 0.5) -> DataFrame:
    """What each risk tier costs and saves: its users, fraud users and the value of their first purchases.

    Of purchases at a user's earliest time the greatest value counts; a missing one is 0.
    """
    early = F.min(F.struct("purchase_time", F.col("purchase_value").isNull().alias("missing"), (-F.col("purchase_value")).alias("cost")))
    first = read_purchases(spark, data_dir).groupBy("user_id").agg(early.alias("first")).select(
        "user_id", F.coalesce(-F.col("first.cost"), F.lit(0)).alias("value"))
    users = sc.risk_tiers(sc.hybrid_scores(scored(spark, data_dir)), low, high).join(first, "user_id")
    fraud = F.col("class") == 1
    totals = users.groupBy("tier").agg(F.count("*").alias("users"), F.count_if(fraud).alias("fraud_users"), F.sum("value").alias("value"),
                                       F.sum(F.when(fraud, F.col("value"))).alias("fraud_value"))
    tiers = spark.createDataFrame([("allow",), ("verify",), ("hold",)], "tier string")
    return tiers.join(F.broadcast(totals), "tier", "left").select(
        "tier", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("users", "fraud_users", "value", "fraud_value")])


def confusion_counts(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """tn, fp, fn, tp of each variant and split."""
    return ev.confusion_counts(variants(spark, data_dir), threshold)


def accuracy(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Share of correctly predicted users per variant and split."""
    return ev.with_rates(ev.confusion_counts(variants(spark, data_dir), threshold)).select(
        "variant", "split", "accuracy")


def precision(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Share of predicted fraud users that are fraud; 0 when nothing is predicted."""
    return ev.with_rates(ev.confusion_counts(variants(spark, data_dir), threshold)).select(
        "variant", "split", "precision")


def recall(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Share of fraud users predicted fraud; 0 when there is no fraud."""
    return ev.with_rates(ev.confusion_counts(variants(spark, data_dir), threshold)).select(
        "variant", "split", "recall")


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver operating curve of each variant and split."""
    return ev.roc_points(variants(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the curve of each variant and split, ties counting half."""
    return ev.roc_auc(variants(spark, data_dir))


def metrics_report(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """The nine evaluation figures of each variant, validation and test side by side."""
    return ev.metrics_report(variants(spark, data_dir), threshold)


def compare_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, fraud users, AUC and gain over the full model per variant and split."""
    return ev.compare_variants(variants(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and error counts at thresholds 0.00 to 1.00 in steps of 0.05."""
    return ev.threshold_sweep(variants(spark, data_dir))
