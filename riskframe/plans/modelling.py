"""Modelling jobs: split, preparation, boosted trees, scores and the full study.

Fitted state (the preparation and both models) and the feature matrix are
stored in the shared work folder once per input, so the jobs that need them
share one fit.  The study trains a full model on all training rows and a
non-flash model on training rows that are not flash purchases, then compares
the full model, the non-flash model and the hybrid (flash rule plus non-flash
model) on validation and test rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import evaluate as ev
from riskframe.operators import model as md
from riskframe.operators.boosting import BoostedTrees
from riskframe.operators.encoding import rank_distinct
from riskframe.operators.explain import explain
from riskframe.operators.features import with_time_features
from riskframe.operators.importance import compare_importance
from riskframe.operators.prepare import CATEGORICAL, MODEL_INPUTS
from riskframe.operators.scores import risk_tiers, user_labels
from riskframe.operators.split import assign_split, split_of
from riskframe.plans.base import feature_rows, store_for
from riskframe.sources.store import TableStore
from riskframe.sources.tables import read_purchases

MODEL_MARKERS = ("_SUCCESS",)


def train_val_test_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Every distinct user assigned to train, val or test (70 / 20.1 / 9.9) by hash."""
    users = read_purchases(spark, data_dir).select("user_id").distinct()
    return assign_split(users, seed)


def split_cohorts(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Users and fraud users per (split, flash cohort), without drawing again."""
    labels = user_labels(read_purchases(spark, data_dir)).withColumn("split", split_of(F.col("user_id"), seed))
    return labels.groupBy("split", "is_flash").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("class") == 1).alias("fraud_users"))


def preparation_state(spark: SparkSession, data_dir: str) -> md.PreparationState:
    """The fitted preparation for this input, fitted and stored on first use."""
    store = store_for(spark, data_dir)
    table = store.get_or_build("preparation", lambda: spark.createDataFrame(
        [(md.fit_preparation(feature_rows(spark, data_dir)).to_json(),)], "state string"))
    return md.PreparationState.from_json(table.first()["state"])


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows: imputed, binned, logged, devices rank-encoded, categories one-hot."""
    state = preparation_state(spark, data_dir)
    rows = md.prepare(feature_rows(spark, data_dir), state).drop(*CATEGORICAL)
    codes = rank_distinct(rows, "device_id", "device_code")
    return (rows.join(codes, "device_id", "left")
            .withColumn("device_id", F.col("device_code")).drop("device_code")
            .select(*rows.columns))


def matrix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The stored feature matrix with each row's split."""
    store = store_for(spark, data_dir)

    def build() -> DataFrame:
        state = preparation_state(spark, data_dir)
        prepared = md.prepare(feature_rows(spark, data_dir), state)
        return assign_split(md.feature_matrix(prepared, state), seed)

    return store.get_or_build(f"matrix_seed{seed}", build)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared row's key, split, flash flag, input vector and label."""
    return matrix(spark, data_dir).select("user_id", "split", "is_flash", "features", "label")


def model_path(spark: SparkSession, data_dir: str, variant: str, trees: int = md.TREES) -> str:
    """Where the model of ``variant`` ('full' or 'nonflash') is stored; it is trained on first use."""
    store = store_for(spark, data_dir)
    name = f"model_{variant}_{trees}"
    path = store.latest(name, MODEL_MARKERS)
    if path is None:
        rows = matrix(spark, data_dir).filter(F.col("split") == "train")
        if variant == "nonflash":
            rows = rows.filter(~F.col("is_flash"))
        model = md.train_boosted_trees(rows, trees=trees)
        path = store.new_run(name)
        model.save(spark, path)
    return path


def trained_model(spark: SparkSession, data_dir: str, variant: str, trees: int = md.TREES) -> BoostedTrees:
    """The stored model of ``variant``."""
    return BoostedTrees.load(spark, model_path(spark, data_dir, variant, trees))


def publish_models(spark: SparkSession, data_dir: str, trees: int = md.TREES) -> None:
    """Make the folder's current models the ones that later purchases are scored with.

    They are trained first if need be.  The published version holds the fitted
    preparation, both models and the country sizes; it stays as it is when
    purchases arrive, until this is called again.
    """
    trained_models(spark, data_dir, trees)
    store = store_for(spark, data_dir)
    sizes = feature_rows(spark, data_dir).where("country is not null").groupBy("country").agg(F.count("*").alias("country_count"))
    row = (preparation_state(spark, data_dir).to_json(), store.write("country_sizes", sizes),
           *[store.latest(f"model_{variant}_{trees}", MODEL_MARKERS) for variant in ("full", "nonflash")])
    published_store(spark, data_dir).write(f"hybrid_{trees}", spark.createDataFrame([row], VERSION).coalesce(1))


VERSION = "preparation string, country_sizes string, full string, nonflash string"


def published_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Where published versions lie, whatever files the folder has gained since."""
    return TableStore(spark, data_dir, namespace="published")


def published_version(spark: SparkSession, data_dir: str, trees: int = md.TREES) -> DataFrame:
    """The newest published version, published now if there is none."""
    if published_store(spark, data_dir).latest(f"hybrid_{trees}") is None:
        publish_models(spark, data_dir, trees)
    return published_store(spark, data_dir).read(f"hybrid_{trees}")


@dataclass
class HybridModel:
    """A published version, ready to score purchases."""

    preparation: md.PreparationState
    country_sizes: DataFrame
    full: BoostedTrees
    nonflash: BoostedTrees

    @classmethod
    def load(cls, spark: SparkSession, version: DataFrame) -> HybridModel:
        row = version.first()
        return cls(md.PreparationState.from_json(row["preparation"]), spark.read.parquet(row["country_sizes"]),
                   BoostedTrees.load(spark, row["full"]), BoostedTrees.load(spark, row["nonflash"]))

    def score(self, placed: DataFrame, keep: list[str]) -> DataFrame:
        """``keep``, is_flash, class, both models' scores, the hybrid ``score`` and ``tier`` of each row.

        ``placed`` has purchases with their country, device_id_unique_users and
        total_purchase.  Countries that training never met count as small.
        """
        rows = with_time_features(placed.join(F.broadcast(self.country_sizes), "country", "left")).withColumns({
            "country_count": F.when(F.col("country").isNotNull(), F.coalesce("country_count", F.lit(0))),
            "_kept": F.struct(*keep)})
        matrix = md.feature_matrix(md.prepare(rows, self.preparation, keep=["_kept"]), self.preparation)
        scored = md.score(self.full, matrix).withColumnRenamed("score", "full_score")
        scored = md.score(self.nonflash, scored).withColumnRenamed("score", "nonflash_score")
        hybrid = F.when(F.col("is_flash"), F.lit(1.0)).otherwise(F.col("nonflash_score"))
        return risk_tiers(scored.withColumn("score", hybrid)).select(
            "_kept.*", "is_flash", F.col("label").cast("int").alias("class"), "full_score", "nonflash_score", "score", "tier")


def published_model(spark: SparkSession, data_dir: str, trees: int = md.TREES) -> HybridModel:
    """The newest published version; fails clearly if ``publish_models`` never ran."""
    return HybridModel.load(spark, published_store(spark, data_dir).read(f"hybrid_{trees}"))


def trained_models(spark: SparkSession, data_dir: str, trees: int = md.TREES) -> dict[str, BoostedTrees]:
    """Both models.  Missing ones are trained at the same time, as neither fills a cluster."""
    matrix(spark, data_dir)  # stored before both read it
    with ThreadPoolExecutor(2) as pool:
        runs = {v: pool.submit(inheritable_thread_target(spark)(trained_model), spark, data_dir, v, trees)
                for v in ("full", "nonflash")}
        return {variant: run.result() for variant, run in runs.items()}


def train_boosted_trees(spark: SparkSession, data_dir: str, trees: int = md.TREES) -> DataFrame:
    """Fit (or load) the full and non-flash models; one summary row per model."""
    state = preparation_state(spark, data_dir)
    train = matrix(spark, data_dir).filter(F.col("split") == "train")
    rows = []
    for variant, model in trained_models(spark, data_dir, trees).items():
        part = train if variant == "full" else train.filter(~F.col("is_flash"))
        rows.append((variant, len(model.roots), md.DEPTH, md.STEP, part.count(), len(state.inputs)))
    return spark.createDataFrame(
        rows, "variant string, trees int, depth int, step double, train_rows bigint, inputs int")


def score_probability(spark: SparkSession, data_dir: str, trees: int = md.TREES) -> DataFrame:
    """Each validation and test row's fraud probability under both models.

    The non-flash model scores non-flash rows only.
    """
    held = matrix(spark, data_dir).filter(F.col("split").isin("val", "test"))
    cols = ["variant", "split", "user_id", "is_flash", F.col("label").cast("int").alias("class"), "score"]
    models = trained_models(spark, data_dir, trees)
    full = md.score(models["full"], held).withColumn("variant", F.lit("full"))
    nonflash = md.score(models["nonflash"],
                        held.filter(~F.col("is_flash"))).withColumn("variant", F.lit("nonflash"))
    return full.select(*cols).unionByName(nonflash.select(*cols))


def model_variants(spark: SparkSession, data_dir: str, trees: int = md.TREES) -> DataFrame:
    """Full, non-flash and hybrid scores of the held-out rows, for evaluation."""
    scores = score_probability(spark, data_dir, trees)
    flash = matrix(spark, data_dir).filter(F.col("split").isin("val", "test") & F.col("is_flash")).select(
        F.lit("hybrid").alias("variant"), "split", "user_id", "is_flash",
        F.col("label").cast("int").alias("class"), F.lit(1.0).alias("score"))
    hybrid = scores.filter(F.col("variant") == "nonflash").withColumn("variant", F.lit("hybrid"))
    return scores.unionByName(hybrid).unionByName(flash)


def feature_importance(spark: SparkSession, data_dir: str, trees: int = md.TREES) -> DataFrame:
    """Normalised importance of every model input, per model."""
    state = preparation_state(spark, data_dir)
    parts = [md.importances(spark, model, state.inputs, v)
             for v, model in trained_models(spark, data_dir, trees).items()]
    return parts[0].unionByName(parts[1])


def fraud_experiment(spark: SparkSession, data_dir: str, trees: int = md.TREES) -> DataFrame:
    """The whole study: enrich, featurise, prepare, split, train both models, score,
    combine into the hybrid and report every metric of every variant on validation
    and test rows (variant, metric, val, test)."""
    return ev.metrics_report(model_variants(spark, data_dir, trees))


def model_roc_curves(spark: SparkSession, data_dir: str, trees: int = md.TREES) -> DataFrame:
    """Receiver operating curves of the trained full, non-flash and hybrid models."""
    return ev.roc_points(model_variants(spark, data_dir, trees))


def model_top_features(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most important inputs of both trained models, side by side by rank."""
    return compare_importance(feature_importance(spark, data_dir), k)


def explain_scores(spark: SparkSession, data_dir: str, trees: int = md.TREES) -> DataFrame:
    """How far each input raised or lowered the non-flash model's score of every held-out row it judges."""
    model = trained_model(spark, data_dir, "nonflash", trees)
    held = matrix(spark, data_dir).where("split in ('val', 'test') and not is_flash").select("user_id", "features")
    explained = explain(model, md.score(model, held), preparation_state(spark, data_dir))
    return explained.select("user_id", "score", "base", *[f"{name}_effect" for name in MODEL_INPUTS])


TUNED_MODEL = "tuned_model"


def tune_model(spark: SparkSession, data_dir: str, depths: tuple[int, ...] = (3, 5), steps: tuple[float, ...] = (0.05, 0.1),
               trees: int = md.TREES) -> DataFrame:
    """Choose the non-flash model's depth and learning rate on validation users; test users judge the winner only.

    The winner is stored as ``tuned_model``.  Candidates are trained two at a time.
    """
    rows = matrix(spark, data_dir).where("not is_flash")
    train = rows.where("split = 'train'")

    def candidate(depth: int, step: float) -> tuple[int, float, float | None, BoostedTrees]:
        if (depth, step) == (md.DEPTH, md.STEP):
            model = trained_model(spark, data_dir, "nonflash", trees)
        else:
            model = md.train_boosted_trees(train, trees, depth, step)
        return depth, step, area(model, "val"), model

    def area(model: BoostedTrees, split: str) -> float | None:
        found = ev.roc_auc(md.score(model, rows.where(F.col("split") == split)).withColumn("class", F.col("label").cast("int")), ["split"])
        return next((r["auc"] for r in found.collect()), None)

    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(candidate), depth, step) for depth in depths for step in steps]
        found = [run.result() for run in runs]
    best = min(found, key=lambda c: (1 if c[2] is None else -c[2], c[0], c[1]))
    best[3].save(spark, store_for(spark, data_dir).new_run(TUNED_MODEL))
    return spark.createDataFrame([(depth, step, auc, model is best[3], area(model, "test") if model is best[3] else None)
                                  for depth, step, auc, model in found],
                                 "max_depth int, step_size double, val_auc double, chosen boolean, test_auc double")
