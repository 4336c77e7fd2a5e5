"""Model preparation, boosted-tree training, scoring and importances.

The preparation is fitted once (skewed columns to log, category vocabulary)
and kept as small state, so batch and streaming scoring share it.  The
study's settings are 100 boosted trees of depth 3 with learning rate 0.1 and
seed 0.  The trees take no missing values, so a missing input becomes a
sentinel far below every real value.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import boosting
from riskframe.operators import prepare as prep
from riskframe.operators.boosting import BoostedTrees
from riskframe.operators.cleaning import standard_categories

MISSING = -1.0e6
TREES = 100
DEPTH = 3
STEP = 0.1
SEED = 0


@dataclass
class PreparationState:
    """Fitted preparation: columns to log when skewed, the one-hot vocabulary and the
    number of rows without a country, so that any batch of rows is prepared alike."""
    logged: list[str] = field(default_factory=list)
    vocabulary: list[tuple[str, str]] = field(default_factory=list)
    min_country_rows: int = 200
    unknown_rows: int = 0

    @property
    def inputs(self) -> list[str]:
        """Display names of the model inputs, in vector order."""
        return prep.MODEL_NUMERIC_INPUTS + [f"{c}_{v}" for c, v in self.vocabulary]

    @property
    def input_columns(self) -> list[str]:
        """Column names of the inputs.  Indicators are numbered, since values may
        differ only by case or blanks and Spark column names ignore case."""
        return prep.MODEL_NUMERIC_INPUTS + [f"ind_{i}" for i in range(len(self.vocabulary))]

    def to_json(self) -> str:
        return json.dumps({"logged": self.logged, "vocabulary": self.vocabulary,
                           "min_country_rows": self.min_country_rows, "unknown_rows": self.unknown_rows})

    @classmethod
    def from_json(cls, text: str) -> "PreparationState":
        d = json.loads(text)
        return cls(d["logged"], [tuple(x) for x in d["vocabulary"]], d["min_country_rows"], d["unknown_rows"])


def _binned(features: DataFrame, min_country_rows: int, unknown_rows: int) -> DataFrame:
    rows = standard_categories(prep.drop_columns(features, "model"))
    rows = prep.impute_country(rows, unknown_rows=unknown_rows)
    return prep.bin_rare_countries(rows, min_country_rows)


def fit_preparation(features: DataFrame, min_country_rows: int = 200, limit: float = 0.5) -> PreparationState:
    """Fit the skew reduction and the vocabulary over all feature rows.

    The vocabulary is bounded: channels, browsers and sexes are standardised
    first, so that text typed otherwise adds no input; besides there are weekdays,
    53 weeks and the countries of the range table above the size cut-off.
    """
    unknown_rows = features.where("country is null").count()
    rows = _binned(features, min_country_rows, unknown_rows)
    logged = prep.fit_skewed(rows, prep.SKEW_CANDIDATES, limit)
    vocab = prep.fit_vocabulary(prep.week_as_category(rows)).select("feature", "value").collect()
    order = {c: i for i, c in enumerate(prep.CATEGORICAL)}
    vocabulary = sorted(((r["feature"], r["value"]) for r in vocab), key=lambda fv: (order[fv[0]], fv[1]))
    return PreparationState(logged, vocabulary, min_country_rows, unknown_rows)


def prepare(features: DataFrame, state: PreparationState, keep: list[str] | None = None) -> DataFrame:
    """Apply a fitted preparation: impute, bin, log, fixed logs, week as text, one-hot.

    The categories stay beside their indicators.
    """
    rows = _binned(features, state.min_country_rows, state.unknown_rows)
    rows = prep.apply_log(rows, state.logged)
    rows = prep.log_scale(rows)
    rows = prep.week_as_category(rows)
    rows = prep.one_hot(rows, state.vocabulary, [f"ind_{i}" for i in range(len(state.vocabulary))])
    cols = (keep or []) + prep.IDENTIFIERS + state.input_columns + prep.CATEGORICAL + ["is_flash", prep.LABEL]
    seen = set()
    ordered = [c for c in cols if not (c in seen or seen.add(c))]
    return rows.select(*ordered)


def feature_matrix(prepared: DataFrame, state: PreparationState) -> DataFrame:
    """Key, one input vector (numeric inputs then indicators) and the label.

    A row sets at most one indicator of each category, so that one is looked up
    and the hundreds of others are never worked out.
    """
    filled = prepared.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(MISSING))
                                   for c in prep.MODEL_NUMERIC_INPUTS})
    values = {column: [v for _, v in pairs] for column, pairs in groupby(state.vocabulary, lambda pair: pair[0])}
    indicators = [f"_{column}_indicators" for column in values]
    places = [f"_{column}_place" for column in values]
    for place, (column, known) in zip(places, values.items()):
        # Null and unseen values share one more place, the last, which has no indicator.  Labels must not be empty texts.
        index = StringIndexerModel.from_labels([f"={v}" for v in known], f"_{column}", place, "keep")
        filled = index.transform(filled.withColumn(f"_{column}", F.concat(F.lit("="), F.col(column))))
    if places:
        filled = OneHotEncoder(inputCols=places, outputCols=indicators, dropLast=True).fit(filled).transform(filled)
    assembler = VectorAssembler(inputCols=prep.MODEL_NUMERIC_INPUTS + indicators, outputCol="features", handleInvalid="keep")
    others = [c for c in prepared.columns if c not in {*state.input_columns, *prep.CATEGORICAL}]
    return assembler.transform(filled).select(*others, "features",
                                              F.col(prep.LABEL).cast("double").alias("label"))


def train_boosted_trees(matrix: DataFrame, trees: int = TREES, depth: int = DEPTH,
                        step: float = STEP, seed: int = SEED) -> BoostedTrees:
    """Binary logistic boosting on the ``features`` and ``label`` columns."""
    return boosting.fit(matrix, trees, depth, step, seed)


def score(model: BoostedTrees, matrix: DataFrame) -> DataFrame:
    """Fraud probability of each row."""
    @F.arrow_udf("double")
    def probability(inputs: pa.Array) -> pa.Array:
        rows = inputs.flatten().to_numpy(zero_copy_only=False).reshape(len(inputs), -1) if len(inputs) else np.zeros((0, 1))
        return pa.array(1 / (1 + np.exp(-model.log_odds(rows))))

    return matrix.withColumn("score", probability(vector_to_array("features")))


def importances(spark: SparkSession, model: BoostedTrees, inputs: list[str],
                variant: str) -> DataFrame:
    """One normalised importance per named input (they sum to 1)."""
    rows = [(variant, name, float(v)) for name, v in zip(inputs, model.importances(len(inputs)))]
    return spark.createDataFrame(rows, "variant string, feature string, importance double")
