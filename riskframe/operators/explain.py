"""What each input adds to the score of a boosted-tree model.

A row starts at the mean output of a tree's training rows.  Each split on its
way down moves it to the mean of the rows on that side, and the input split on
takes the change.  So the changes add up to the row's log-odds of fraud.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.boosting import BoostedTrees
from riskframe.operators.model import PreparationState
from riskframe.operators.prepare import MODEL_INPUTS, MODEL_NUMERIC_INPUTS


def effects(trees: BoostedTrees, rows: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """For each row of model inputs, the changes of its log-odds, added up by the input that each column belongs to."""
    found, nth = np.zeros((len(rows), inputs.max() + 1)), np.arange(len(rows))
    for root in trees.roots:
        at = np.full(len(rows), root)
        while (trees.left[at] != at).any():
            feature = trees.feature[at]
            to = np.where(rows[nth, feature] <= trees.threshold[at], trees.left[at], trees.right[at])
            found[nth, inputs[feature]] += trees.output[to] - trees.output[at]
            at = to
    return found


def explain(trees: BoostedTrees, matrix: DataFrame, state: PreparationState) -> DataFrame:
    """``matrix`` with ``base`` and an ``_effect`` column for each input; indicators count for their category."""
    inputs = np.array([MODEL_INPUTS.index(name) for name in MODEL_NUMERIC_INPUTS + [column for column, _ in state.vocabulary]])

    @F.arrow_udf("array<double>")
    def effects_of(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), len(inputs))
        found = np.zeros((len(rows), len(MODEL_INPUTS)))
        found[:, :inputs.max() + 1] = effects(trees, rows, inputs)
        return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(MODEL_INPUTS)).cast(pa.list_(pa.float64()))

    explained = matrix.withColumn("_effects", effects_of(vector_to_array("features")))
    return explained.withColumn("base", F.lit(float(trees.output[trees.roots].sum()))).withColumns(
        {f"{name}_effect": F.col("_effects")[i] for i, name in enumerate(MODEL_INPUTS)}).drop("_effects")
