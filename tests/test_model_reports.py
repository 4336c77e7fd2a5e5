"""Explanations add up to the scores, and tuning looks at test users only once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators.prepare import MODEL_INPUTS
from riskframe.plans import modelling

TREES = 5


def test_effects_add_up_to_the_score(spark, sf0001):
    found = modelling.explain_scores(spark, sf0001, TREES).toPandas()
    effects = found[[f"{name}_effect" for name in MODEL_INPUTS]]
    assert len(found) and not effects.isna().any().any() and (effects != 0).any().any()
    assert np.log(found["score"] / (1 - found["score"])).to_numpy() == pytest.approx((found["base"] + effects.sum(axis=1)).to_numpy(), abs=1e-6)


def test_base_is_the_mean_of_the_training_rows(spark, sf0001):
    train = modelling.matrix(spark, sf0001).where("split = 'train' and not is_flash")
    scored = modelling.md.score(modelling.trained_model(spark, sf0001, "nonflash", TREES), train)
    mean = scored.agg(F.avg(F.ln(F.col("score") / (1 - F.col("score"))))).first()[0]
    assert modelling.explain_scores(spark, sf0001, TREES).first()["base"] == pytest.approx(mean)


def test_tuning_chooses_on_validation_users(spark, sf0001):
    found = modelling.tune_model(spark, sf0001, depths=(1, 3), steps=(0.1,), trees=TREES).toPandas()
    chosen = found[found["chosen"]]
    assert len(found) == 2 and len(chosen) == 1
    assert chosen["val_auc"].item() == found["val_auc"].max() and found["test_auc"].notna().equals(found["chosen"])
    assert modelling.store_for(spark, sf0001).latest(modelling.TUNED_MODEL, modelling.MODEL_MARKERS)
