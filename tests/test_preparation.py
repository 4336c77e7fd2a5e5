"""Prepared model inputs of a few purchases, worked out by hand.

All rows are made up for the tests; some texts are misspelt on purpose.
"""

import datetime as dt
import math

import pytest

from riskframe.operators import model as md
from riskframe.operators.features import extract_features
from riskframe.schemas import PURCHASES

SIGNUP = dt.datetime(2015, 3, 2, 10)


def features(spark, *texts):
    """Feature rows of purchases a minute after signup, one for each (source, browser, sex), all from one country."""
    rows = [(user, SIGNUP, SIGNUP + dt.timedelta(minutes=1), 10 * user, "DEVICE", *text, 30, 5.0, user % 2, SIGNUP)
            for user, text in enumerate(texts, 1)]
    bought = spark.createDataFrame(rows, PURCHASES)
    return extract_features(bought.selectExpr("*", "0D lower_bound_ip_address", "9D upper_bound_ip_address", "'Arden' country"))


CLEAN = ("SEO", "Chrome", "F"), ("Ads", "IE", "M")


def test_text_typed_otherwise_adds_no_inputs(spark):
    state = md.fit_preparation(features(spark, *CLEAN))
    dirty = md.fit_preparation(features(spark, *CLEAN, (" seo", "CHROME ", "f"), ("Seo!", "Netscape", ""), (None, None, None)))
    assert dirty.vocabulary == state.vocabulary
    assert {c for c, _ in state.vocabulary} == {"source", "browser", "sex", "country", "DOTW_purchase", "WOTY_purchase"}


def test_prepared_values(spark):
    rows = features(spark, *CLEAN, ("ads ", "Netscape", None))
    state = md.fit_preparation(rows, min_country_rows=2, limit=math.inf)
    got = {r["user_id"]: dict(zip(state.inputs, [r[c] for c in state.input_columns])) for r in md.prepare(rows, state).collect()}
    assert got[3] == pytest.approx({
        "age": math.log1p(30), "device_id_unique_users": 3, "total_purchase": 60, "country_count": math.log1p(3),
        "time_diff": math.log1p(60), "source_Ads": 1, "source_SEO": 0, "browser_Chrome": 0, "browser_IE": 0, "sex_F": 0, "sex_M": 0,
        "country_Arden": 1, "DOTW_purchase_Monday": 1, "WOTY_purchase_10": 1})
    assert got[1]["source_SEO"] == got[1]["browser_Chrome"] == got[1]["sex_F"] == 1


def test_vectors_hold_the_prepared_inputs_without_comparing_each_indicator(spark):
    rows = features(spark, *CLEAN, ("ads ", "Netscape", None))
    state = md.fit_preparation(rows, min_country_rows=2, limit=math.inf)
    state.vocabulary = [pair for pair in state.vocabulary if pair != ("browser", "IE")]  # a value never seen in training
    prepared = md.prepare(rows, state)
    matrix = md.feature_matrix(prepared, state)
    expected = {r["user_id"]: [float(r[c]) for c in state.input_columns] for r in prepared.collect()}
    assert {r["user_id"]: r["features"].toArray().tolist() for r in matrix.collect()} == expected
    assert "ind_" not in matrix._jdf.queryExecution().optimizedPlan().toString()
