"""Screening jobs against plain versions.  All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from riskframe.operators.bursts import signup_bursts
from riskframe.operators.calibration import calibrate
from riskframe.operators.drift import feature_drift
from riskframe.operators.ordered import with_previous
from riskframe.operators.rules import mine_rules
from riskframe.plans import screening

START = datetime(2015, 3, 1)


def best_rising_fit(rates):
    """Each rate's value in the closest rising sequence: the greatest of the least means of (fraud, users)."""
    def mean(a, b):
        return sum(f for f, _ in rates[a:b + 1]) / sum(n for _, n in rates[a:b + 1])

    return [max(min(mean(a, b) for b in range(i, len(rates))) for a in range(i + 1)) for i in range(len(rates))]


def test_calibration_is_the_closest_rising_function(spark):
    random.seed(4)
    rows = [(version, i / 40, n := random.randint(1, 9), random.randint(0, n)) for version in ("a", "A") for i in range(40)]
    table = spark.createDataFrame(rows, "model_version string, score double, users long, fraud_users long")
    found = sorted(tuple(r) for r in calibrate(table.repartition(5)).collect())
    for version in ("a", "A"):
        own = [r for r in rows if r[0] == version]
        assert [r[:4] for r in found if r[0] == version] == own
        assert [r[4] for r in found if r[0] == version] == pytest.approx(best_rising_fit([(r[3], r[2]) for r in own]))
    assert calibrate(table.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_calibrated_scores_keep_all_fraud(spark, request, folder):
    found = screening.calibrate_scores(spark, request.getfixturevalue(folder)).toPandas()
    assert len(found) and found["calibrated"].between(0, 1).all()
    for _, own in found.groupby("model_version"):
        assert own.sort_values("score")["calibrated"].is_monotonic_increasing
        assert (own["users"] * own["calibrated"]).sum() == pytest.approx(own["fraud_users"].sum())


def plain_distance(now, before, number):
    now, before = ([v for v in values if v is not None] for values in (now, before))
    if not now or not before:
        return None
    if number:
        return max(abs(sum(x <= v for x in now) / len(now) - sum(x <= v for x in before) / len(before)) for v in now + before)
    a, b = Counter(now), Counter(before)
    return sum(abs(a[v] / len(now) - b[v] / len(before)) for v in a | b) / 2


def test_drift_equals_a_plain_comparison(spark):
    random.seed(5)
    months = [0, 31, 92]
    rows = [(START + timedelta(days=random.choice(months)), random.choice([None, 1.5, 2.0, 7.0]), None, random.choice(["a", "A", None]))
            for _ in range(80)] + [(START + timedelta(days=92), 9.0, 3.0, "b")]
    table = spark.createDataFrame(rows, "purchase_time timestamp_ntz, spent double, rare double, name string")
    found = {(str(r["month"]), r["feature"]): tuple(r)[2:] for r in feature_drift(table, ["spent", "rare"], ["name"]).collect()}
    expected = {}
    for day in months[1:]:
        at = START + timedelta(days=day)
        for i, name in enumerate(["spent", "rare", "name"], 1):
            now, before = [r[i] for r in rows if r[0] == at], [r[i] for r in rows if r[0] < at]
            expected[str(at.date().replace(day=1)), name] = len(now), now.count(None), plain_distance(now, before, name != "name")
    assert found.keys() == expected.keys()
    for key, (n, nulls, distance) in expected.items():
        assert found[key][:2] == (n, nulls) and found[key][2] == (distance if distance is None else pytest.approx(distance))
    assert feature_drift(table.where("purchase_time < '2015-03-02'"), ["spent"], ["name"]).count() == 0


def test_drift_of_all_features(spark, sf0001):
    found = screening.feature_drift(spark, sf0001).toPandas()
    assert (found.groupby("month")["feature"].nunique() == 7).all() and found["distance"].dropna().between(0, 1).all()


def test_previous_values_cross_ranges(spark):
    rows = [(key, float(i)) for key, n in (("a", 300), ("b", 1), ("c", 20)) for i in range(n)]
    found = with_previous(spark.createDataFrame(rows, "key string, at double"), ["key"], "at", partitions=7).collect()
    assert sorted((r["key"], r["at"], r["at_previous"]) for r in found) == [(k, at, at - 1 if at else None) for k, at in rows]


def test_bursts_end_after_a_long_gap(spark):
    def at(seconds):
        return START + timedelta(seconds=seconds)

    rows = [("d", 1, at(0), 0), ("d", 2, at(60), 1), ("d", 2, at(60), 0), ("d", 3, at(120.5), 0), ("d", 3, at(150), 0), ("d", 3, at(151), 0),
            ("D", 1, at(5), 1), ("D", 2, at(5), 0), (None, 1, at(0), 1), (None, 2, at(0), 1)]
    found = signup_bursts(spark.createDataFrame(rows, "device_id string, user_id long, signup_time timestamp_ntz, class int"))
    assert sorted(tuple(r) for r in found.collect()) == [("D", at(5), at(5), 2, 1, 0.0, 0.0), ("d", at(0), at(60), 2, 1, 60.0, 60.0)]


def test_rules_beat_each_of_their_parts(spark):
    rows = [("x", "u", i < 8) for i in range(10)] + [("x", "v", i < 1) for i in range(10)] + [("y", None, i < 1) for i in range(10)]
    table = spark.createDataFrame([(a, b, int(c)) for a, b, c in rows], "a string, b string, class int")
    found = {tuple(r)[:4] for r in mine_rules(table, ["a", "b"], min_rows=5).collect()}
    assert found == {("x", None, 20, 9), (None, "u", 10, 8)}
