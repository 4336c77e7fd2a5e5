"""Operators on small tables built in the test, with answers worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from riskframe.operators import prepare as prep
from riskframe.operators import profile as prof
from riskframe.operators import scores as sc
from riskframe.operators.encoding import rank_distinct
from riskframe.operators.features import EDA_FEATURE_COLUMNS, extract_features
from riskframe.operators.quantiles import Sought, values_at
from riskframe.operators.range_join import explode_ranges, plan_range_join, range_join, with_salts
from riskframe.schemas import IP_RANGES, PURCHASES

RANGES = [(100.0, 199.0, "Arden"), (200.0, 299.0, "Borea"), (400.0, 499.0, "Arden")]


def ts(text):
    return dt.datetime.fromisoformat(text)


PURCHASE_ROWS = [
    (1, ts("2015-01-01 00:00:00"), ts("2015-01-01 00:00:01"), 10, "A", "SEO", "Chrome", "M", 30, 100.0, 1),
    (2, ts("2015-01-01 00:00:00"), ts("2015-01-01 00:00:01"), 20, "A", "SEO", "Chrome", "M", 30, 100.0, 1),
    (3, ts("2014-12-29 00:00:00"), ts("2014-12-29 00:00:02"), 30, "B", "Ads", "Safari", "F", 41, 199.0, 0),
    (3, ts("2014-12-29 00:00:00"), ts("2014-12-30 00:00:00"), 50, "B", "Ads", "Safari", "F", 41, 199.5, 0),
    (4, ts("2015-12-31 00:00:00"), ts("2016-01-01 00:00:00"), 40, "C", "Direct", "IE", "F", 25, 299.0, 0),
    (5, ts("2015-03-08 01:30:00"), ts("2015-03-08 03:30:00"), 60, None, "Direct", "Opera", "M", 52, 350.0, 1),
    (6, ts("2015-06-01 12:00:00"), ts("2015-06-01 12:00:00"), None, "D", "Ads", "Firefox", "F", 19, None, 0),
]

# user_id, country, device users, total, avg, country_count, time_diff, ip_users, purchase_times, DOTW, WOTY
EXPECTED_FEATURES = [
    (1, "Arden", 2, 30, 15.0, 3, 1.0, 2, 2, "Thursday", 1),
    (2, "Arden", 2, 30, 15.0, 3, 1.0, 2, 2, "Thursday", 1),
    (3, "Arden", 1, 80, 80.0, 3, 2.0, 1, 1, "Monday", 1),
    (3, None, 1, 80, 80.0, None, 86400.0, 1, 1, "Tuesday", 1),
    (4, "Borea", 1, 40, 40.0, 1, 86400.0, 1, 1, "Friday", 53),
    (5, None, None, None, None, None, 7200.0, 1, 1, "Sunday", 10),
    (6, None, 1, 0, 0.0, None, 0.0, None, 1, "Monday", 23),
]


@pytest.fixture
def purchases(spark):
    rows = [r + (r[2],) for r in PURCHASE_ROWS]
    return spark.createDataFrame(rows, PURCHASES)


@pytest.fixture
def ranges(spark):
    return spark.createDataFrame(RANGES, IP_RANGES)


def brute_range_join(points, ranges):
    out = []
    for p in points:
        hits = [r for r in ranges if p is not None and r[0] <= p <= r[1]]
        out += [(p, r[2]) for r in hits] or [(p, None)]
    return sorted(out, key=lambda x: (x[0] is None, x[0] or 0, x[1] or ""))


@pytest.mark.parametrize("broadcast_max_rows", [2_000_000, 0])
def test_range_join_matches_brute_force(spark, broadcast_max_rows):
    rngs = RANGES + [(150.0, 160.0, "Overlap"), (600.0, 500.0, "Inverted"), (100.0, 199.0, "Arden")]
    points = [100.0, 199.0, 199.5, 155.0, 550.0, None, 299.0, 2.0 ** 31 + 0.5]
    pdf = spark.createDataFrame([(p,) for p in points], "ip_address double")
    rdf = spark.createDataFrame(rngs, IP_RANGES)
    plan = plan_range_join(rdf, "lower_bound_ip_address", "upper_bound_ip_address",
                           broadcast_max_rows=broadcast_max_rows)
    assert plan.broadcast == (broadcast_max_rows > 0)
    got = range_join(pdf, rdf, "ip_address", "lower_bound_ip_address", "upper_bound_ip_address",
                     plan=plan).select("ip_address", "country").collect()
    got = sorted(((r[0], r[1]) for r in got), key=lambda x: (x[0] is None, x[0] or 0, x[1] or ""))
    assert got == brute_range_join(points, rngs)


def test_range_join_without_ranges_keeps_every_row(spark):
    pdf = spark.createDataFrame([(1.0,), (None,)], "ip_address double")
    rdf = spark.createDataFrame([], IP_RANGES)
    out = range_join(pdf, rdf, "ip_address", "lower_bound_ip_address", "upper_bound_ip_address")
    assert sorted((r.ip_address is None, r.country) for r in out.collect()) == [(False, None), (True, None)]


def test_range_join_plan_has_no_nested_loop(spark, purchases, ranges):
    out = range_join(purchases, ranges, "ip_address", "lower_bound_ip_address", "upper_bound_ip_address")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
    assert "BroadcastHashJoin" in plan


def test_features_known_answers(spark, purchases, ranges):
    enriched = range_join(purchases, ranges, "ip_address", "lower_bound_ip_address", "upper_bound_ip_address")
    feats = extract_features(enriched, profile="eda").select(*EDA_FEATURE_COLUMNS)
    got = [(r.user_id, r.country, r.device_id_unique_users, r.total_purchase, r.avg_purchase,
            r.country_count, r.time_diff, r.ip_users, r.purchase_times, r.DOTW_purchase,
            r.WOTY_purchase) for r in feats.collect()]

    def key(row):
        return (row[0], row[6])

    assert sorted(got, key=key) == sorted(EXPECTED_FEATURES, key=key)


def test_flash_flag_is_exact(spark):
    from riskframe.functions.time import is_flash
    base = dt.datetime(2015, 1, 1)
    rows = [(base, base + dt.timedelta(seconds=1)), (base, base + dt.timedelta(seconds=1.5)),
            (base, base + dt.timedelta(seconds=1, microseconds=1)), (base, None), (base, base)]
    df = spark.createDataFrame(rows, "signup_time timestamp_ntz, purchase_time timestamp_ntz")
    assert [r[0] for r in df.select(is_flash()).collect()] == [True, False, False, False, False]


def test_impute_and_bin(spark):
    rows = ([("X", 199)] * 3 + [("Y", 200)] * 2 + [("Z", 201)] + [(None, None)] * 2)
    df = spark.createDataFrame(rows, "country string, country_count bigint").withColumns(
        {"device_id_unique_users": F.lit(None).cast("bigint"), "ip_users": F.lit(None).cast("bigint"),
         "avg_purchase": F.lit(None).cast("double")})
    out = prep.bin_rare_countries(prep.impute_country(df)).collect()
    got = sorted({(r.country, r.country_count, r.ip_users) for r in out})
    assert got == [("Small", 2, 0), ("Small", 199, 0), ("Y", 200, 0), ("Z", 201, 0)]


def test_skewness_and_logging(spark):
    df = spark.createDataFrame([(1.0, 5.0), (1.0, 5.0), (1.0, 5.0), (2.0, 5.0), (10.0, 5.0)], "x double, c double")
    skew = {r.column_name: r.skewness for r in prep.skewness_table(df, ["x", "c"]).collect()}
    assert skew["x"] == pytest.approx(1.4565, abs=1e-4)
    assert skew["c"] is None or math.isnan(skew["c"])
    assert prep.fit_skewed(df, ["x", "c"]) == ["x"]


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None), (None, None), (math.nan, None)],
                               "v double, nothing double")
    got = {r.column_name: r for r in prof.numeric_summary(df, ["v", "nothing"]).collect()}
    assert (got["v"].n, got["v"].q25, got["v"].q50, got["v"].q75) == (4, 1.75, 2.5, 4.75)
    assert tuple(got["nothing"])[1:] == (0, *[None] * 7)


def test_quantiles_of_large_columns_and_wrong_bounds(spark):
    n = 50_001
    df = spark.range(n).select((F.col("id") * 7919 % n).cast("double").alias("v"), F.floor(F.col("id") / 20_000).alias("ties"))
    got = {r.column_name: (r.q25, r.q50, r.q75) for r in prof.numeric_summary(df, ["v", "ties"]).collect()}
    assert got == {"v": (12_500, 25_000, 37_500), "ties": (0, 1, 1)}
    assert values_at(df, [Sought("v", 100, 200.0, 300.0)]) == {("v", 100): 100.0}


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.corr for r in prof.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "a")] == pytest.approx(1.0)
    assert got[("a", "b")] is None and got[("b", "a")] is None


def test_rank_distinct_is_dense_and_sorted(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("a",), (None,), ("B",)], "device_id string")
    got = {r.device_id: r.code for r in rank_distinct(df, "device_id", "code", partitions=3).collect()}
    assert got == {"B": 0, "a": 1, "b": 2, "c": 3}


def test_one_hot_null_and_unseen_give_zeros(spark):
    df = spark.createDataFrame([("x",), (None,), ("z",)], "c string")
    out = prep.one_hot(df, [("c", "x"), ("c", "y")]).collect()
    assert [(r.c_x, r.c_y) for r in out] == [(1, 0), (0, 0), (0, 0)]


SCORES = [(0.9, 1), (0.5, 1), (0.5, 0), (0.3, 0), (0.1, 1), (0.05, 0)]


@pytest.fixture
def scored(spark):
    rows = [("full", "val", i, c, s) for i, (s, c) in enumerate(SCORES)]
    return spark.createDataFrame(rows, "variant string, split string, user_id bigint, class int, score double")


def test_risk_tiers_boundaries(scored):
    got = [r.tier for r in sc.risk_tiers(scored).orderBy(F.desc("score"), "user_id").collect()]
    assert got == ["hold", "verify", "verify", "verify", "allow", "allow"]


def test_hybrid_flash_scores_one(spark):
    rows = [(1, "nonflash_a", 0.2, 0, True, "val"), (2, "nonflash_a", 0.3, 1, False, "val"),
            (3, "full_a", 0.9, 1, False, "val")]
    df = spark.createDataFrame(rows, "user_id bigint, model_version string, score double, class int, "
                                     "is_flash boolean, split string")
    got = {r.user_id: (r.score, r.decided_by) for r in sc.hybrid_scores(df).collect()}
    assert got == {1: (1.0, "rule"), 2: (0.3, "model")}


@pytest.mark.parametrize("crowded_rows, copies", [(3, 5), (4, 2)])
def test_only_ranges_of_crowded_buckets_are_copied(spark, crowded_rows, copies):
    points = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (2.0 ** 20,), (None,), (None,)], "ip_address double")
    rngs = spark.createDataFrame([(0.0, 9.0, "Arden"), (2.0 ** 20, 2.0 ** 20 + 9, "Belmar")], IP_RANGES)
    names = "ip_address", "lower_bound_ip_address", "upper_bound_ip_address"
    plan = plan_range_join(rngs, *names[1:], broadcast_max_rows=0)
    out = range_join(points, rngs, *names, plan=plan, salt_buckets=4, crowded_rows=crowded_rows)
    assert sorted((r.ip_address or 0, r.country or "") for r in out.collect()) == [
        (0, ""), (0, ""), (1, "Arden"), (2, "Arden"), (3, "Arden"), (2.0 ** 20, "Belmar")]
    sent = with_salts(points.selectExpr("*", "bigint(floor(ip_address / 65536)) _bucket"), explode_ranges(rngs, *names[1:]), 4, crowded_rows)[1]
    assert sent.count() == copies
