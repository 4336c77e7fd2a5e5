"""Reports and fitted state on small rows made for the test."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from riskframe.operators import model as md
from riskframe.operators import prepare as prep
from riskframe.operators import profile as prof
from riskframe.operators.group_stats import attach, key_stats
from riskframe.plans.enrichment import match_counts
from riskframe.sources import partner_feed as pf

ENRICHED = "ip_address double, lower_bound_ip_address double"


def test_match_counts_tell_copies_from_matches(spark):
    # Address 1: two copies with one match each; address 2: two copies with two matches each; one row without address.
    purchases = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (2.0,), (None,)], "ip_address double")
    enriched = spark.createDataFrame([(1.0, 0.0)] * 2 + [(2.0, 0.0)] * 4 + [(None, None)], ENRICHED)
    assert match_counts(purchases, enriched).first() == Row(
        purchase_rows=5, matched_rows=4, unmatched_rows=1, multiply_matched_rows=2, enriched_rows=7)


def test_match_counts_of_nothing(spark):
    empty = spark.createDataFrame([], ENRICHED)
    assert tuple(match_counts(empty.select("ip_address"), empty).first()) == (0, 0, 0, 0, 0)


@pytest.mark.parametrize("copies", [1, 300])
def test_unplaced_rows_are_imputed_alike_in_any_batch(spark, copies):
    rows = spark.range(copies).select(F.lit(None).cast("string").alias("country"), F.lit(None).cast("long").alias("country_count"))
    out = prep.bin_rare_countries(prep.impute_country(rows, unknown_rows=250)).distinct().collect()
    assert [(r.country, r.country_count) for r in out] == [("unknown", 250)]


def test_preparation_state_survives_storing():
    state = md.PreparationState(["age"], [("sex", "F")], 200, 17)
    assert md.PreparationState.from_json(state.to_json()) == state


def test_feed_fields_are_trimmed_inside_quotes(spark):
    # A delivered line made up for the test: byte-order mark, blanks and carriage returns around it.
    line = '﻿ 5,2015-01-01 00:00:00,2015-02-30 00:00:00," 10 ",D," ",Chrome,M,31,1.5,0 \r\r'
    feed = spark.createDataFrame([("f.csv", 2, line)], "file_name string, line_no long, line string")
    row = pf.typed_lines(feed).first()
    assert (row.purchase_value, row.source, row.reason) == (10, None, "purchase_time")
    assert row.signup_time == datetime.datetime(2015, 1, 1)


def test_joint_distribution_of_nothing_has_a_total(spark):
    empty = spark.createDataFrame([], "x int, y int")
    assert prof.joint_distribution(empty, "x", "y", {0: "joint", 1: "x", 2: "y", 3: "all"}).collect() == [("all", None, None, 0)]


def test_correlations_use_the_rows_where_both_are_present(spark):
    rng = np.random.default_rng(4)
    data = pd.DataFrame(rng.normal(1e6, 3, (400, 4)), columns=list("abcd"))
    data["b"] += data["a"]
    data["e"] = 7.1
    data = data.mask(rng.random(data.shape) < 0.3)
    data["f"] = np.where(data["a"].notna(), 0.1, data["b"])  # one value wherever a is present
    table = spark.createDataFrame(data.astype(object).where(data.notna(), None), ", ".join(f"{c} double" for c in data)).repartition(5)
    found = {(r.col_a, r.col_b): r["corr"] for r in prof.correlation_matrix(table, list(data)).collect()}
    assert len(found) == 36
    for (a, b), corr in found.items():
        both = data[[a, b]].dropna().to_numpy()
        expected = np.corrcoef(both.T)[0, 1] if (np.ptp(both, axis=0) > 0).all() else None
        assert corr == (expected if expected is None else pytest.approx(expected, abs=1e-9)), (a, b)
    assert {r["corr"] for r in prof.correlation_matrix(table.limit(0), ["a", "b"]).collect()} == {None}


def test_rows_of_heavy_and_null_keys_are_spread(spark):
    rows = spark.range(4000).selectExpr("id AS user_id", "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN 'd' || id % 50 END AS device_id")
    stats = key_stats(rows, "device_id", sized=True, users=F.count_distinct("user_id"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        found = attach(rows, stats, "device_id", heavy_rows=1000)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == 8 and max(sizes) < 2 * 4000 / 8
        plain = rows.join(stats.drop("_rows"), "device_id", "left").select(*found.columns)
        assert found.exceptAll(plain).isEmpty() and found.count() == 4000
    finally:
        for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.unset(name)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
