"""Jobs without a SQL statement: checked by properties, a brute force or a round trip."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from riskframe.plans import base, enrichment, evaluation, features, modelling, preparation, profiling, quality
from riskframe.plans.base import stored_enriched
from riskframe.sources.store import TableStore
from riskframe.sources.tables import SchemaMismatchError, StoredTableMissingError, read_declared
from riskframe.schemas import PURCHASES


def test_schema_mismatch_fails(spark, tmp_tables):
    path = os.path.join(tmp_tables, "t.parquet")
    spark.createDataFrame([(1, "x")], "user_id int, device_id string").write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_declared(spark, path, PURCHASES)


def test_missing_stored_table_fails_clearly(spark, sf0001):
    store = TableStore(spark, sf0001, namespace="never-written")
    with pytest.raises(StoredTableMissingError):
        store.read("nothing")


def test_store_rerun_replaces(spark, sf0001):
    store = TableStore(spark, sf0001, namespace="replace-check-" + os.urandom(3).hex())
    store.write("t", spark.range(3))
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5


def test_split_shares_and_stability(spark, sf001):
    a = modelling.train_val_test_split(spark, sf001)
    n = a.count()
    shares = {r.split: r["count"] / n for r in a.groupBy("split").count().collect()}
    for split, p in {"train": 0.70, "val": 0.201, "test": 0.099}.items():
        assert abs(shares[split] - p) <= 3 * math.sqrt(p * (1 - p) / n) + 0.001
    b = modelling.train_val_test_split(spark, sf001).withColumnRenamed("split", "again")
    assert a.join(b, "user_id").filter(F.col("split") != F.col("again")).count() == 0
    assert a.select("user_id").distinct().count() == n


def test_split_cohorts_cover_all_users(spark, sf001):
    users = duckdb.connect().execute(
        f"SELECT count(DISTINCT user_id) FROM read_parquet('{sf001}/purchases.parquet')").fetchall()[0][0]
    got = modelling.split_cohorts(spark, sf001).agg(F.sum("users")).first()[0]
    assert got == users


def test_approx_counts_within_error(spark, sf001):
    exact = {r.column_name: r.distinct_values for r in profiling.column_uniqueness(spark, sf001).collect()}
    for r in profiling.approx_column_uniqueness(spark, sf001).collect():
        e = exact[r.column_name]
        assert abs(r.distinct_values - e) <= (2 if e < 40 else 0.05 * e)
    ex = {r.device_id: r.device_id_unique_users for r in features.device_users(spark, sf001).collect()}
    ap = features.approx_device_users(spark, sf001).collect()
    assert len(ap) == len(ex)
    for r in ap:
        e = ex[r.device_id]
        assert abs(r.device_id_unique_users - e) <= (1 if e < 20 else 0.05 * e)


def test_approx_summary_rank_error(spark, sf001):
    exact = {r.column_name: r for r in profiling.numeric_summary(spark, sf001).collect()}
    for r in profiling.approx_numeric_summary(spark, sf001).collect():
        e = exact[r.column_name]
        assert r.n == e.n and r.min == pytest.approx(e.min) and r.max == pytest.approx(e.max)
    rows = profiling.prepared_eda_rows(spark, sf001).select("purchase_value", "time_diff").toPandas()
    approx = {r.column_name: r for r in profiling.approx_numeric_summary(spark, sf001).collect()}
    for column in rows:
        values = rows[column].dropna()
        for p, q in zip((0.25, 0.5, 0.75), approx[column][-4:-1]):
            assert (values < q).mean() - 0.01 <= p <= (values <= q).mean() + 0.01


def test_numeric_columns_from_schema(spark, sf0001):
    got = {r.column_name: (r.data_type, r.skew_candidate) for r in preparation.numeric_columns(spark, sf0001).collect()}
    assert got["user_id"] == ("bigint", False) and got["time_diff"] == ("double", True)
    assert "class" not in got and "is_flash" not in got


HEADER = "user_id,signup_time,purchase_time,purchase_value,device_id,source,browser,sex,age,ip_address,class"


def _brute_force_feed(path):
    """Parse the feed with Python's csv module, line by line."""
    rows = duckdb.connect().execute(f"SELECT file_name, line_no, line FROM read_parquet('{path}')").fetchall()

    def stamp(x):
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})", x)
        if not m:
            return None
        try:
            return dt.datetime(*map(int, m.groups()))
        except ValueError:
            return None

    def integer(x):
        return int(x) if re.fullmatch(r"[+-]?\d+", x) else "bad"

    out = {}
    for f, n, line in rows:
        t = line[1:] if line.startswith("﻿") else line
        t = (t[:-1] if t.endswith("\r") else t).strip(" \t")
        if t in ("", HEADER):
            continue
        fields = [x.strip(" \t") for x in next(csv.reader([t]))]
        if len(fields) != 11:
            continue
        uid = integer(fields[0]) if fields[0] else "bad"
        pv = None if fields[3] == "" else integer(fields[3])
        age = None if fields[8] == "" else integer(fields[8])
        ip = None
        if fields[9]:
            ip = float(fields[9]) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", fields[9]) else "bad"
        st, pt = stamp(fields[1]), stamp(fields[2])
        if "bad" in (uid, pv, age, ip) or st is None or pt is None or fields[10] not in ("0", "1"):
            continue
        if age is not None and age < 0:
            continue
        out[(f, n)] = (uid, st, pt, pv, fields[4] or None, fields[5] or None, fields[6] or None,
                       fields[7] or None, age, ip, int(fields[10]))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_partner_feed_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    spark.conf.set("riskframe.work.namespace", "feed-" + os.urandom(4).hex())
    got = {(r.file_name, r.line_no): (r.user_id, r.signup_time, r.purchase_time, r.purchase_value,
                                      r.device_id, r.source, r.browser, r.sex, r.age, r.ip_address,
                                      r["class"])
           for r in quality.ingest_partner_feed(spark, data_dir).collect()}
    assert got == _brute_force_feed(os.path.join(data_dir, "partner_feed.parquet"))
    again = quality.ingest_partner_feed(spark, data_dir).count()
    assert again == len(got)
    counts = quality.partner_feed_counts(spark, data_dir).agg(F.sum("good_lines")).first()[0]
    assert counts == len(got)


def test_unparsed_times_are_counted_per_file(spark, tmp_tables):
    # Delivered lines made up for the test.
    lines = [("a", 1, HEADER), ("a", 2, "1,2015-01-01 10:00:00,2015-01-01T10:00:01,9,D,Ads,IE,M,30,1.5,0"),
             ("a", 3, "2,2015-02-30 10:00:00,2015-03-01 10:00:00,9,D,Ads,IE,M,30,1.5,0"), ("a", 4, ""), ("a", 5, "3"),
             ("a", 5, "3"), ("b", 2, "4,03/14/2015 10:00,2015-03-01 24:00:00"), ("c", 2, ' 5 ,"2015-12-31 23:59:59", 2016-02-29 00:00:00\r')]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{tmp_tables}/partner_feed.parquet")
    first, last = dt.datetime(2015, 1, 1, 10), dt.datetime(2015, 12, 31, 23, 59, 59)
    assert {tuple(r) for r in quality.parse_timestamps(spark, tmp_tables).collect()} == {
        ("a", 2, first, first + dt.timedelta(seconds=1), True), ("a", 3, None, dt.datetime(2015, 3, 1, 10), False),
        ("a", 5, None, None, False), ("b", 2, None, None, False), ("c", 2, last, dt.datetime(2016, 2, 29), True)}
    assert dict(quality.feed_store(spark, tmp_tables).read(quality.UNPARSED_TABLE).collect()) == {"a": 2, "b": 1, "c": 0}


def test_scan_enriched_reads_the_stored_table(spark, sf0001):
    spark.conf.set("riskframe.work.namespace", "scan-" + os.urandom(4).hex())
    with pytest.raises(StoredTableMissingError):
        enrichment.read_enriched(spark, sf0001)
    written = enrichment.enrich_purchases(spark, sf0001).count()
    assert enrichment.read_enriched(spark, sf0001).count() == written


@pytest.mark.parametrize("since, until", [(dt.date(2015, 3, 10), dt.date(2015, 5, 1)), (None, dt.date(2015, 2, 2)),
                                          (dt.date(2015, 11, 30), None)])
def test_scan_of_some_days_reads_their_months_only(spark, sf0001, since, until):
    whole = stored_enriched(spark, sf0001)
    some = enrichment.scan_enriched(spark, sf0001, since, until)
    day = F.to_date("purchase_time")
    wanted = whole.where((day >= F.lit(since or dt.date(2000, 1, 1))) & (day < F.lit(until or dt.date(2100, 1, 1))))
    assert some.columns == whole.columns
    assert 0 < some.count() == wanted.count() < whole.count()
    assert some.exceptAll(wanted).isEmpty()
    scan = some._jdf.queryExecution().executedPlan().toString()
    assert "purchase_month" in scan.split("PartitionFilters: [")[1].split("]")[0]


def test_evaluation_rows_are_users(spark, sf001):
    cv = {(r.variant, r.split): r.users for r in evaluation.compare_variants(spark, sf001).collect()}
    cc = {(r.variant, r.split): r.tn + r.fp + r.fn + r.tp for r in evaluation.confusion_counts(spark, sf001).collect()}
    assert cv == cc


def test_countries_bound_the_country_table_however_many_ranges(spark, tmp_tables, monkeypatch):
    spark.range(50).selectExpr("double(id * 10) lower_bound_ip_address", "double(id * 10 + 9) upper_bound_ip_address",
                               "if(id % 2 = 0, 'Arden', 'Belmar') country").write.parquet(f"{tmp_tables}/ip_ranges.parquet")
    time = dt.datetime(2015, 3, 2, 10)
    spark.createDataFrame([(1, time, time, 5, "D", "SEO", "IE", "F", 30, 7.0, 0, time)], PURCHASES).write.parquet(f"{tmp_tables}/purchases.parquet")
    bounds, extract = [], base.extract_features
    monkeypatch.setattr(base, "extract_features", lambda *a, country_bound, **k: bounds.append(country_bound) or extract(*a, country_bound=country_bound, **k))
    assert [r["country_count"] for r in base.feature_rows(spark, tmp_tables).collect()] == [1]
    assert bounds == [2]
