"""CSV files give back exactly what was written, and refuse what does not fit.  All texts are made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import types as T

from riskframe import schemas
from riskframe.plans import enrichment, profiling
from riskframe.sources.csv_tables import read_csv, write_csv
from riskframe.sources.tables import read_ip_ranges, read_purchases
from tests.compare import same_rows

SCHEMA = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("s", T.StringType()), T.StructField("t", T.TimestampNTZType())])
NOON = datetime.datetime(2015, 1, 1, 12)


def test_any_text_survives(spark, tmp_path):
    texts = [None, "", " ", "a,b", 'q"uo"te', '"', '""', "\\", '\\"', "a\nb", "a\r\nb", "a\rb", "\n", "\r", " lead", "trail ", "é漢", "﻿",
             "#c", "null", "\t", "a\\\nb", "'", '",\n"', "\\N", "-", "x" * 20_000]
    rows = [(i, text, texts[-i - 1], i / 3 if i % 3 else None) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "a long, b string, c string, d double").coalesce(2)
    write_csv(df, f"{tmp_path}/t")
    back = read_csv(spark, f"{tmp_path}/t", df.schema)
    assert {tuple(r) for r in back.collect()} == set(rows)
    assert back.count() == len(rows)


@pytest.mark.parametrize("text,rows", [
    ("n,s,t\n1,x,2015-01-01 12:00:00\n", [(1, "x", NOON)]),
    ('n,s,t\r\n"1","x\r\ny",2015-01-01T12:00:00.000\r\n-2,"",\r\n', [(1, "x\ny", NOON), (-2, "", None)]),
    ("﻿n,s,t\n1,x,\n\n2,y,", [(1, "x", None), (2, "y", None)]),
    ("n,s,t\n", []),
])
def test_forms_that_are_read(spark, tmp_path, text, rows):
    (tmp_path / "t.csv").write_bytes(text.encode())
    assert [tuple(r) for r in read_csv(spark, f"{tmp_path}/t.csv", SCHEMA).collect()] == rows


@pytest.mark.parametrize("text", [
    "n,renamed,t\n1,x,\n", "s,n,t\n1,x,\n", "n,s\n1,x\n", "n,s,t\n1,x\n", "n,s,t\n1,x,,\n", "n,s,t\n1.5,x,\n", "n,s,t\n99999999999,x,\n",
    "n,s,t\n1 000,x,\n", "n,s,t\n1,x,2015-02-30 00:00:00\n", "n,s,t\n1,x,2015-02-03\n", "n,s,t\n1,x,03/02/2015 10:00\n",
])
def test_misfits_are_errors(spark, tmp_path, text):
    (tmp_path / "t.csv").write_text(text)
    with pytest.raises(Exception, match=r"t\.csv"):
        read_csv(spark, f"{tmp_path}/t.csv", SCHEMA).collect()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_jobs_run_on_csv_folders(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    purchases, ranges = read_purchases(spark, data_dir), read_ip_ranges(spark, data_dir)
    write_csv(purchases, f"{tmp_path}/purchases.csv")
    write_csv(ranges, f"{tmp_path}/ip_ranges.csv")
    imported = enrichment.import_csv_purchases(spark, str(tmp_path))
    assert [(f.name, f.dataType) for f in imported.schema] == [(f.name, f.dataType) for f in schemas.PURCHASES]
    assert same_rows(imported.toPandas(), purchases.toPandas()) is None
    assert same_rows(enrichment.import_csv_ip_ranges(spark, str(tmp_path)).toPandas(), ranges.toPandas()) is None
    job = profiling.country_fraud_profile
    assert same_rows(job(spark, str(tmp_path)).toPandas(), job(spark, data_dir).toPandas()) is None
