"""Purchases that arrive later are scored by the published models, and train nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators import model as md
from riskframe.plans import modelling, partner_scoring, quality
from riskframe.sources.tables import StoredTableMissingError, read_ip_ranges, read_partner_feed, read_purchases
from tests.compare import duck, same_rows

TREES = 3

FIRST_COUNTRY_SQL = """
SELECT l.file_name, l.line_no, min(r.country) AS country FROM lines l
LEFT JOIN ip_ranges r ON l.ip_address BETWEEN r.lower_bound_ip_address AND r.upper_bound_ip_address GROUP BY ALL
"""


def refuse(*args, **kwargs):
    raise AssertionError("nothing may be trained")


def test_partner_purchases(spark, sf0001, tmp_path, monkeypatch):
    with pytest.raises(StoredTableMissingError):
        partner_scoring.score_partner_purchases(spark, sf0001, trees=TREES)
    modelling.publish_models(spark, sf0001, trees=TREES)
    monkeypatch.setattr(md, "train_boosted_trees", refuse)
    monkeypatch.setattr(md, "fit_preparation", refuse)
    found = partner_scoring.score_partner_purchases(spark, sf0001, trees=TREES).toPandas()
    lines = quality.ingest_partner_feed(spark, sf0001).toPandas()
    assert len(found) == len(lines) and found["score"].between(0, 1).all()
    con = duck(sf0001)
    con.register("lines", lines)
    assert same_rows(found[["file_name", "line_no", "country"]], con.execute(FIRST_COUNTRY_SQL).fetch_df()) is None
    assert (found.loc[found["is_flash"], "score"] == 1).all()
    assert (found["tier"] == found["score"].map(lambda s: "allow" if s <= 0.1 else "verify" if s <= 0.5 else "hold")).all()
    fraud = lines.merge(found, on=["file_name", "line_no"]).groupby("class")["score"].mean()
    assert fraud[1] > fraud[0]

    # The same feed with other labels, browsers never seen in training, and every file delivered twice.
    folder = str(tmp_path)
    read_ip_ranges(spark, sf0001).write.parquet(f"{folder}/ip_ranges.parquet")
    read_purchases(spark, sf0001).write.parquet(f"{folder}/purchases.parquet")
    feed = read_partner_feed(spark, sf0001)
    other = feed.withColumn("line", F.regexp_replace("line", ",[01](\\s*)$", ",0$1"))
    other.unionAll(other).write.parquet(f"{folder}/partner_feed.parquet")
    version = modelling.published_store(spark, sf0001).read(f"hybrid_{TREES}")
    modelling.published_store(spark, folder).write(f"hybrid_{TREES}", version)
    assert same_rows(partner_scoring.score_partner_purchases(spark, folder, trees=TREES).toPandas(), found) is None
