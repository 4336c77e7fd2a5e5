"""Validating and canonicalising the collector's purchase rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.schemas import PURCHASE_COLUMNS

# Allowed category values in their canonical spelling.
SOURCES = ["SEO", "Ads", "Direct"]
BROWSERS = ["Chrome", "IE", "Safari", "FireFox", "Opera"]
SEXES = ["F", "M"]
MAX_AGE = 150
ADDRESS_SPACE = float(2 ** 32)
INVALID = "\u0000invalid"


def canonical(c: Column, allowed: list[str]) -> Column:
    """Trimmed text matched case-insensitively to an allowed value; null stays null."""
    key = F.lower(F.trim(c))
    out = F.when(c.isNull(), F.lit(None).cast("string"))
    for value in allowed:
        out = out.when(key == value.lower(), F.lit(value))
    return out.otherwise(F.lit(INVALID))


def standard_categories(df: DataFrame) -> DataFrame:
    """Source, browser and sex in their canonical spelling; any other text becomes null."""
    return df.withColumns({c: F.nullif(canonical(F.col(c), allowed), F.lit(INVALID))
                           for c, allowed in (("source", SOURCES), ("browser", BROWSERS), ("sex", SEXES))})


def standardize(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split purchases into canonical good rows (distinct) and quarantined bad rows.

    Bad rows keep their stored values and get ``reason``, the first rule they
    break.  Good rows are de-duplicated after canonicalising, so rows equal
    only after canonicalising count once; device ids are kept as given.
    """
    canon = purchases.withColumns({
        "_source": canonical(F.col("source"), SOURCES),
        "_browser": canonical(F.col("browser"), BROWSERS),
        "_sex": canonical(F.col("sex"), SEXES),
    })
    rules = [
        ("source", F.col("_source") == INVALID),
        ("browser", F.col("_browser") == INVALID),
        ("sex", F.col("_sex") == INVALID),
        ("age", (F.col("age") < 0) | (F.col("age") > MAX_AGE)),
        ("purchase_value", F.col("purchase_value") < 0),
        ("ip_address", (F.col("ip_address") < 0) | (F.col("ip_address") >= ADDRESS_SPACE)),
        ("class", ~F.col("class").isin(0, 1) | F.col("class").isNull()),
    ]
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(reason)
    checked = canon.withColumn("reason", reason)
    good = (checked.filter(F.col("reason").isNull())
            .withColumns({"source": F.col("_source"), "browser": F.col("_browser"), "sex": F.col("_sex")})
            .select(*PURCHASE_COLUMNS).distinct())
    bad = checked.filter(F.col("reason").isNotNull()).select(*PURCHASE_COLUMNS, "reason").distinct()
    return good, bad


def standardize_report(purchases: DataFrame, good: DataFrame, bad: DataFrame) -> DataFrame:
    """Rows in, good distinct rows out, repeats removed and quarantined rows."""
    rows_in = purchases.agg(F.count(F.lit(1)).alias("rows_in"))
    n_good = good.agg(F.count(F.lit(1)).alias("good_rows"))
    n_bad = bad.agg(F.count(F.lit(1)).alias("quarantined_rows"))
    return (rows_in.join(n_good, how="inner").join(n_bad, how="inner")
            .select("rows_in", "good_rows",
                    (F.col("rows_in") - F.col("good_rows") - F.col("quarantined_rows")).alias("repeats_removed"),
                    "quarantined_rows"))


def first_purchases(purchases: DataFrame) -> DataFrame:
    """Each user's earliest purchase (ties: earliest arrival) and distinct row count.

    One aggregate of ordered structs: mergeable map-side, so repeats and a
    user with very many rows are combined before the shuffle.
    """
    distinct_rows = purchases.select(*PURCHASE_COLUMNS).distinct()
    others = [c for c in PURCHASE_COLUMNS if c not in ("user_id", "purchase_time", "ingested_at")]
    agg = distinct_rows.groupBy("user_id").agg(
        F.min(F.struct("purchase_time", "ingested_at", *others)).alias("_first"),
        F.count(F.lit(1)).alias("purchase_rows"))
    return agg.select("user_id", *[F.col(f"_first.{c}").alias(c) for c in PURCHASE_COLUMNS if c != "user_id"],
                      "purchase_rows").select(*PURCHASE_COLUMNS, "purchase_rows")
