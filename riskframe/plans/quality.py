"""Data-quality jobs: validating collector rows, ingesting the partner feed, cleaning scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators import cleaning
from riskframe.sources import partner_feed as pf
from riskframe.sources.store import TableStore
from riskframe.sources.tables import read_partner_feed, read_purchases

STANDARDIZE_PURCHASES_SQL = """
WITH c AS (
  SELECT *,
    CASE WHEN source IS NULL THEN NULL WHEN lower(trim(source)) = 'seo' THEN 'SEO'
         WHEN lower(trim(source)) = 'ads' THEN 'Ads' WHEN lower(trim(source)) = 'direct' THEN 'Direct'
         ELSE '#bad' END AS s_c,
    CASE WHEN browser IS NULL THEN NULL WHEN lower(trim(browser)) = 'chrome' THEN 'Chrome'
         WHEN lower(trim(browser)) = 'ie' THEN 'IE' WHEN lower(trim(browser)) = 'safari' THEN 'Safari'
         WHEN lower(trim(browser)) = 'firefox' THEN 'FireFox' WHEN lower(trim(browser)) = 'opera' THEN 'Opera'
         ELSE '#bad' END AS b_c,
    CASE WHEN sex IS NULL THEN NULL WHEN upper(trim(sex)) IN ('F', 'M') THEN upper(trim(sex))
         ELSE '#bad' END AS x_c
  FROM purchases)
SELECT DISTINCT user_id, signup_time, purchase_time, purchase_value, device_id, s_c AS source,
       b_c AS browser, x_c AS sex, age, ip_address, class, ingested_at
FROM c
WHERE coalesce(s_c, '') <> '#bad' AND coalesce(b_c, '') <> '#bad' AND coalesce(x_c, '') <> '#bad'
  AND NOT coalesce(age < 0 OR age > 150, false) AND NOT coalesce(purchase_value < 0, false)
  AND NOT coalesce(ip_address < 0 OR ip_address >= 4294967296, false) AND class IN (0, 1)
"""

STANDARDIZED_TABLE = "standardized"
QUARANTINE_TABLE = "quarantine"
FEED_TABLE = "partner_lines"

FEED_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_time", T.TimestampNTZType()),
    T.StructField("purchase_time", T.TimestampNTZType()),
    T.StructField("purchase_value", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("ip_address", T.DoubleType()),
    T.StructField("class", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("repeated", T.LongType()),
    T.StructField("skipped", T.LongType()),
    T.StructField("good", T.LongType()),
    T.StructField("bad", T.LongType()),
])


def standardize_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical good purchase rows; bad rows are stored with their rule."""
    purchases = read_purchases(spark, data_dir)
    good, bad = cleaning.standardize(purchases)
    store = TableStore(spark, data_dir, namespace="quality")
    store.write(QUARANTINE_TABLE, bad)
    return good


def standardize_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, distinct good rows, repeats dropped and quarantined rows."""
    purchases = read_purchases(spark, data_dir)
    good, bad = cleaning.standardize(purchases)
    return cleaning.standardize_report(purchases, good, bad)


def feed_store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, data_dir, namespace="feed")


def ingest_feed(spark: SparkSession, feed: DataFrame, store: TableStore) -> None:
    """Append the lines of files not ingested before, as one atomic run.

    A run holds the typed good lines, the quarantined bad lines (text and
    reason) and one count row per file.  Files already present in an earlier
    finished run are skipped, so reruns and restarts neither lose nor repeat
    a file; a run that stopped half-way has no success marker and is ignored.
    """
    done = store.read_all(FEED_TABLE, FEED_SCHEMA).filter(F.col("kind") == "file").select("file_name")
    fresh = feed.join(done, "file_name", "left_anti")
    typed = pf.typed_lines(fresh)
    lines = typed.select(F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad")).alias("kind"),
                         *[c for c in typed.columns])
    counts = pf.line_counts(fresh).withColumn("kind", F.lit("file"))
    out = lines.unionByName(counts, allowMissingColumns=True)
    store.write(FEED_TABLE, out.select(*[F.col(f.name).cast(f.dataType) for f in FEED_SCHEMA.fields]))


def ingest_partner_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed partner purchase rows, one per distinct good (file, line) position.

    New files are appended to the stored feed table first; the result is the
    whole table, so a rerun neither repeats nor loses rows.
    """
    store = feed_store(spark, data_dir)
    ingest_feed(spark, read_partner_feed(spark, data_dir), store)
    rows = store.read_all(FEED_TABLE, FEED_SCHEMA).filter(F.col("kind") == "good")
    return rows.select(*pf.TYPED_COLUMNS)


def partner_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad partner lines with file name, line number, text and reason, new files ingested first."""
    store = feed_store(spark, data_dir)
    ingest_feed(spark, read_partner_feed(spark, data_dir), store)
    rows = store.read_all(FEED_TABLE, FEED_SCHEMA)
    return rows.filter(F.col("kind") == "bad").select("file_name", "line_no", "line", "reason")


def partner_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, repeated, skipped, good and bad lines, new files ingested first."""
    store = feed_store(spark, data_dir)
    ingest_feed(spark, read_partner_feed(spark, data_dir), store)
    rows = store.read_all(FEED_TABLE, FEED_SCHEMA).filter(F.col("kind") == "file")
    return rows.select("file_name", "lines", *[F.col(c).alias(f"{c}_lines") for c in ("repeated", "skipped", "good", "bad")])


UNPARSED_TABLE = "unparsed_times"


def parsed_times(feed: DataFrame) -> DataFrame:
    """Signup and purchase time of each content line, and whether both are valid."""
    times = [pf.parse_timestamp(pf.field(i)).alias(name) for i, name in ((1, "signup_time"), (2, "purchase_time"))]
    return pf.split_lines(feed).select("file_name", "line_no", *times).withColumn(
        "parsed", F.col("signup_time").isNotNull() & F.col("purchase_time").isNotNull())


def unparsed_per_file(parsed: DataFrame) -> DataFrame:
    """Lines per file whose times did not parse."""
    return parsed.groupBy("file_name").agg(F.count_if(~F.col("parsed")).alias("unparsed"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``parsed_times`` of the partner feed; stores the number of unparsed lines of each file."""
    parsed = parsed_times(read_partner_feed(spark, data_dir))
    feed_store(spark, data_dir).write(UNPARSED_TABLE, unparsed_per_file(parsed))
    return parsed
