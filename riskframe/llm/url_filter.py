"""Allow and block rules for web addresses.

A rule names a host, which covers its subdomains, and the beginning of a path.
An address is expanded into one expression for each shape that a rule has: so
many labels at the end of its host, so many characters at the start of its
path.  Expressions meet the rules on the first bytes of their SHA-256 digest;
the whole digest then confirms the match, and the longest rule decides.  So the
work for an address depends on how many shapes the rules have, not on how many
rules there are.

Distinct addresses are judged once, whatever number of rows hold them, and a
host that fills a third of the table is spread like any other.  Null texts and
texts without "://" have an empty host and path and fit no rule.  Rules with a
null part are left out; of equal rules with both verdicts, block holds.  An
empty rule table leaves every address to the default verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
PREFIX = 8  # hexadecimal digits of a digest that join
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address(url: Column) -> Column:
    """Host (A-Z in lower case) and path of a web address, as a struct."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", ""))
    return F.struct(
        F.coalesce(F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), CAPITALS, SMALL), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(rest, r"\A[^/?#]*(/[^?#]*)", 1), F.lit("")).alias("path"))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path).cast("binary"), 256)


def rule_digests(rules: DataFrame) -> DataFrame:
    """The distinct rules (host, path, verdict) with their shapes and digests."""
    host = F.translate("host", CAPITALS, SMALL)
    whole = rules.where("host is not null and path is not null and verdict is not null")
    return (whole.groupBy(host.alias("host"), "path").agg(F.max("verdict").alias("verdict"))
            .select(F.struct(_labels(F.col("host")).alias("labels"), F.length("path").alias("chars")).alias("shape"),
                    F.concat("host", "path").alias("rule"), "verdict", _digest(F.col("host"), F.col("path")).alias("digest"))
            .withColumn("prefix", F.left("digest", F.lit(PREFIX))))


def matches(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule and its verdict for each distinct ``address`` that fits one."""
    known = rule_digests(rules)
    host, path = F.col("address.host"), F.col("address.path")
    shapes = known.agg(F.collect_set("shape")).scalar()
    # The last labels of the host, the first characters of the path.
    part = _digest(F.expr("substring_index(address.host, '.', -shape.labels)"), F.expr("left(address.path, shape.chars)"))
    expressions = (addresses.select("address").distinct().where("address.host <> ''")
                   .withColumn("shape", F.explode(shapes))
                   .where((F.col("shape.labels") <= _labels(host)) & (F.col("shape.chars") <= F.length(path)))
                   .select("address", F.left(part, F.lit(PREFIX)).alias("prefix"), "shape"))
    candidates = expressions.join(known.drop("shape"), "prefix")
    # Equal lengths can only mean a longer host with a shorter path; the longer host is the closer rule.
    best = F.max(F.when(part == F.col("digest"), F.struct(F.length("rule"), "shape.labels", "rule", "verdict")))
    return (candidates.groupBy("address").agg(best.alias("best")).where("best is not null")
            .select("address", "best.rule", "best.verdict"))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", into: str = "judged", default: str = ALLOW) -> DataFrame:
    """``pages`` with a struct column ``into``: host, path, rule (null if none fits) and verdict.

    ``rules`` holds host, path and verdict ("allow" or "block").  ``default`` is
    the verdict where no rule fits.  An earlier column named ``into`` is replaced.
    """
    rows = pages.select(F.struct("*").alias("row"), address(F.col(url)).alias("address"))
    found = matches(rows, rules)
    kept = [F.col("row").getField(name).alias(name) for name in pages.columns if name != into]
    return rows.join(found, "address", "left").select(
        *kept, F.struct("address.host", "address.path", "rule",
                        F.coalesce("verdict", F.lit(default)).alias("verdict")).alias(into))
