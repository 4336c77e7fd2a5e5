"""Secret scans that link the parts of a credential, in DataFrame functions only.

Strong parts are reported wherever they stand.  Weak parts (random-looking
tokens, user names, service addresses) are too common to report alone: an
interval join reports them only when a part of another role lies within ``reach``
characters of the same text, and that part is strong or one of the two is a
secret.  A random-looking piece of an address is no secret beside other weak parts.

Null texts count as empty.  Positions count code points and ends are exclusive.
Rows repeating an id and text each get the same result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.storage import stored


class Kind(NamedTuple):
    name: str
    role: str  # identifier, secret or endpoint
    pattern: str
    group: int  # the group whose length counts
    least: int
    strong: bool


KINDS = [
    Kind("assign", "secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Kind("access", "identifier", r"AKIA[A-Z0-9]+", 0, 20, True),
    Kind("hex", "secret", r"[0-9a-f]{24,}", 0, 24, True),
    Kind("random", "secret", r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}", 0, 32, False),
    Kind("user", "identifier", r"""(?i)(?:user|username|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 1, 3, False),
    Kind("endpoint", "endpoint", r"""[a-z][a-z0-9+]{1,12}://[^\s"'<>]+""", 0, 8, False),
]


def _found(text: Column, number: int, kind: Kind) -> Column:
    """Array of (kind, nth, gap, length, counted): the text between two matches and the match itself.

    The pieces around the matches come from splitting with the same pattern.
    """
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    counted = whole if kind.group == 0 else F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    rows = F.transform(
        F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), whole.alias("whole"), counted.alias("counted")),
        lambda x, i: F.struct(F.lit(number).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"),
                              F.length(x["whole"]).alias("length"), F.length(x["counted"]).alias("counted")))
    return F.when(text.rlike(kind.pattern), rows)


def find_parts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, digest, kind, start, end) of every part of a credential, weak ones included.

    ``digest`` tells apart different texts that share an id.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = F.array(*[_found(F.col("body"), n, kind) for n, kind in enumerate(KINDS)])
    rows = (docs.select(F.col(doc_id).alias("doc"), body.alias("body"))
            .where(F.col("body").rlike("|".join(f"(?:{kind.pattern})" for kind in KINDS)))
            .select("doc", F.xxhash64("body").alias("digest"), F.explode(F.flatten(F.filter(found, lambda x: x.isNotNull()))).alias("x"))
            .select("doc", "digest", "x.*").where("length is not null")
            .dropDuplicates(["doc", "digest", "kind", "nth"]))
    so_far = F.sum(F.col("gap") + F.col("length")).over(_order())
    least = F.element_at(F.array(*[F.lit(kind.least) for kind in KINDS]), F.col("kind") + 1)
    return (rows.withColumn("end", so_far.cast("long")).where(F.col("counted") >= least)
            .select("doc", "digest", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


def _order():
    return Window.partitionBy("doc", "digest", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)


def _lookup(values: list) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("kind") + 1)


def link_parts(parts: DataFrame, reach: int = 200) -> DataFrame:
    """The strong parts, and the weak ones with a part that completes them within ``reach``.

    Texts are cut into intervals of ``reach`` characters, and the join is on
    equal intervals.  A weak part is looked up by both its ends; the parts that may
    complete it are copied to the intervals of their ends and those next to them.
    """
    parts = parts.withColumn("role", _lookup([k.role for k in KINDS])).withColumn("strong", _lookup([k.strong for k in KINDS]))
    # Addresses do not overlap, so the last one begun tells whether a part lies in one.
    address = F.max(F.when(F.col("role") == "endpoint", F.col("end"))).over(Window.partitionBy("doc", "digest").orderBy("start"))
    parts = parts.withColumn("own", (F.col("role") != "secret") | (F.col("start") >= F.coalesce(address, F.lit(0))))
    # A weak part that overlaps a strong one says nothing more.
    text = Window.partitionBy("doc", "digest").orderBy("start")
    begun = F.max(F.when(F.col("strong"), F.col("end"))).over(text)
    following = F.min(F.when(F.col("strong"), F.col("start"))).over(text.rangeBetween(0, Window.unboundedFollowing))
    parts = parts.withColumn("covered", F.coalesce(begun > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False)))
    strong, weak = parts.where("strong"), parts.where("not strong and not covered")

    def cell(end: str) -> Column:
        return F.floor(F.col(end) / reach)

    near = parts.where("strong or own").select(
        F.col("doc").alias("s_doc"), F.col("digest").alias("s_digest"), F.col("role").alias("s_role"), F.col("strong").alias("s_strong"),
        F.col("start").alias("s_start"), F.col("end").alias("s_end"),
        F.explode(F.array_distinct(F.array(cell("start") - 1, cell("start"), cell("end"), cell("end") + 1))).alias("s_cell"))
    linked = weak.withColumn("cell", F.explode(F.array_distinct(F.array(cell("start"), cell("end"))))).join(
        near, F.col("doc").eqNullSafe(F.col("s_doc")) & (F.col("digest") == F.col("s_digest"))
        & (F.col("cell") == F.col("s_cell")) & (F.col("role") != F.col("s_role"))
        & (F.col("s_strong") | F.col("own") & ((F.col("role") == "secret") | (F.col("s_role") == "secret")))
        & ((F.col("start") - F.col("s_end")).between(0, reach) | (F.col("s_start") - F.col("end")).between(0, reach)), "left_semi").drop("cell").distinct()
    return strong.unionByName(linked).select("doc", "digest", "kind", "start", "end")


def scan(docs: DataFrame, reach: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, kind, end), by start and then kind number."""
    parts = stored(find_parts(docs, doc_id, text), "credential-parts")  # several joins read them
    spans = (link_parts(parts, reach).groupBy("doc", "digest")
             .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("_secrets")))
    # Columns are numbered, as the table may have any names.
    rows = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    number = {name: F.col(f"c{i}") for i, name in enumerate(docs.columns)}
    joined = rows.join(spans, number[doc_id].eqNullSafe(F.col("doc"))
                       & (F.xxhash64(F.coalesce(number[text], F.lit(""))) == F.col("digest")), "left")
    return joined.select(*[column.alias(name) for name, column in number.items() if name != "secrets"],
                         F.coalesce("_secrets", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("secrets"))
