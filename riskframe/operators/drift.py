"""How far each month's purchases moved away from all earlier months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordered import running_totals

NUMBERS = ["purchase_value", "age", "time_diff"]
CATEGORIES = ["source", "browser", "sex", "country"]


def monthly_counts(rows: DataFrame, features: list[str], kind: str, months: list[date]) -> DataFrame:
    """For each feature and value (null included), the rows of every month in columns m0, m1 and so on."""
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(kind).alias("value")) for f in features]))
    return rows.select("month", values.alias("v")).groupBy("v.feature", "v.value").agg(
        *[F.count_if(F.col("month") == F.lit(month)).alias(f"m{i}") for i, month in enumerate(months)])


def _difference(i: int, counts: str, totals: str) -> Column:
    """The share of month ``i`` minus that of all months before; null if either has no value."""

    def earlier(columns: str) -> Column:
        return sum((F.col(f"{columns}{j}") for j in range(1, i)), F.col(f"{columns}0"))

    return F.abs(F.try_divide(F.col(f"{counts}{i}"), F.col(f"{totals}{i}")) - F.try_divide(earlier(counts), earlier(totals)))


def feature_drift(rows: DataFrame, numbers: list[str] = NUMBERS, categories: list[str] = CATEGORIES) -> DataFrame:
    """(month, feature, rows, null_rows, distance) for every month after the first.

    The distance of numbers is the greatest difference between the two
    distribution functions, that of categories half the sum of differences
    between shares.  Rows are counted once for each value; the work then depends
    on distinct values, and calendar months are few.
    """
    rows = rows.withColumn("month", F.trunc("purchase_time", "month"))
    months = [r["month"] for r in rows.select("month").distinct().orderBy("month").collect()]
    if len(months) < 2:
        return rows.sparkSession.createDataFrame([], "month date, feature string, rows long, null_rows long, distance double")
    parts = []
    for features, kind in ((numbers, "double"), (categories, "string")):
        counts = monthly_counts(rows, features, kind, months)
        counted = range(len(months))
        sizes = counts.groupBy("feature").agg(
            *[F.sum(f"m{i}").alias(f"all{i}") for i in counted],
            *[F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(f"m{i}"))), F.lit(0)).alias(f"n{i}") for i in counted])
        known = counts.where("value is not null")
        if kind == "double":
            sums = running_totals(known, ["feature"], "value", [f"m{i}" for i in counted])
            known = sums.select("feature", *[(F.col(f"m{i}") + F.col(f"m{i}_before")).alias(f"m{i}") for i in counted])
        totals = [f"{name}{i}" for name in ("all", "n") for i in counted]
        measured = known.join(F.broadcast(sizes), "feature", "right").groupBy("feature", *totals).agg(*[
            (F.max(_difference(i, "m", "n")) if kind == "double" else F.sum(_difference(i, "m", "n")) / 2).alias(f"d{i}")
            for i in counted[1:]])
        parts.append(measured.select("feature", F.inline(F.array(*[
            F.struct(F.lit(months[i]).alias("month"), F.col(f"all{i}").alias("rows"),
                     (F.col(f"all{i}") - F.col(f"n{i}")).alias("null_rows"), F.col(f"d{i}").alias("distance"))
            for i in counted[1:]]))))
    return parts[0].unionByName(parts[1]).select("month", "feature", "rows", "null_rows", "distance")
