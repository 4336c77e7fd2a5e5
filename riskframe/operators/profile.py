"""Profiling reports: the tables behind the exploration charts.

Each report is one or two aggregations over feature rows.  Reports over many
columns unpivot them first so one shuffle serves all of them.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.quantiles import ACCURACY, exact_quantiles, number, sketched_bounds

Z95 = 1.96
ROUNDING = 1e-12  # share of a sum of squares that may be left by rounding


def class_counts(df: DataFrame) -> DataFrame:
    """Rows per label value."""
    return df.groupBy("class").agg(F.count(F.lit(1)).alias("rows"))


def fraud_rate(df: DataFrame) -> DataFrame:
    """Rows, fraud rows and their ratio."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col("class") == 1).alias("fraud_rows")).withColumn(
        "fraud_rate", F.try_divide(F.col("fraud_rows").cast("double"), F.col("rows").cast("double")))


def column_uniqueness(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values of every column over all rows, one row per column.

    Exact mode uses one aggregate of distinct counts; approximate mode uses
    HyperLogLog++ sketches with relative error ``rsd``.
    """
    cols = df.columns
    if approx:
        aggs = [F.approx_count_distinct(F.col(c), rsd).alias(c) for c in cols]
    else:
        aggs = [F.count_distinct(F.col(c)).alias(c) for c in cols]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    stacked = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("distinct_values"))
        for c in cols])).alias("s"))
    return stacked.select("s.column_name", "s.distinct_values", F.col("_rows").alias("rows"),
                          F.try_divide(F.col("s.distinct_values").cast("double"),
                                       F.col("_rows").cast("double")).alias("ratio"))


def flash_fraud_share(df: DataFrame) -> DataFrame:
    """Rows, flash rows, flash fraud rows, and flash fraud rows over all rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col("is_flash")).alias("flash_rows"),
                  F.count_if(F.col("is_flash") & (F.col("class") == 1)).alias("flash_fraud_rows")
                  ).withColumn("share", F.try_divide(F.col("flash_fraud_rows").cast("double"),
                                                     F.col("rows").cast("double")))


def single_user_device_share(df: DataFrame) -> DataFrame:
    """Share of rows whose device has exactly one distinct user.

    Per-device users and rows come from one aggregate, so no join back to the
    rows is needed; rows with a null device count in the total only.
    """
    per_device = df.groupBy("device_id").agg(F.count_distinct("user_id").alias("users"),
                                             F.count(F.lit(1)).alias("n"))
    return per_device.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("device_id").isNotNull() & (F.col("users") == 1), F.col("n"))),
                   F.lit(0)).cast("long").alias("single_rows"),
    ).withColumn("share", F.try_divide(F.col("single_rows").cast("double"), F.col("rows").cast("double")))


def gap_profile(df: DataFrame, min_rows: int = 100) -> DataFrame:
    """Rows and fraud rate per exact gap value held by at least ``min_rows`` rows."""
    return (df.groupBy("time_diff")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("class") == 1).alias("fraud_rows"))
            .filter(F.col("rows") >= min_rows)
            .withColumn("fraud_rate", F.col("fraud_rows") / F.col("rows")))


QUARTILES = [0.25, 0.5, 0.75]


def numeric_summary(df: DataFrame, columns: list[str], exact: bool = True) -> DataFrame:
    """n, mean, sample deviation, min, quartiles and max per column, nulls skipped.

    One aggregation gives all but the exact quartiles, which ``quantiles``
    finds from a sketch.  Approximate ones are the sketch's own.
    """
    def measured(c: str) -> Column:
        x = number(c)
        sketch = sketched_bounds(c, QUARTILES) if exact else F.percentile_approx(x, QUARTILES, ACCURACY)
        return F.struct(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
                        F.min(x).alias("min"), F.max(x).alias("max"), sketch.alias("sketch")).alias(c)

    stats = df.agg(*[measured(c) for c in columns]).first()
    if exact:
        quartiles = exact_quantiles(df, {c: stats[c]["n"] for c in columns}, {c: stats[c]["sketch"] for c in columns}, QUARTILES)
    else:
        quartiles = {c: stats[c]["sketch"] or [None] * 3 for c in columns}
    rows = [(c, s["n"], s["mean"], *[s["stddev"]] * exact, s["min"], *quartiles[c], s["max"])
            for c in columns for s in [stats[c]]]
    numbers = ["mean", *["stddev"] * exact, "min", "q25", "q50", "q75", "max"]
    return df.sparkSession.createDataFrame(rows, "column_name string, n long, " + ", ".join(f"{c} double" for c in numbers))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; null when undefined.

    Built from the regression sums, so a constant column gives null rather
    than an error.
    """
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0),
                  sxy / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns (self-pairs included); null when undefined.

    Each row becomes one vector: its values (0 where null), their squares, and a
    1 for each value present.  The sums of products of these, which partitions
    add up, hold the sums of every pair over the rows where both are present.
    Values are taken from their column's mean first, so that large ones keep
    their digits.
    """
    values = [F.col(c).cast("double") for c in columns]
    means = df.agg(*[F.coalesce(F.avg(v), F.lit(0.0)) for v in values]).first()
    away = [F.coalesce(v - F.lit(mean), F.lit(0.0)) for v, mean in zip(values, means)]
    parts = [*away, *[a * a for a in away], *[v.isNotNull().cast("double") for v in values]]
    rows = df.select(array_to_vector(F.array(*parts)).alias("parts"))
    k = len(columns)
    sums = (RowMatrix(MLUtils.convertVectorColumnsFromML(rows, "parts"), numCols=3 * k).computeGramianMatrix().toArray()
            if not df.isEmpty() else np.zeros((3 * k, 3 * k)))
    n, total, squares = sums[2 * k:, 2 * k:], sums[:k, 2 * k:], sums[k:2 * k, 2 * k:]  # of a column, where the other is present
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = squares - total ** 2 / n
        spread[~(spread > ROUNDING * squares)] = np.nan  # one value only
        corr = (sums[:k, :k] - total * total.T / n) / np.sqrt(spread * spread.T)
    found = [(a, b, None if np.isnan(corr[i, j]) else float(corr[i, j])) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return df.sparkSession.createDataFrame(found, "col_a string, col_b string, corr double")


def skewness_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Population skewness per column with its rank, most left-skewed first, nulls last."""
    wide = df.agg(*[F.skewness(F.col(c).cast("double")).alias(c) for c in columns])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("skewness")) for c in columns
    ])).alias("e")).select("e.column_name", "e.skewness")
    long = long.withColumn("skewness", F.when(~F.isnan("skewness"), F.col("skewness")))
    return long.withColumn("rank", F.row_number().over(
        _global_window().orderBy(F.col("skewness").asc_nulls_last(), "column_name")).cast("int"))


def _global_window():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(0))


def rates_by_dimension(df: DataFrame, dimensions: dict[str, list[str]]) -> DataFrame:
    """Rows and fraud rate per (population, dimension, value as text).

    ``dimensions`` maps a population name ('all', 'non_flash') to its
    dimensions.  Rows are unpivoted to one entry per (population, dimension)
    in a single pass and counted with one aggregate; null values form no group.
    """
    entries = []
    for population, dims in dimensions.items():
        member = F.lit(True) if population == "all" else ~F.col("is_flash")
        for d in dims:
            entries.append(F.when(member, F.struct(
                F.lit(population).alias("population"), F.lit(d).alias("dimension"),
                F.col(d).cast("string").alias("value"))))
    long = df.select(F.explode(F.array(*entries)).alias("e"), "class")
    long = long.filter(F.col("e").isNotNull() & F.col("e.value").isNotNull())
    return (long.groupBy("e.population", "e.dimension", "e.value")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col("class").cast("double")).alias("fraud_rate")))


def with_rate_interval(rates: DataFrame) -> DataFrame:
    """95% normal-approximation interval of each rate, clipped to [0, 1]."""
    half = F.lit(Z95) * F.sqrt(F.col("fraud_rate") * (1 - F.col("fraud_rate")) / F.col("rows"))
    return rates.withColumns({
        "low": F.greatest(F.lit(0.0), F.col("fraud_rate") - half),
        "high": F.least(F.lit(1.0), F.col("fraud_rate") + half),
    })


def class_density(df: DataFrame, curves: list[tuple[str, str, Column]], points: int = 100) -> DataFrame:
    """Gaussian kernel density per (population, feature, class) on an evenly spaced grid.

    ``curves`` lists (population, feature name, value expression); rows of the
    'non_flash' population are those with ``is_flash`` false.  Bandwidth is
    the sample deviation times n^(-1/5); the grid spans min - 3h to max + 3h.
    Groups with fewer than two values or a constant value give no rows.
    Values are counted per distinct value first, and each distinct value meets
    the fixed grid of its group (a broadcast table of groups x points).
    """
    entries = []
    for population, feature, expr in curves:
        member = F.lit(True) if population == "all" else ~F.col("is_flash")
        entries.append(F.when(member, F.struct(F.lit(population).alias("population"),
                                               F.lit(feature).alias("feature"),
                                               expr.cast("double").alias("v"))))
    long = (df.select(F.explode(F.array(*entries)).alias("e"), "class")
            .filter(F.col("e").isNotNull())
            .select("e.population", "e.feature", "class", "e.v")
            .filter(F.col("v").isNotNull() & ~F.isnan("v")))
    keys = ["population", "feature", "class"]
    counts = long.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("cnt"))
    stats = (long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
                                     F.min("v").alias("lo"), F.max("v").alias("hi"))
             .filter((F.col("n") >= 2) & (F.col("hi") > F.col("lo")) & (F.col("sd") > 0))
             .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    grid = (stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("x", F.col("lo") - 3 * F.col("h")
                        + F.col("point") * ((F.col("hi") + 3 * F.col("h")) - (F.col("lo") - 3 * F.col("h")))
                        / F.lit(points - 1)))
    joined = counts.join(F.broadcast(grid), keys)
    z = (F.col("x") - F.col("v")) / F.col("h")
    dens = joined.groupBy(*keys, "point", "x", "n", "h").agg(
        F.sum(F.col("cnt") * F.exp(-z * z / 2)).alias("_s"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return dens.select(*keys, F.col("point").cast("int").alias("point"), "x",
                       (F.col("_s") / norm).alias("density"))


def joint_distribution(df: DataFrame, x: str, y: str, levels: dict[int, str]) -> DataFrame:
    """Joint and marginal row counts of two columns via ``cube``, labelled by level.

    The level of all rows has one row, also when there are none to count.
    """
    cubed = df.cube(x, y).agg(F.count("*").alias("rows"), F.grouping_id().alias("_g")).where("_g <> 3")
    total = df.agg(F.count("*").alias("rows")).withColumn("_g", F.lit(3))
    label = F.element_at(F.create_map(*[F.lit(part) for level in levels.items() for part in level]), F.col("_g").cast("int"))
    return cubed.unionByName(total, allowMissingColumns=True).select(label.alias("level"), x, y, "rows")
