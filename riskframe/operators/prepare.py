"""Turning feature rows into model-ready columns.

Steps, in the order a preparation runs them: drop unused columns, impute
missing countries and counts, bin rare countries, log-transform skewed
columns (fitted), log-scale fixed columns, turn the week into a category,
rank-encode devices and one-hot encode the categories (fitted).  Anything
learned from data is small, bounded state returned to the caller: a list of
column names, or a vocabulary table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns the model profile drops before preparation; the exploration profile
# drops only the timestamps and the range bounds.
MODEL_DROPPED = ["signup_time", "purchase_time", "lower_bound_ip_address", "upper_bound_ip_address",
                 "avg_purchase", "purchase_value", "ip_users", "WOTY_signup", "DOTW_signup"]
EDA_DROPPED = ["signup_time", "purchase_time", "lower_bound_ip_address", "upper_bound_ip_address"]

IDENTIFIERS = ["user_id", "device_id", "ip_address"]
MODEL_NUMERIC_INPUTS = ["age", "device_id_unique_users", "total_purchase", "country_count", "time_diff"]
CATEGORICAL = ["source", "browser", "sex", "country", "DOTW_purchase", "WOTY_purchase"]
MODEL_INPUTS = MODEL_NUMERIC_INPUTS + CATEGORICAL
LABEL = "class"

# Columns that may be log-transformed when skewed (identifiers and weeks never are).
SKEW_CANDIDATES = ["age", "device_id_unique_users", "total_purchase", "country_count", "time_diff"]
FIXED_LOG_COLUMNS = ["age", "time_diff", "country_count"]
EDA_NUMERIC = ["purchase_value", "age", "device_id_unique_users", "total_purchase", "avg_purchase",
               "country_count", "time_diff", "ip_users", "purchase_times", "WOTY_signup", "class"]
EDA_SKEW_CANDIDATES = [c for c in EDA_NUMERIC if c not in ("WOTY_signup", "class")]
NOT_SKEW_CANDIDATES = {"user_id", "ip_address", "WOTY_purchase", "WOTY_signup", "class"}

UNKNOWN_COUNTRY = "unknown"
SMALL_COUNTRY = "Small"


def drop_columns(df: DataFrame, profile: str = "model") -> DataFrame:
    """Remove the profile's unused columns."""
    dropped = {"model": MODEL_DROPPED, "eda": EDA_DROPPED}[profile]
    return df.drop(*dropped)


def order_columns(df: DataFrame) -> DataFrame:
    """Identifiers first, then the model inputs, then the label, chosen by name."""
    return df.select(*IDENTIFIERS, *MODEL_INPUTS, LABEL)


def numeric_columns(df: DataFrame) -> DataFrame:
    """The numeric columns other than the label, with whether each may be logged.

    Depends on the schema only; the result is a small table built from it.
    """
    rows = [(f.name, f.dataType.simpleString(), f.name not in NOT_SKEW_CANDIDATES)
            for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name != LABEL]
    schema = "column_name string, data_type string, skew_candidate boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def impute_country(df: DataFrame, fill_counts: list[str] | None = None,
                   unknown_rows: int | None = None) -> DataFrame:
    """Null country becomes 'unknown' with the null group's size as its count.

    Any other null among ``fill_counts`` (default: device users, address users
    and average spend) becomes 0.  The null group's size is ``unknown_rows``, as
    fitted, or else counted in ``df`` by one scalar aggregate.
    """
    if fill_counts is None:
        fill_counts = ["device_id_unique_users", "ip_users", "avg_purchase"]
    null_rows = (F.lit(unknown_rows) if unknown_rows is not None
                 else df.agg(F.count_if(F.col("country").isNull())).scalar())
    missing = F.col("country").isNull()
    out = df.withColumns({
        "country_count": F.when(missing, null_rows).otherwise(F.col("country_count")),
        "country": F.when(missing, F.lit(UNKNOWN_COUNTRY)).otherwise(F.col("country")),
    })
    present = [c for c in fill_counts if c in df.columns]
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
                            for c in present})


def bin_rare_countries(df: DataFrame, min_count: int = 200) -> DataFrame:
    """Countries with fewer than ``min_count`` rows become 'Small'; counts are kept."""
    return df.withColumn("country", F.when(F.col("country_count") < min_count, F.lit(SMALL_COUNTRY))
                         .otherwise(F.col("country")))


def log1p_or_null(c: Column) -> Column:
    """ln(1 + x); null at or below -1 and for null."""
    return F.when(c > -1, F.log1p(c))


def fit_skewed(df: DataFrame, candidates: list[str], limit: float = 0.5) -> list[str]:
    """Candidates whose absolute population skewness exceeds ``limit`` (one aggregate)."""
    row = df.agg(*[F.skewness(F.col(c).cast("double")).alias(c) for c in candidates]).first()
    out = []
    for c in candidates:
        value = row[c]
        if value is not None and value == value and abs(value) > limit:
            out.append(c)
    return out


def skewness_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """Population skewness per column, long form (column_name, skewness)."""
    wide = df.agg(*[F.skewness(F.col(c).cast("double")).alias(c) for c in columns])
    return unpivot_one_row(wide, columns, "skewness")


def unpivot_one_row(wide: DataFrame, columns: list[str], value_name: str) -> DataFrame:
    return wide.unpivot([], [F.col(c).cast("double").alias(c) for c in columns],
                        "column_name", value_name)


def apply_log(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each named column with ln(1 + x) as a double."""
    return df.withColumns({c: log1p_or_null(F.col(c).cast("double")) for c in columns})


@dataclass
class SkewReduction:
    """Fitted state of the skew reduction: the columns to log."""
    logged: list[str] = field(default_factory=list)

    @classmethod
    def fit(cls, df: DataFrame, candidates: list[str] = SKEW_CANDIDATES,
            limit: float = 0.5) -> "SkewReduction":
        return cls(fit_skewed(df, candidates, limit))

    def transform(self, df: DataFrame) -> DataFrame:
        return apply_log(df, self.logged)


def log_scale(df: DataFrame, columns: list[str] = FIXED_LOG_COLUMNS) -> DataFrame:
    """Always apply ln(1 + x) to the fixed columns (after skew reduction)."""
    return apply_log(df, columns)


def week_as_category(df: DataFrame, column: str = "WOTY_purchase") -> DataFrame:
    """Turn the week number into text so that it is one-hot encoded."""
    return df.withColumn(column, F.col(column).cast("string"))


def fit_vocabulary(df: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """Every non-null value of each categorical column with its indicator name and row count.

    One pass: the columns are unpivoted and counted together.  The result has
    one row per (feature, value), bounded by the category cardinalities.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.feature", "kv.value")
    return (long.filter(F.col("value").isNotNull())
            .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("indicator", F.concat_ws("_", "feature", "value"))
            .select("feature", "value", "indicator", "rows"))


def one_hot(df: DataFrame, vocabulary: list[tuple[str, str]], names: list[str] | None = None) -> DataFrame:
    """0/1 indicator per (column, value) of a fitted vocabulary; null or unseen gives all 0.

    Indicators are named ``column_value`` unless ``names`` are given (values
    that differ only by case need distinct names, as column names ignore case).
    """
    if names is None:
        names = [f"{c}_{v}" for c, v in vocabulary]
    return df.withColumns({name: F.col(c).cast("string").eqNullSafe(F.lit(v)).cast("int")
                           for name, (c, v) in zip(names, vocabulary)})
