"""Rules of up to three purchase traits under which fraud is more frequent."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAITS = ["source", "browser", "sex", "country", "DOTW_purchase", "WOTY_purchase", "device_shared", "ip_shared"]


def with_sharing(features: DataFrame) -> DataFrame:
    """Feature rows with whether several users share the device, and the address."""
    return features.withColumns({"device_shared": F.col("device_id_unique_users") > 1, "ip_shared": F.col("ip_users") > 1})


def mine_rules(rows: DataFrame, traits: list[str] = TRAITS, min_rows: int = 200) -> DataFrame:
    """Rules with ``min_rows`` rows or more whose fraud rate is above that of every part of the rule.

    A rule's parts are the rules made of some of its conditions, down to none
    (all rows).  A trait that a rule leaves open is null.  Rows are first counted
    for each combination of all traits, so the many groupings read those counts.
    """
    cells = rows.groupBy(*traits).agg(F.count("*").alias("rows"), F.count_if(F.col("class") == 1).alias("fraud_rows"))
    groupings = [list(some) for size in range(4) for some in combinations(traits, size)]
    found = cells.groupingSets(groupings, *traits).agg(
        F.sum("rows").alias("rows"), F.sum("fraud_rows").alias("fraud_rows"), *[F.grouping(t).alias(f"open_{t}") for t in traits])
    for trait in traits:
        found = found.where((F.col(f"open_{trait}") == 1) | F.col(trait).isNotNull())  # a missing value is no condition
    conditions = F.array_compact(F.array(*[F.concat(F.lit(f"{i}="), F.col(t).cast("string")) for i, t in enumerate(traits)]))
    found = found.where(F.col("rows") >= min_rows).select(
        *traits, "rows", "fraud_rows", (F.col("fraud_rows") / F.col("rows")).alias("fraud_rate"), conditions.alias("conditions"))

    # All parts of a frequent rule are frequent, so each one is found.
    own, none = F.col("conditions"), F.array().cast("array<array<string>>")
    parts = F.concat(F.array(F.array().cast("array<string>")),
                     F.when(F.size(own) > 1, F.transform(own, lambda c: F.array(c))).otherwise(none),
                     F.when(F.size(own) > 2, F.transform(own, lambda c: F.array_remove(own, c))).otherwise(none))
    rates = found.select(F.col("conditions").alias("part"), F.col("fraud_rate").alias("part_rate"))
    highest = (found.where(F.size(own) > 0).select("conditions", F.explode(parts).alias("part")).join(rates, "part")
               .groupBy("conditions").agg(F.max("part_rate").alias("part_rate")))
    return found.join(highest, "conditions").where("fraud_rate > part_rate").select(*traits, "rows", "fraud_rows", "fraud_rate")
