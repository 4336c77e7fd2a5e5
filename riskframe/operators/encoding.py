"""Dense global ranks without a single-task sort.

A global ``row_number`` over an unpartitioned window runs in one task.  We
rank in two levels instead: the distinct values are range-partitioned (Spark
samples the boundaries), each partition is ranked locally, and each partition
adds the count of all values in partitions before it (a table with one row per
partition, broadcast).  The range-partitioned table is checkpointed to the
shared checkpoint folder first, so both uses see the same partitioning even if
an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_distinct(df: DataFrame, col: str, out: str, partitions: int | None = None) -> DataFrame:
    """One row per distinct non-null ``col`` with its 0-based rank in sorted order.

    Strings sort by code point (Spark compares UTF-8 bytes).  Ranks run from
    0 to n - 1 with no gaps.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    staged = (values.repartitionByRange(partitions, F.col(col))
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = staged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(col)) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .select(col, (F.col("_offset") + F.col("_local")).cast("long").alias(out)))
