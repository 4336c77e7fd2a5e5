"""Intermediate tables of a running job, in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder every executor can reach and read it back.

    This cuts the lineage: later steps restart from the files when executors
    are lost.  Files stay until the deployment clears its checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/riskframe-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, for jobs that hand its texts to Python.

    Texts may be long, so the session's Arrow batches are set to few rows.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
