"""Stored intermediate tables in the shared work folder.

Each write goes to a new run folder, ``<table>/run-<time>-<id>/``, and a reader
always takes the newest run that finished (it has Spark's ``_SUCCESS``
marker).  So a re-run replaces what readers see, never appends to it, a
half-written run is never read, and two jobs writing at once cannot corrupt
each other.  Nothing is deleted: retention of old runs is left to the
deployment's housekeeping.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import work_path
from riskframe.sources.tables import StoredTableMissingError


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """Size and modification time of input tables, to tell stale stored tables apart."""
    parts = []
    for path in paths:
        jvm, fs = _fs(spark, path)
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        if fs.exists(hpath):
            summary = fs.getContentSummary(hpath)
            status = fs.getFileStatus(hpath)
            parts.append(f"{summary.getLength()}.{status.getModificationTime()}")
        else:
            parts.append("absent")
    return "_".join(parts)


class TableStore:
    """Named tables derived from one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, namespace: str = ""):
        self.spark = spark
        self.data_dir = data_dir
        self.root = work_path(spark, data_dir, *([namespace] if namespace else []))

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def latest(self, name: str, markers: tuple[str, ...] = ("_SUCCESS",)) -> str | None:
        """Path of the newest finished run of ``name`` (all ``markers`` present), or None."""
        base = self.location(name)
        jvm, fs = _fs(self.spark, base)
        hbase = jvm.org.apache.hadoop.fs.Path(base)
        if not fs.exists(hbase):
            return None
        runs = sorted((s.getPath().toString() for s in fs.listStatus(hbase)
                       if s.isDirectory() and s.getPath().getName().startswith("run-")),
                      reverse=True)
        for run in runs:
            if all(fs.exists(jvm.org.apache.hadoop.fs.Path(f"{run}/{m}")) for m in markers):
                return run
        return None

    def finished_runs(self, name: str) -> list[str]:
        """Paths of every finished run of ``name``, oldest first."""
        base = self.location(name)
        jvm, fs = _fs(self.spark, base)
        hbase = jvm.org.apache.hadoop.fs.Path(base)
        if not fs.exists(hbase):
            return []
        runs = sorted(s.getPath().toString() for s in fs.listStatus(hbase)
                      if s.isDirectory() and s.getPath().getName().startswith("run-"))
        return [r for r in runs if fs.exists(jvm.org.apache.hadoop.fs.Path(r + "/_SUCCESS"))]

    def read_all(self, name: str, schema) -> DataFrame:
        """Every finished run of an append-only table, as one table (empty if none)."""
        runs = self.finished_runs(name)
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*runs)

    def new_run(self, name: str) -> str:
        """A fresh run folder path for ``name`` (nothing is written yet)."""
        return f"{self.location(name)}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Store ``df`` as the newest run of ``name``; returns its path."""
        path = self.new_run(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self, name: str) -> DataFrame:
        """The newest stored run of ``name``; fails clearly if none was written."""
        path = self.latest(name)
        if path is None:
            raise StoredTableMissingError(
                f"table {name!r} was never stored under {self.location(name)}; "
                "run the job that writes it first")
        return self.spark.read.parquet(path)

    def get_or_build(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read ``name`` if a finished run exists, else build, store and read it."""
        if self.latest(name) is None:
            self.write(name, build())
        return self.read(name)
