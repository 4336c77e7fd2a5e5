"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and
# splitting of skewed join partitions), zone-less session time, and streaming
# state on disk, as it may outgrow an executor's memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "riskframe",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment to a folder every executor
    can reach.  Only when it is unset (a local session, as in tests) do we pick
    a fresh local folder and register it with the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="riskframe-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_tag(spark: SparkSession, data_dir: str) -> str:
    """A short stable name for an input folder, used to keep stored tables apart."""
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    digest = hashlib.sha1(store.makeQualified(path).toString().encode()).hexdigest()[:10]
    return f"{base}-{digest}"


# Version of the stored-table layout; a new version starts from empty tables.
LAYOUT_VERSION = "layout-6"


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path under the shared work folder for tables derived from ``data_dir``.

    The session setting ``riskframe.work.namespace`` (default 'shared') keeps
    independent runs, such as timing runs, from reusing each other's tables.
    """
    namespace = spark.conf.get("riskframe.work.namespace", "") or "shared"
    return "/".join([checkpoint_root(spark), "riskframe", LAYOUT_VERSION, namespace,
                     dataset_tag(spark, data_dir), *parts])
