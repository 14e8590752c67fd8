"""Session settings and the shared working folder.

Jobs that write intermediate or demonstration outputs put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never in a
machine-local temporary folder, so that any executor can read what another
wrote and a lost executor does not lose the data.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans shuffles at run
# time, splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Keeps large streaming state (seen ids, running counts) off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Spark numbers part files with five digits; with more tasks than that, the order
# of their names would no longer be that of their rows.
MAX_TASKS = 99_999


def build_session(master: str | None = None, app_name: str = "tallyloom", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session.  When it is unset and Spark runs in local mode
    (tests, a laptop) a private folder is created and registered; on a
    cluster an unset folder is an error, because a machine-local path would
    not be visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can read and write (for example on HDFS or object storage)"
        )
    folder = tempfile.mkdtemp(prefix="tallyloom-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def default_tasks(spark: SparkSession) -> int:
    """Tasks for a layout whose output count is free: one per core of the
    cluster, so every core sorts and writes one ordered run."""
    return max(1, spark.sparkContext.defaultParallelism)


def estimated_bytes(df: DataFrame) -> int:
    """Spark's estimate of the size of ``df``; good for scans and projections of
    them, not for joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def tasks_for(df: DataFrame, task_bytes: int = 256 << 20) -> int:
    """Tasks to sort and write a scan with: one per core, and more where each
    would get over ``task_bytes``."""
    return min(MAX_TASKS, max(default_tasks(df.sparkSession), -(-estimated_bytes(df) // task_bytes)))


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/tallyloom/{label}-{uuid.uuid4().hex}"
