"""Session settings and shared-storage helpers.

The jobs rely on adaptive query execution to size shuffles at run time and
to split skewed join partitions, and on a checkpoint folder on shared
storage to freeze range-partitioned data before global numbering.
"""

from __future__ import annotations

import atexit
import contextlib
import uuid

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  AQE coalesces small shuffle
# partitions and splits oversized ones in sort-merge joins; the session time
# zone is pinned so that date truncation never depends on the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def builder(master: str | None = None, app_name: str = "retailstar", **conf: str):
    """A ``SparkSession.Builder`` with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(key, value)
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, on storage that all machines share.

    The folder comes from ``spark.checkpoint.dir`` (or an explicit
    ``SparkContext.setCheckpointDir``).  Without either it is one below the
    warehouse folder, which a cluster must share in any case.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session checkpoints on the server, in the
        # folder its configuration names.
        return spark.conf.get("spark.checkpoint.dir", "")
    if not sc.getCheckpointDir():
        default = warehouse_path(spark, "_checkpoints")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", default))
    return sc.getCheckpointDir()


# Scratch folders of this process, each with the storage settings to reach it.
_scratch: list[tuple[str, object]] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder.

    What is written there is deleted when this process ends.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _scratch.append((path, spark.sparkContext._jsc.hadoopConfiguration()))
    return path


@atexit.register
def _delete_scratch() -> None:
    jvm = SparkContext._jvm
    for path, settings in _scratch if jvm else []:
        # Where the JVM has ended before Python, the folders stay.
        with contextlib.suppress(OSError, Py4JError):
            where = jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(settings).delete(where, True)


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, whatever store it is, and the path
    as that file system takes it."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def latest_complete(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The highest number among the folders in ``path`` (0 without any), and
    the folder with the highest number whose write has ended, or None."""
    files, folder = hadoop_path(spark, path)
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    numbers = sorted((n for n in names if n.isdigit()), key=int, reverse=True)
    done = (f"{path}/{n}" for n in numbers if files.exists(hadoop_path(spark, f"{path}/{n}/_SUCCESS")[1]))
    return int(numbers[0]) if numbers else 0, next(done, None)


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    """A path below the session's warehouse folder (``spark.sql.warehouse.dir``)."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return "/".join([base, *parts])


# Bytes of input files for one task of a sort over all rows.
PARTITION_BYTES = 64 << 20


def partitions_for(df: DataFrame, partition_bytes: int = PARTITION_BYTES) -> int:
    """How many partitions a sort of ``df`` needs: in proportion to the bytes
    of the tables it reads, and at least ``spark.sql.shuffle.partitions``."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plan = getattr(df, "_jdf", None)
    if plan is None:  # a remote session has no plan to ask
        return least
    leaves = plan.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    # Rows made in memory have no known size and report an enormous one.
    return max(least, -(-size // partition_bytes)) if size < 1 << 60 else least
