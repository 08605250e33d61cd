"""Session helpers: the shared work folder, materialised intermediates and
small, bounded checks run on the driver."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target

from pyspark.sql import DataFrame, SparkSession

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables (logs, new table versions, materialised
    intermediates) below it, so executors on any host can read them back.  When
    a local session has no checkpoint folder, one is created and registered, so
    later calls in the same session reuse it; on a cluster that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="millrace-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/millrace/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it
    back, cutting its lineage.

    Used where one expensive result feeds several outputs, so a lost
    executor costs a re-read rather than a recomputation of a wide shuffle.
    Unlike ``DataFrame.checkpoint``, the plan runs once and the copy is
    columnar, so later readers prune columns and push filters into it.
    """
    path = run_folder(df.sparkSession, label)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``materialize`` returned in this process.

    For large intermediates whose readers have all been written themselves, so
    that a job of many steps needs no disk for finished ones.
    """
    for table in tables:
        path = _written.pop(table)
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def run_together(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Start independent Spark actions at once, so that small ones do not wait for
    each other's last task; the first error is raised when all have ended."""
    with ThreadPoolExecutor(len(actions)) as pool:
        list(pool.map(inheritable_thread_target(spark)(lambda action: action()), actions))


def at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows.

    Scans at most ``max_rows + 1`` rows, so it is a cheap guard before a
    broadcast or a driver-side collect of a specification table.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def ship_with_tasks(module_name: str) -> None:
    """Send ``module_name``'s functions to Python workers by value.

    Modules whose functions run inside ``mapInPandas``/``applyInPandas``
    call this, so tasks work even where the package is not installed on the
    executors (on a cluster, shipping the package with ``--py-files`` does
    the same).
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
