"""Session helpers: building a local session, and finding shared folders for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (timestamps are zone-less), adaptive query
# execution for runtime coalescing, broadcast conversion and skew-join splitting. Recording the
# Python call site of every expression doubles the time to build a plan, so it is off.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[8]", partitions: int = 8, app: str = "quietude",
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect; used by tests and local runs."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (spark.checkpoint.dir).

    On a cluster the folder must be configured, because lineage is cut by writing to it
    and every executor must see it. Only a local session without the setting gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quietude-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for job outputs, inside the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/outputs/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Python stages (mapInPandas, pandas UDFs) pickle functions by module reference, so
    the workers must import the package. An installed package needs nothing; otherwise
    a zip of the package is added to the context like a --py-files entry.
    """
    import shutil

    sc = spark.sparkContext
    key = sc.applicationId
    with _SHIPPING:  # jobs that run side by side must not add it twice
        if key in _SHIPPED:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="quietude-pkg-")
        archive = shutil.make_archive(os.path.join(staging, "quietude"), "zip",
                                      root_dir=os.path.dirname(package_dir), base_dir="quietude")
        sc.addPyFile(archive)
        _SHIPPED.add(key)
