"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write intermediate tables (merges, partitioned copies, stream sinks and
checkpoints) put them under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared storage on a cluster; only a local session may fall back
to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A local session with the settings the library is tested under."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without the setting gets a
    fresh temporary folder, which is then recorded in the session; a cluster session
    without it is an error, because executors cannot share a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage so that written "
            "tables and stream checkpoints survive the loss of an executor"
        )
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root, for one run of one job.

    Spark creates it when it first writes there; only a local session finds it made already.
    """
    base = work_root(spark)
    path = f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"
    if _is_local(spark) and ("://" not in path or path.startswith("file://")):
        os.makedirs(path.replace("file://", ""), exist_ok=True)
    return path


def table_path(root: str, name: str) -> str:
    """Location of a named parquet table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def session_from_environment(app: str = "tessera") -> SparkSession:
    """The session configured by spark-submit or the cluster, with UTC as session time."""
    spark = SparkSession.builder.appName(app).getOrCreate()
    if not spark.conf.get("spark.sql.session.timeZone", None):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
