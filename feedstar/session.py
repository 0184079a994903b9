"""Session helpers: a local session for development and the shared work folder.

On a cluster the session comes from the platform and ``spark.checkpoint.dir``
names a shared folder (HDFS, S3, ...) that every executor can reach.  Jobs put
checkpoints, written intermediate tables and default warehouse roots under it.
Only when the setting is missing (local development, tests) do we create a
private folder and set it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Where a bare local session keeps the folder made for it.
FALLBACK_CONF = "feedstar.work.dir"


def local_session(app_name: str = "feedstar", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared work folder, taken from ``spark.checkpoint.dir``.

    When the setting is missing (a bare local session) a private folder is
    created and registered as the SparkContext checkpoint directory, so that
    ``DataFrame.checkpoint()`` and the jobs below have somewhere to write.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(FALLBACK_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="feedstar-work-")
        spark.conf.set(FALLBACK_CONF, root)
    root = root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/spark-checkpoints")
    return root + "/feedstar"


def new_work_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder path under the shared work folder."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"
