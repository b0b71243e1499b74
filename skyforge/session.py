"""Session helpers: a local session for development, and the shared work folder.

Jobs that persist tables (snapshots, watermarks, stream checkpoints) write under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be shared storage
(HDFS, S3, ...). Only a local-mode session without that setting gets a fresh folder under the
machine's temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "skyforge") -> SparkSession:
    """A local session with the settings this library is developed against."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for a local session without it."""
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        spark.conf.set(CHECKPOINT_CONF, current)
        return current
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage so that checkpoints and "
            "tables survive the loss of an executor"
        )
    folder = tempfile.mkdtemp(prefix="skyforge-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def new_work_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh, unique folder for one job's tables, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df, label: str = "stage"):
    """Write ``df`` once as a Parquet table under the shared checkpoint folder and return
    (a DataFrame reading it back, its row count). This cuts lineage like ``checkpoint()`` but
    computes the input only once, and the count comes from the same pass."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    spark = df.sparkSession
    path = new_work_root(spark, label)
    counted = Observation(f"{label}_{uuid.uuid4().hex[:8]}")
    df.observe(counted, F.count(F.lit(1)).alias("n")).write.parquet(path)
    return spark.read.parquet(path), counted.get["n"]
