"""Session set-up and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", app: str = "paramjoin") -> SparkSession:
    """A local session with AQE on and the web UI off, for tests and benches."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            try:
                root = spark.conf.get("spark.checkpoint.dir")
            except Exception:
                root = None
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a shared folder")
            root = tempfile.mkdtemp(prefix="paramjoin-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/jobs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` written under the checkpoint root and read back.

    Loops use this rather than ``checkpoint()``, which keeps Spark's estimate of
    the size: estimates of joins multiply from step to step until they no longer
    fit in memory. A written table has its true size.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
