"""Session helpers: building a session, locating tables and shared folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "etlkit",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are written for.

    Times are rendered in UTC, adaptive execution re-plans joins and
    coalesces partitions at run time, and skewed join partitions are split.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store intermediate or final tables without an explicit output
    folder write below it, so every executor (and a restarted job) sees them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; pass an explicit output folder "
                "or configure a shared checkpoint folder for the cluster")
        # A single-machine session has no shared storage to name; its own
        # scratch folder is visible to all of its tasks.
        path = tempfile.mkdtemp(prefix="etlkit-shared-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Output folder of a job: ``out_dir`` if given, else below the shared folder."""
    if out_dir:
        return out_dir
    return os.path.join(shared_dir(spark), "etlkit", job)


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh, uniquely named folder for one run of a job (streaming state, staging)."""
    return os.path.join(job_dir(spark, job, out_dir), f"run-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever storage ``path`` names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)
