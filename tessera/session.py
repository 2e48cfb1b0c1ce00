"""Where jobs keep intermediate files, and how they load input tables.

Jobs that write (sinks, catalog tables, checkpoints, stream state) need a folder every executor can reach.
That folder is the one named by ``spark.checkpoint.dir``. Only a local-mode session without that setting
gets a private temporary folder, so tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate data, with its scheme.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on the context). A local-mode session
    without one gets a fresh temporary folder, which is then also used for ``DataFrame.checkpoint``. A cluster
    session without one is an error: a machine-local folder is not visible to the executors.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_CONF} to a folder shared by all executors before running these jobs"
            )
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set(_CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return full_path(spark, root.rstrip("/"))


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The path and its file system as the cluster sees them."""
    context = spark.sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(context._jsc.hadoopConfiguration())


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme: one without is on the cluster's default file system, for workers too."""
    found, files = _hadoop_path(spark, path)
    return files.makeQualified(found).toString()


def file_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path`` on any file system that Spark can read."""
    found, files = _hadoop_path(spark, path)
    return files.exists(found)


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared folder, unique to this call."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A fresh identifier for catalog tables and views, unique to this call."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
