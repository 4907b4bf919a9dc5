"""Session-level helpers: table loading and the shared work folder.

Jobs that stage data (exports, incremental targets, lineage cuts) write under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be visible to
every executor (HDFS, S3, a shared mount), so a machine-local temporary folder is only
used when the session runs in local mode and no checkpoint folder has been set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Location of the Parquet table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged data, taken from ``spark.checkpoint.dir``.

    When it is unset and the session is local, a fresh local folder is created and
    registered as the checkpoint folder; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            # Make DataFrame.checkpoint() use the configured folder too.
            sc.setCheckpointDir(configured)
            current = sc.getCheckpointDir() or configured
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="loomwork-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the work folder, for one run of one job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: later steps start from
    files that outlive any executor, and each row is computed once."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"folder"`` or ``"file"`` for an existing path in any store Spark reads, else None."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(place):
        return None
    return "folder" if store.getFileStatus(place).isDirectory() else "file"
