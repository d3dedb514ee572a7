"""Session-level locations shared by batch and streaming jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The folder the session names in ``spark.checkpoint.dir``, which the driver and all executors share.

    Where a session in local mode leaves it unset, it gets a new folder of its
    own. On a cluster that would not be shared, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="rivulet-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the path's Hadoop file system (works for any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the session's checkpoint folder and continue from it.

    Used where a plan reads the same expensive input along two branches (for
    example decoded JSON feeding both a per-block summary and a per-row
    window): the input is computed once, and the lineage is cut so a lost
    executor re-reads the written table instead of re-parsing the source.
    Parquet keeps the copy columnar and compressed, and its reader is
    vectorized. The copy is deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    copy = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    copy.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(copy)
    return spark.read.schema(df.schema).parquet(path)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder that the driver imports it from.

    Needed where the driver found it through ``sys.path`` alone; a package that
    is installed on all machines is found anyway.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
