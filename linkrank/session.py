"""Session helpers: the shared checkpoint folder and scratch output paths."""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one if needed.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that
    setting always wins.  Only a local-mode session without it gets a fresh
    folder of its own, because on a cluster a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so iterative jobs can cut their lineage")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the checkpoint folder for job outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/linkrank-{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a stage's rows to the shared folder and read them back.

    Later steps then start from files that outlive any executor, and Spark
    knows their size when it plans joins.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()``, with the checkpoint folder set first if need be."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to co-partition iterations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose Spark output was committed, by its ``_SUCCESS`` file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().getParent().toString() for status in found or []]


def rename_part_files(spark: SparkSession, path: str, partition: str) -> None:
    """Name the only data file of every ``<path>/<partition>=<value>/`` folder after that value.

    A name with a slash or colon, which Hadoop takes in no file name, stays escaped as in the folder's name.  Files that
    have been renamed are left alone, so a stopped call can be repeated.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in files.globStatus(hadoop.Path(root, f"{partition}=*/part-*")) or []:
        part = status.getPath()
        escaped = part.getParent().getName().split("=", 1)[1]
        name = unquote(escaped)
        name = escaped if set(name) & set("/:") else name
        if name.startswith(("_", ".")):
            raise ValueError(f"Spark would not read a text file named {name!r}")
        if part.getName() != name and not files.rename(part, hadoop.Path(part.getParent(), name)):
            raise OSError(f"cannot rename {part.toString()} to {name!r}")
