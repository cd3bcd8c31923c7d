"""Session helpers: the shared work folder and lineage cutting."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach, and leaving it unset is an error.  Only a
    local-mode session without the setting gets a fresh local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="agora-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the work root for one run's intermediate data."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise ``df`` in the shared work folder.

    Iterative jobs call this every few rounds so that plans stay small and a
    lost executor is recovered from the checkpoint, not from the whole lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to and read from a new Parquet folder under the work root.

    Unlike a checkpoint it is compressed and has a known size, so loops that
    join each round's table with the last one's keep sound estimates.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence test through the Hadoop file system of ``path`` (any scheme)."""
    p, fs = _fs_path(spark, path)
    return fs.exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it doesn't exist."""
    p, fs = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_once(df: DataFrame, target: str) -> bool:
    """Write ``df`` as the Parquet folder ``target`` unless it already exists.

    The rows are written to a fresh hidden folder beside ``target`` (names
    starting with ``_`` are skipped by Spark's readers) and published by one
    rename, so a folder at ``target`` is always complete: a retry after a
    failed or interrupted write starts a new hidden folder instead of adding
    to a partial one.  Returns whether this call published the folder.
    """
    spark = df.sparkSession
    dst, fs = _fs_path(spark, target.rstrip("/"))
    if fs.exists(dst):
        return False
    staging = f"{dst.getParent().toString()}/_staging/{dst.getName()}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    src, _ = _fs_path(spark, staging)
    if fs.exists(dst):
        return False
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {target}")
    return True
