"""Where jobs keep what they write: result tables, checkpoints, archives.

Everything goes under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting (or set with ``SparkContext.setCheckpointDir``),
in a fresh folder per run so that runs never overwrite each other.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    A local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, since executors cannot share local disk.
    """
    context = _context(spark)
    root = context.getCheckpointDir() if context else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context and context.master.startswith("local"):
        # A single-machine session may keep its work in a local folder.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder every "
            "executor can reach."
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/meterline/{job}-{uuid.uuid4().hex[:12]}"


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def default_parallelism(spark: SparkSession) -> int:
    """Cores the application has, or the shuffle partition setting without a context."""
    context = _context(spark)
    if context is not None:
        return context.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on whatever file system it names."""
    context = _context(spark)
    if context is None:
        return os.path.isdir(path)
    jvm = context._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create ``path`` if it is missing, so a stream can start reading it before it fills."""
    context = _context(spark)
    if context is None:
        os.makedirs(path, exist_ok=True)
        return
    jvm = context._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def list_in_few_tasks(spark: SparkSession) -> None:
    """From now on, list files with a few tasks per core, unless the session has its own setting.

    By default Spark starts a task for every folder or file, up to 10,000. In an archive with
    thousands of hours, that takes longer than reading them. The setting stays, since a stream lists
    its files in each micro-batch; it changes no result.
    """
    if spark.conf.get(_LISTING_TASKS, None) in (None, _DEFAULT_LISTING_TASKS):
        spark.conf.set(_LISTING_TASKS, str(4 * default_parallelism(spark)))


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_DEFAULT_LISTING_TASKS = "10000"


def make_local_folders(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    """Create the folders ``names`` below ``root`` if that is on a local file system.

    Hadoop starts a process for each folder that it makes there, and a job that commits makes its
    folders one after the other. With thousands of them, that takes longer than the job.
    """
    context = _context(spark)
    if context is not None:
        hadoop_path = context._jvm.org.apache.hadoop.fs.Path(root)
        if hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()).getUri().getScheme() != "file":
            return
        root = hadoop_path.toUri().getPath()
    for name in names:
        os.makedirs(f"{root}/{name}", exist_ok=True)
