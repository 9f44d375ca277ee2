"""Where jobs keep their working files: the cluster's shared checkpoint folder.

Jobs that need to cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``, which a cluster points at shared storage. A local session
without that setting (tests, a laptop) gets a fresh private folder so it can still
run; a cluster session without it is refused rather than writing to a machine-local
path that other executors cannot see.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"

# Lists of up to this many files are sent to every task.
SHORT_LIST = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="courtside-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the session's file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders under ``root`` whose write was committed (they hold ``_SUCCESS``)."""
    if not path_exists(spark, root):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [status.getPath().getName() for status in found if status.isDirectory()]
    return sorted(n for n in names if path_exists(spark, f"{root}/{n}/_SUCCESS"))


def short_list(files: DataFrame) -> DataFrame:
    """A list of files for a join. If it's short it goes to every task, and the rows joined with it need no exchange."""
    checkpoint_root(files.sparkSession)
    files = files.checkpoint()
    return F.broadcast(files) if files.count() <= SHORT_LIST else files
