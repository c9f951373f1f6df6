"""Where jobs write: a fresh folder under the session's shared checkpoint folder.

Jobs that write tables, checkpoints or reports put them under
``spark.checkpoint.dir`` (a folder every executor can reach). Each run takes a
new, uniquely named sub-folder, so runs never overwrite each other and nothing
outside the run's own folder is ever removed. Only a local-mode session without
that setting gets a private temporary folder, since all its tasks share one disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting is given one fresh temporary folder
    per application (also made its checkpoint folder); on a cluster the setting
    is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    if sc.applicationId in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[sc.applicationId]
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="voxtally-")
    sc.setCheckpointDir(root)
    _LOCAL_ROOTS[sc.applicationId] = root
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/voxtally/{job}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving ``path`` and the path object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def create_marker(spark: SparkSession, path: str, text: str = "") -> bool:
    """Atomically create a small marker file; False when it already exists."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        return False
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this run created itself (never a caller's path)."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


_INTERMEDIATES: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes within this block as soon as it ends.

    For a job of several steps, where what one step needed would otherwise fill the disk
    until the application ends. Write the step's result with ``keep=True``.
    """
    folders: list[str] = []
    token = _INTERMEDIATES.set(folders)
    try:
        yield
    finally:
        _INTERMEDIATES.reset(token)
        for folder in folders:
            remove_own_dir(spark, folder)


def materialize(df, name: str, keep: bool = False):
    """Write ``df`` once as Parquet in a new run folder and return the table read back.

    This cuts the lineage like a checkpoint, but computes ``df`` a single time
    (a reliable checkpoint of an unpersisted frame computes it twice), and a lost
    executor then costs a re-read, not a recomputation of everything before it. The
    run's folder goes when the application ends, or with :func:`intermediates_removed`.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, name)
    path = f"{folder}/data"
    fs, jfolder = hadoop_fs(spark, folder)
    fs.mkdirs(jfolder)
    fs.deleteOnExit(jfolder)
    if not keep and (folders := _INTERMEDIATES.get()) is not None:
        folders.append(folder)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
