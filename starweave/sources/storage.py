"""Shared storage utilities: checkpoint directory management and file system helpers.

All paths go through the Hadoop FileSystem API, so they may be local, HDFS or object storage.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections import defaultdict

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset and get a temporary folder instead.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="starweave-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Generate a path in the shared directory that is unique across runs."""
    return f"{get_shared_folder(spark)}/starweave-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss.

    Partitioning and row order within partitions are preserved.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class CheckpointManager:
    """Manages versioned checkpoints of named tables. Only deletes checkpoints it created."""

    def __init__(self) -> None:
        self._made: dict[str, list[tuple[SparkSession, str]]] = defaultdict(list)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Checkpoint a new version of the table, retaining only the latest two versions.

        Size statistics are stripped from the result. A checkpoint normally propagates them, and
        each join multiplies the estimates of its inputs, so in an iterative job the planner would
        soon be working with million-digit numbers.
        """
        spark = rows.sparkSession
        scan = materialize(rows)._jdf.queryExecution().logical()
        self._made[name].append((spark, scan.rdd().getCheckpointFile().get()))
        self._trim(name, 2)
        scan_args = (
            scan.output(),
            scan.rdd(),
            scan.outputPartitioning(),
            scan.outputOrdering(),
        )
        scala_none = spark._jvm.scala.Option.empty()
        scan_without_stats = scan.copy(
            *scan_args, False, scala_none, spark._jsparkSession, scala_none, scala_none
        )
        return dataframe_from_plan(spark, scan_without_stats.newInstance())

    def close(self) -> None:
        """Delete all checkpoints created by this manager."""
        for name in self._made:
            self._trim(name, 0)

    def _trim(self, name: str, max_versions: int) -> None:
        while len(self._made[name]) > max_versions:
            fs, hadoop_path = _get_fs_and_path(*self._made[name].pop(0))
            fs.delete(hadoop_path, True)


def dataframe_from_plan(spark: SparkSession, plan: JavaObject) -> DataFrame:
    """Create a DataFrame from a JVM logical plan."""
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_cls.ofRows(spark._jsparkSession, plan), spark)


class ScratchDir:
    """A private scratch directory in shared storage. Only deletes paths it allocated."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = make_unique_path(spark, "scratch")
        self._issued: set[str] = set()

    def new_path(self) -> str:
        """Allocate a unique path for one table."""
        path = f"{self._root}/{uuid.uuid4().hex}"
        self._issued.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete the table at a path allocated by `new_path`. The path can then be reused."""
        if path not in self._issued:
            raise KeyError(path)
        self._delete(path)

    def close(self) -> None:
        """Recursively delete the scratch directory."""
        self._issued.clear()
        self._delete(self._root)

    def _delete(self, path: str) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with the scheme and host that non-Spark clients require."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file. Return False if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if `target` already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing to a temporary path and renaming it."""
    tmp_path = f"{path}.{uuid.uuid4().hex}"
    _write_text(spark, tmp_path, text, overwrite=False)
    rename(spark, tmp_path, path)


def write_hint(spark: SparkSession, path: str, number: int) -> None:
    """Write an integer to a hint file, overwriting it. Hints are only an optimization."""
    _write_text(spark, path, str(number), overwrite=True)


def read_hint(spark: SparkSession, path: str) -> int | None:
    """Return the integer saved by `write_hint`, or None if it is missing or still being written."""
    try:
        return int(read_text(spark, path)) if exists(spark, path) else None
    except (ValueError, Py4JJavaError):
        return None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by `write_text_atomic`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str, overwrite: bool) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
