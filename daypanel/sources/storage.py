"""Shared storage helpers for scratch tables that survive executor loss and for small control files.

Paths are resolved through the Hadoop FileSystem API, so any store the cluster can access works.
"""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from threading import Lock
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from daypanel.errors import SettingsError

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"

# Maximum open output files per task. Beyond this limit, Spark sorts only the remaining rows.
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 32


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which may be a glob, matches any file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, for readers unaware of the default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of the file at ``path``, or the total size of all files under it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = True
) -> None:
    """Write a small file. Raises if the file exists and ``overwrite`` is false."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: Any, overwrite: bool = True
) -> None:
    """Write a small JSON file. Raises if the file exists and ``overwrite`` is false."""
    content = json.dumps(
        document, indent=2, ensure_ascii=False, allow_nan=False, default=str
    )
    write_bytes(spark, path, content.encode(), overwrite)


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Read a small file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file, or return None if it is missing or invalid (e.g. truncated)."""
    try:
        return json.loads(read_bytes(spark, path) or b"null")
    except ValueError:
        return None


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or modified.

    Only paths, sizes and modification times are hashed. File contents are never read.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    n_files, digest = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="daypanel-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory.

    Paths are grouped by application ID so that old ones can be expired.
    """
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark).rstrip('/')}/daypanel-{app_id}/{prefix}-{uuid4().hex}"


class ScratchDirectory:
    """A uniquely named directory owned by this object. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self._spark = spark
        self.name = uuid4().hex
        self.path = f"{parent_dir}/{self.name}"

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory under the checkpoint directory and delete it on exit."""
    scratch_dir = ScratchDirectory(spark, get_checkpoint_dir(spark))
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


class _ConcurrentWriters:
    """Enables concurrent output file writers, so tasks need not sort rows by partition first.

    Spark reads the session config both when planning and when executing a write, so it is unset
    only after the last concurrent write finishes. A value set by the user is left unchanged.
    """

    def __init__(self) -> None:
        self._lock = Lock()
        self._n_running = 0
        self._changed: list[SparkSession] = []

    @contextmanager
    def __call__(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if spark.conf.get(_MAX_WRITERS_CONF, None) is None:
                spark.conf.set(_MAX_WRITERS_CONF, _MAX_CONCURRENT_WRITERS)
                self._changed.append(spark)
            self._n_running += 1
        try:
            yield
        finally:
            with self._lock:
                self._n_running -= 1
                while self._changed and not self._n_running:
                    self._changed.pop().conf.unset(_MAX_WRITERS_CONF)


concurrent_writers = _ConcurrentWriters()


def save_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with concurrent_writers(df.sparkSession) if partition_by else nullcontext():
        writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(
    df: DataFrame, directory: str | None = None, compression: str | None = None
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to Parquet on shared storage."""
    spark = df.sparkSession
    path = (
        f"{directory}/{uuid4().hex}" if directory else new_scratch_path(spark, "table")
    )
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserves partitioning and row order within partitions."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
