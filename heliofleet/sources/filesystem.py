"""File system utilities that use Spark's Hadoop configuration."""

import hashlib
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    filesystem, path = _resolve_path(spark, pattern)
    return bool(filesystem.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the path exists and is a file."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isFile()


def get_folder_size(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return a directory's file count and total size in bytes, or ``(0, 0)`` if it does not exist."""
    filesystem, path = _resolve_path(spark, location)
    if not filesystem.exists(path):
        return 0, 0
    summary = filesystem.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a hash of a table's file names and total size.

    Spark generates unique file names, so any write changes the hash, while copying the files preserves it.
    """
    files_df = spark.read.format("binaryFile").load(location, recursiveFileLookup=True)
    names = sorted(path.rpartition("/")[2] for path in files_df.inputFiles())
    return hashlib.sha256(
        json.dumps([names, get_folder_size(spark, location)[1]]).encode()
    ).hexdigest()


def write_record(spark: SparkSession, location: str, record: dict[str, Any]) -> None:
    """Write a small JSON record, overwriting any existing file."""
    filesystem, path = _resolve_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()


def read_record(spark: SparkSession, location: str) -> dict[str, Any] | None:
    """Read a JSON record, returning ``None`` if it is missing or only partially written."""
    filesystem, path = _resolve_path(spark, location)
    if not filesystem.exists(path):
        return None
    stream = filesystem.open(path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create an empty directory under ``parent``. Only that directory is deleted when the application exits."""
    location = f"{parent.rstrip('/')}/heliofleet-{uuid.uuid4().hex}"
    filesystem, path = _resolve_path(spark, location)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return location


def make_folder(spark: SparkSession, location: str) -> str:
    """Create the directory if it does not exist and return its fully qualified URI."""
    filesystem, path = _resolve_path(spark, location)
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toUri().toString()


def _resolve_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
