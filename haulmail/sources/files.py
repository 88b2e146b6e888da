"""Utilities for listing and replacing directories on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_entry_names(
    spark: SparkSession, folder: str, must_exist: bool = False
) -> list[str]:
    """Return the sorted names of the files and directories directly under `folder`.

    A missing directory returns an empty list, or raises `FileNotFoundError` if `must_exist` is set.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        if must_exist:
            raise FileNotFoundError(folder)
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def create_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted on application exit. It must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def list_completed_outputs(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the subdirectories of `folder` that have a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/*/_SUCCESS"
    )
    return {
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or ()
    }


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def exceeds_split_size(spark: SparkSession, pattern: str) -> bool:
    """Return whether any matching file, or file in a matching directory, exceeds the split size."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return any(
        entry.isFile() and entry.getLen() > max_partition_bytes
        for glob_match in file_system.globStatus(hadoop_path) or ()
        for entry in file_system.listStatus(glob_match.getPath())
    )


def remove_part_files(spark: SparkSession, folder: str) -> None:
    """Delete the part files in `folder`, which the caller must have created during this run."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/part-*")
    for part_file in file_system.globStatus(pattern) or ():
        file_system.delete(part_file.getPath(), False)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to `path` if the block succeeds.

    Nothing is deleted. Any previous version is moved to a sibling ``_versions`` directory, which
    Spark readers ignore.
    """
    file_system, target = _resolve_hadoop_path(spark, path)
    target = file_system.makeQualified(target)
    version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    prefix = (
        f"{target.getParent().toString()}/_versions/{target.getName()}-{version_id}"
    )
    staging_path, backup_path = (
        _resolve_hadoop_path(spark, f"{prefix}-{suffix}")[1]
        for suffix in ("new", "replaced")
    )
    yield staging_path.toString()

    if file_system.exists(target) and not file_system.rename(target, backup_path):
        raise OSError(f"cannot set {path} aside; its new version is in {prefix}-new")
    if not file_system.rename(staging_path, target):
        raise OSError(f"cannot move {prefix}-new to {path}")
