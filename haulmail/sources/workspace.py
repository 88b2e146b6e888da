"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from haulmail.sources.files import create_temporary_folder, remove_part_files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Each application's scratch directory, keyed by application ID and shared directory.
_run_folders: dict[tuple[str, str], str] = {}
# Table paths recorded by `materialize` for this thread's innermost `ScratchTables` block.
_tracked_tables: ContextVar[list[str] | None] = ContextVar("noted_tables", default=None)


class ScratchTables:
    """Context manager that tracks the tables written by `materialize` in the current thread.

    The tables remain readable after the block exits. A long-running job can call `remove` after
    writing its output to free their storage before the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: list[str] = []

    def __enter__(self) -> Self:
        self._outer = _tracked_tables.set(self._paths)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _tracked_tables.reset(self._outer)

    def remove(self) -> None:
        """Delete the tracked tables' data. DataFrames that read them can no longer be computed."""
        while self._paths:
            remove_part_files(self._spark, self._paths.pop())


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session in a single process may leave it unset, and then uses the temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{Path(tempfile.gettempdir()).resolve()}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path ending in `name`, in a shared directory deleted on application exit."""
    shared_dir = shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_dir)
    if run_key not in _run_folders:
        run_dir = f"{shared_dir.rstrip('/')}/haulmail-{uuid.uuid4().hex}"
        create_temporary_folder(spark, run_dir)
        _run_folders[run_key] = run_dir
    return f"{_run_folders[run_key]}/{uuid.uuid4().hex[:12]}-{name}"


def materialize(rows: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back to truncate the lineage.

    Use this when several branches read an expensive result. Unlike a cache, the table survives
    executor loss, allows column pruning in each branch, and gives the planner accurate size
    statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    # These tables are short-lived and mostly hold IDs, so dictionary encoding only adds overhead.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression=compression
    )
    if (tracked_paths := _tracked_tables.get()) is not None:
        tracked_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
