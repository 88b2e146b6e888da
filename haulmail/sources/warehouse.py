"""Storage-independent access to the broker's source tables."""

import copy
from abc import ABC, abstractmethod
from collections.abc import Hashable
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulmail.sources.files import escape_glob, is_file
from haulmail.sources.schemas import SCHEMAS, check_schema


class Warehouse(ABC):
    """Base class for reading source tables by name with their declared schemas.

    Jobs that use the same warehouse share intermediate results, so multiple reports scan the
    emails only once. Open a new warehouse to pick up changes to the source data.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.shared: dict[Hashable, Any] = {}
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._declared(name)
        return self._tables[name]

    def reopened(self) -> Self:
        """Return a copy that reads the current data and has no cached intermediate results."""
        warehouse = copy.copy(self)
        Warehouse.__init__(warehouse, self.spark)
        return warehouse

    def check(self, name: str) -> None:
        """Raise `SchemaMismatchError` unless the table has its declared columns and types."""
        check_schema(self._stored(name), name)

    @abstractmethod
    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame over the files added to the table."""

    @abstractmethod
    def _stored(self, name: str) -> DataFrame:
        """Read the table with its stored schema."""

    @abstractmethod
    def _declared(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""


class FolderWarehouse(Warehouse):
    """A warehouse backed by Parquet files or directories at ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        path = self._path(name)
        if is_file(self.spark, path):
            # File streams accept only directories and globs, so match a single file with a glob.
            path = f"{escape_glob(self.folder)}/{{{name}.parquet}}"
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return reader.schema(SCHEMAS[name]).parquet(path)

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def _declared(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


class CatalogWarehouse(Warehouse):
    """A warehouse backed by ``<namespace>.<name>`` tables in any Spark catalog, including JDBC."""

    def __init__(self, spark: SparkSession, namespace: str) -> None:
        super().__init__(spark)
        self.namespace = namespace

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return reader.table(f"{self.namespace}.{name}").select(*self[name].columns)

    def _stored(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")

    def _declared(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(f"{self.namespace}.{name}")
        self.check(name)
        return self._stored(name).select(*StructType.fromDDL(SCHEMAS[name]).names)


# Job input: a directory of Parquet tables, or a warehouse shared by several jobs.
Source = str | Warehouse


def open_source(spark: SparkSession, source: Source) -> Warehouse:
    """Resolve a job's `source` argument to a warehouse."""
    return (
        source if isinstance(source, Warehouse) else FolderWarehouse(spark, str(source))
    )
