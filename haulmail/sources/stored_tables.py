"""Versioned Parquet tables that incremental jobs write in batches.

Each batch writes a new version directory, which is committed once Spark adds a ``_SUCCESS``
marker. Batches are therefore atomic and idempotent. Versions are never overwritten. Each table
supports only one writer at a time.
"""

import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from haulmail.operators.joins import lookup_join
from haulmail.operators.ordering import last_per_key
from haulmail.sources import files
from haulmail.sources.schemas import empty_dataframe, parse_schema

# A version holds one batch's changes, all changes since an earlier version, or a full snapshot.
_CHANGES = "changes"
_SINCE = "since"
_SNAPSHOT = "snapshot"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d+)-({_CHANGES}|{_SINCE}\d+|{_SNAPSHOT})-([\w.+-]+)"
)
_NUM_BUCKETS = 1 << 16
_RANGES_PER_READ = 32


class _Version(NamedTuple):
    number: int
    kind: str
    batch: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.batch}"

    @property
    def first_covered(self) -> int:
        """The first version number covered. Earlier versions from that number on are superseded."""
        start_by_kind = {_CHANGES: self.number, _SNAPSHOT: 0}
        return (
            start_by_kind[self.kind]
            if self.kind in start_by_kind
            else int(self.kind.removeprefix(_SINCE))
        )


class _BatchedTable:
    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = parse_schema(schema)
        matches = filter(
            None,
            map(_FOLDER_NAME_PATTERN.fullmatch, files.list_entry_names(spark, folder)),
        )
        all_versions = sorted(
            _Version(int(match[1]), match[2], match[3]) for match in matches
        )
        committed_names = files.list_completed_outputs(spark, folder)
        self._next_number = all_versions[-1].number + 1 if all_versions else 0
        self._versions = [
            version for version in all_versions if version.name in committed_names
        ]
        self._written_here: list[_Version] = []

    @property
    def batches(self) -> list[str]:
        """The names of the committed batches, oldest first."""
        return list(dict.fromkeys(version.batch for version in self._versions))

    def _path(self, version: _Version) -> str:
        return f"{self.folder}/{version.name}"

    def _scan(self, versions: Sequence[_Version], schema: StructType) -> DataFrame:
        if not versions:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._path, versions))

    def _write(self, batch: str, kind: str, rows: DataFrame) -> None:
        version = _Version(self._next_number, kind, batch)
        if not _FOLDER_NAME_PATTERN.fullmatch(version.name):
            raise ValueError(
                f"a batch name takes letters, digits and '._+-' only: {batch!r}"
            )
        self._next_number += 1
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._path(version))
        self._versions.append(version)
        self._written_here.append(version)


class AppendOnlyTable(_BatchedTable):
    """An append-only table with the given schema, written to `folder` in named batches."""

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._scan(self._versions, self.schema)

    def append(self, batch: str, rows: DataFrame) -> None:
        """Append a batch of rows, unless the batch is already committed."""
        if batch not in self.batches:
            self._write(batch, _CHANGES, rows.select(*self.schema.names))


class KeyedTable(_BatchedTable):
    """A merge-on-read table with one current row per key, supporting batch upserts and deletes.

    Each batch stores only its changed rows, and reads return the latest row for each key. Rows are
    sorted by key bucket, so a small batch can skip most of a large table. When there are too many
    versions, the newest are compacted, and an older version is included only once later versions
    total half its size. A writer deletes the superseded files that it wrote itself; those left by
    earlier runs are listed by `superseded_folders`.

    Args:
        spark: The Spark session.
        folder: The table's root directory.
        schema: The table schema.
        keys: The primary key columns.
        bucket: An integer expression derived from the lookup keys. Defaults to a hash of the
            first key column.
        most_folders: Maximum number of version directories a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        bucket: Column | None = None,
        most_folders: int = 16,
    ) -> None:
        super().__init__(spark, folder, schema)
        self.keys = list(keys)
        self.most_folders = most_folders
        bucket = xxhash64(self.keys[0]) if bucket is None else bucket
        self._bucket = pmod(zeroifnull(bucket), _NUM_BUCKETS).cast("int")
        metadata_schema = parse_schema("_bucket int, _version bigint, _gone boolean")
        self._stored = StructType([*self.schema, *metadata_schema])

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to `matching` on its key columns."""
        live_versions = self._live_versions()
        rows = self._scan(live_versions, self._stored)
        if live_versions and matching is not None:
            join_keys = [key for key in self.keys if key in matching.columns]
            rows = rows.where(self._near(matching))
            rows = lookup_join(
                rows, matching.select(*join_keys).distinct(), join_keys, "semi"
            )
        if len(live_versions) > 1:
            rows = last_per_key(rows, self.keys, ["_version"])
        return self._present(rows)

    def written_by(self, batch: str) -> DataFrame:
        """Return the rows inserted or updated by `batch`, which must be the latest batch."""
        version = next(version for version in self._versions if version.batch == batch)
        return self._present(self._scan([version], self._stored))

    def upsert(
        self, batch: str, rows: DataFrame, delete_where: Column | bool = False
    ) -> None:
        """Upsert a batch with at most one row per key, unless it is already committed.

        Rows matching `delete_where` delete their key; all others are inserted or updated.
        """
        self._apply(batch, _CHANGES, rows, delete_where)
        if len(self._live_versions()) > self.most_folders:
            self._merge_newest(batch)

    def replace(self, batch: str, rows: DataFrame) -> None:
        """Replace the table contents with `rows`, unless the batch is already committed."""
        self._apply(batch, _SNAPSHOT, rows, False)

    def superseded_folders(self) -> list[str]:
        """Return the directories whose part files readers and resumed jobs no longer need."""
        latest = self.batches[-1:]
        return [
            self._path(version)
            for version in self._superseded()
            if version.batch not in latest
        ]

    def _apply(
        self, batch: str, kind: str, rows: DataFrame, is_deleted: Column | bool
    ) -> None:
        if batch in self.batches:
            return
        # Cleanup is deferred until now to give reads started before the last batch time to finish.
        # The emptied directories remain as commit records for their batches.
        for version in set(self._superseded()) & set(self._written_here):
            files.remove_part_files(self.spark, self._path(version))
            self._written_here.remove(version)
        metadata_columns = (
            self._bucket,
            lit(self._next_number).cast("bigint"),
            lit(is_deleted),
        )
        rows_with_metadata = rows.select(*self.schema.names, *metadata_columns).toDF(
            *self._stored.names
        )
        self._write(batch, kind, rows_with_metadata.sortWithinPartitions("_bucket"))

    def _merge_newest(self, batch: str) -> None:
        live_versions = self._live_versions()
        sizes = [
            files.size_in_bytes(self.spark, self._path(version))
            for version in live_versions
        ]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        )
        start = next(eligible_indices, len(live_versions) - 2)
        rows = last_per_key(
            self._scan(live_versions[start:], self._stored), self.keys, ["_version"]
        )
        kind = f"{_SINCE}{live_versions[start].first_covered}"
        if start == 0:
            kind = _SNAPSHOT
            rows = rows.where("_gone IS NOT TRUE")
        self._write(batch, kind, rows.orderBy("_bucket", *self.keys))

    def _live_versions(self) -> list[_Version]:
        live_versions: list[_Version] = []
        for version in reversed(self._versions):
            if not live_versions or version.number < live_versions[-1].first_covered:
                live_versions.append(version)
        return live_versions[::-1]

    def _superseded(self) -> list[_Version]:
        live_versions = set(self._live_versions())
        return [version for version in self._versions if version not in live_versions]

    def _near(self, matching: DataFrame) -> str:
        """Build a filter on a few bucket ranges covering `matching`, for Parquet data skipping."""
        distinct_buckets = matching.select(self._bucket).distinct().toArrow()
        buckets = sorted(distinct_buckets.column(0).to_pylist())
        gaps_by_size_desc = sorted(pairwise(buckets), key=lambda gap: gap[0] - gap[1])
        gaps = sorted(gaps_by_size_desc[: _RANGES_PER_READ - 1])
        bounds = [
            *buckets[:1],
            *(bound for gap in gaps for bound in gap),
            *buckets[-1:],
        ]
        range_predicates = map(
            "_bucket >= {} AND _bucket <= {}".format, bounds[::2], bounds[1::2]
        )
        return " OR ".join(["_bucket IS NULL", *range_predicates])

    def _present(self, rows: DataFrame) -> DataFrame:
        return rows.where("_gone IS NOT TRUE").select(*self.schema.names)
