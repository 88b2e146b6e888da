"""Helpers for running streaming queries and writing their micro-batches to stored tables."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from haulmail.sources.stored_tables import KeyedTable

_AQE_SETTING = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size limit for a streaming query.

    Attributes:
        interval: Processing-time trigger interval, such as "1 minute". If unset, the job
            processes all available data and returns.
        files_per_batch: Maximum number of files per micro-batch.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = TriggerConfig()


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on `keys` (all columns by default), however late duplicates arrive.

    Spark's streaming deduplication shuffles every row, so a burst of redeliveries would all go to
    one task. To avoid this skew, duplicates are first dropped within each Arrow batch.
    """
    key_columns = list(keys or stream.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_columns)).append_column(
                "_at", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(key_columns, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_columns
    )


def for_each_batch(
    stream: DataFrame, checkpoint: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each batch's new or changed rows and ID."""

    def process_with_aqe(batch: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution (AQE) to preserve state partitioning.
        # The downstream writes are regular batch jobs and need AQE to split skewed partitions.
        conf = batch.sparkSession.conf
        previous_value = conf.get(_AQE_SETTING)
        conf.set(_AQE_SETTING, "true")
        try:
            process_batch(batch, batch_id)
        finally:
            conf.set(_AQE_SETTING, previous_value)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_with_aqe)


def upsert_batch(table: KeyedTable, batch: DataFrame, number: int) -> None:
    """Upsert the changed rows of a streaming aggregation. Replaying a batch is idempotent."""
    if str(number) in table.batches:
        # Spark commits a batch's state only after its rows are consumed, so force a no-op write.
        batch.write.format("noop").mode("append").save()
    table.upsert(str(number), batch)


def run(pace: TriggerConfig, *writers: DataStreamWriter) -> None:
    """Start queries in order so each can read an earlier one's output. Stop all if any fails."""
    queries = []
    try:
        for writer in writers:
            if pace.interval:
                queries.append(writer.trigger(processingTime=pace.interval).start())
            else:
                queries.append(writer.trigger(availableNow=True).start())
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()
