"""Streaming classification and ingestion of the notification log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from haulmail.functions.addresses import direction, has_recipient
from haulmail.functions.times import utc_date
from haulmail.plans.extract import is_about_tracking, is_automated
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources.files import exists
from haulmail.sources.schemas import empty_dataframe
from haulmail.sources.warehouse import Source, open_source
from haulmail.sources.workspace import scratch_path
from haulmail.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    run,
)

ACCEPTED = "accepted"


def classify(events: DataFrame, settings: Settings) -> DataFrame:
    """Add each event's ``sent_date``, its ``status`` and, if it is accepted, its ``direction``."""
    status = (
        when(isnull("time_sent_utc"), "no_sent_time")
        .when(isnull("sender"), "no_sender")
        .when(is_automated(), "automated")
        .when(isnull("classification") | ~is_about_tracking(), "other_topic")
        .when(~has_recipient(col("recipients")), "no_recipient")
        .otherwise(ACCEPTED)
    )
    email_direction = direction(col("sender"), col("recipients"), settings.own_domain)
    return events.withColumns(
        {
            "sent_date": utc_date("time_sent_utc"),
            "status": status,
            "direction": when(status == ACCEPTED, email_direction),
        }
    )


def accepted_events(
    spark: SparkSession, source: Source, settings: Settings, pace: TriggerConfig
) -> DataFrame:
    """Return a stream of accepted tracking email events, including redeliveries."""
    raw_events = open_source(spark, source).stream("email_events", pace.files_per_batch)
    return classify(raw_events, settings).where(col("status") == ACCEPTED)


def stream_email_ingest(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
    writers: int | None = None,
    expect_storms: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate notifications and store each full record as accepted or quarantined.

    The table ``<output>/events`` is partitioned into ``verdict=accepted`` and
    ``verdict=quarantined``, then by ``sent_date``, so one pass commits both. Events are shuffled
    once. At most `writers` tasks (one per core by default) each write one file per batch and table
    partition. The result lists the status of every event ingested so far.

    With `expect_storms`, duplicates are also dropped before the shuffle. This adds a pass through
    Python, but prevents task skew when one event is redelivered many times.
    """
    output = output or scratch_path(spark, "ingest")
    verdict = when(col("status") == ACCEPTED, ACCEPTED).otherwise("quarantined")
    partition_columns = ["verdict", "sent_date"]
    raw_events = open_source(spark, source).stream("email_events", pace.files_per_batch)
    key = "event_id"
    deduplicated = (
        deduplicate_stream(raw_events, key)
        if expect_storms
        else raw_events.dropDuplicates([key])
    )
    events = (
        classify(deduplicated, settings)
        .withColumn("verdict", verdict)
        .coalesce(writers or spark.sparkContext.defaultParallelism)
    )
    writer = events.writeStream.format("parquet").partitionBy(*partition_columns)
    run(
        pace,
        writer.options(
            path=f"{output}/events", checkpointLocation=f"{output}/checkpoint"
        ),
    )
    stored_events = empty_dataframe(spark, events.schema)
    if exists(spark, f"{output}/events"):
        stored_events = spark.read.schema(events.schema).parquet(f"{output}/events")
    return stored_events.select(
        "event_id", "message_id", "conversation_id", "sent_date", "status", "direction"
    )
