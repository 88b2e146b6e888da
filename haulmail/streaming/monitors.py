"""Streaming email monitors for first outreach, hourly volume and unanswered requests."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    size,
    struct,
    unix_micros,
    when,
)

from haulmail.functions.addresses import INBOUND, OUTBOUND, external_recipients
from haulmail.functions.times import epoch_hour, add_hours, utc_hour_start
from haulmail.operators.joins import lookup_join
from haulmail.operators.ordering import first_per_key
from haulmail.plans.messages import has_direction
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources.stored_tables import KeyedTable
from haulmail.sources.warehouse import Source
from haulmail.sources.workspace import cached, scratch_path
from haulmail.streaming.events import accepted_events
from haulmail.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    for_each_batch,
    run,
    upsert_batch,
)

_REQUEST_KEYS = ["conversation_id", "message_id"]
_REQUESTS_SCHEMA = "conversation_id string, message_id string, time_sent_utc timestamp, deadline_utc timestamp"
_ANSWER_KEYS = ["conversation_id", "period"]
_TIME_KEYS = ["conversation_id", "message_id", "period"]


def stream_first_outreach(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Maintain a table of each conversation's first outreach, updated as late events arrive."""
    addresses = array_distinct(
        external_recipients(col("recipients"), settings.own_domain)
    )
    outreaches = (
        accepted_events(spark, source, settings, pace)
        .where(has_direction(OUTBOUND) & (size(addresses) > 0))
        .select(
            "conversation_id",
            "event_id",
            "message_id",
            "sender",
            col("time_sent_utc").alias("first_outreach_utc"),
            addresses.alias("external_recipients"),
        )
    )
    first_outreaches = first_per_key(
        outreaches, ["conversation_id"], ["first_outreach_utc", "event_id"]
    )
    output = output or scratch_path(spark, "first-outreach")
    return _upsert_aggregates(first_outreaches, ["conversation_id"], pace, output)


def stream_hourly_volume(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
    late_after_hours: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Maintain notification, message and late notification counts by hour sent and direction."""
    keys = ["hour_start", "direction"]
    is_late = col("time_received_utc") > add_hours("time_sent_utc", late_after_hours)
    # Streaming aggregations do not support distinct counts, so explode each event into a
    # notification row and a message row, then deduplicate before counting.
    is_event_row = col("as_event")
    exploded_events = (
        accepted_events(spark, source, settings, pace)
        .withColumn("as_event", explode(lit([True, False])))
        .select(
            utc_hour_start("time_sent_utc").alias("hour_start"),
            "direction",
            when(is_event_row, col("event_id")).alias("event_id"),
            when(~is_event_row, col("message_id")).alias("message_id"),
            (is_event_row & is_late).alias("is_late"),
        )
    )
    counts = (
        deduplicate_stream(exploded_events)
        .groupBy(*keys)
        .agg(
            count("event_id").alias("notifications"),
            count("message_id").alias("messages"),
            count_if("is_late").alias("late_notifications"),
        )
    )
    return _upsert_aggregates(
        counts, keys, pace, output or scratch_path(spark, "hourly-volume")
    )


def _upsert_aggregates(
    aggregated: DataFrame, keys: list[str], pace: TriggerConfig, output: str
) -> DataFrame:
    table = KeyedTable(
        aggregated.sparkSession, f"{output}/current", aggregated.schema, keys
    )
    run(
        pace,
        for_each_batch(
            aggregated, f"{output}/checkpoint", partial(upsert_batch, table)
        ),
    )
    return table.read()


def stream_unanswered_outreach(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
    wait_hours: int = 4,
    output: str | None = None,
) -> DataFrame:
    """Maintain an alert for each outbound message with no inbound reply within `wait_hours`.

    Deadlines are checked against the maximum event time of accepted emails. A request stays in the
    ``waiting`` table until it is due, then moves to ``alerts`` unless it was answered. A reply sent
    by the deadline retracts the alert, no matter how late it arrives.
    """
    output = output or scratch_path(spark, "unanswered")
    time_bounds = _aggregate_sent_times(
        accepted_events(spark, source, settings, pace), wait_hours
    )
    times_table = KeyedTable(
        spark, f"{output}/times", time_bounds.schema, _TIME_KEYS, col("period")
    )
    waiting_table = KeyedTable(
        spark, f"{output}/waiting", _REQUESTS_SCHEMA, _REQUEST_KEYS
    )
    alerts_table = KeyedTable(
        spark, f"{output}/alerts", _REQUESTS_SCHEMA, _REQUEST_KEYS
    )

    def update_alerts(changes: DataFrame, batch_id: int) -> None:
        batch_key = str(batch_id)
        upsert_batch(times_table, changes, batch_id)
        changes = times_table.written_by(batch_key)
        max_time_rows = (
            changes.where("conversation_id IS NULL")
            .select(unix_micros("latest"))
            .collect()
        )
        if not max_time_rows:
            return
        is_due = unix_micros("deadline_utc") <= max_time_rows[0][0]
        new_requests = changes.where("message_id IS NOT NULL").withColumnRenamed(
            "earliest", "time_sent_utc"
        )
        reply_keys = changes.where("period IS NOT NULL").select(*_ANSWER_KEYS)
        open_alerts = alerts_table.read(matching=reply_keys).withColumn(
            "period", _period(wait_hours)
        )
        alerts_to_recheck = lookup_join(open_alerts, reply_keys, _ANSWER_KEYS, "inner")

        is_answered = expr("latest > time_sent_utc OR earliest <= deadline_utc")
        with cached(
            _requests_with_deadlines(
                wait_hours, new_requests, waiting_table.read(), alerts_to_recheck
            ).where(is_due)
        ) as due_requests:
            reply_times = times_table.read(
                matching=due_requests.select(*_ANSWER_KEYS)
            ).drop("message_id")
            alerts_table.upsert(
                batch_key,
                lookup_join(due_requests, reply_times, _ANSWER_KEYS),
                delete_where=is_answered,
            )
        waiting_table.replace(
            batch_key,
            _requests_with_deadlines(
                wait_hours, new_requests, waiting_table.read()
            ).where(~is_due),
        )

    run(pace, for_each_batch(time_bounds, f"{output}/checkpoint", update_alerts))
    return alerts_table.read()


def _requests_with_deadlines(wait_hours: int, *request_dfs: DataFrame) -> DataFrame:
    """Return each request's earliest sent time, with the deadline and period derived from it."""
    projected_dfs = [df.select(*_REQUEST_KEYS, "time_sent_utc") for df in request_dfs]
    return (
        reduce(DataFrame.unionByName, projected_dfs)
        .groupBy(*_REQUEST_KEYS)
        .agg(F.min("time_sent_utc").alias("time_sent_utc"))
        .withColumn("deadline_utc", add_hours("time_sent_utc", wait_hours))
        .withColumn("period", _period(wait_hours))
    )


def _period(hours: int) -> Column:
    return floor(epoch_hour("time_sent_utc") / hours)


def _aggregate_sent_times(events: DataFrame, wait_hours: int) -> DataFrame:
    """Aggregate the running minimum and maximum sent times used for alerts into three row types.

    Request rows hold each request's ``earliest`` sent time. A global row with null keys holds the
    ``latest`` event time. Reply rows are bucketed into periods of `wait_hours`: a request is
    answered if the ``latest`` reply in its own period follows it, or the ``earliest`` reply in the
    next period meets its deadline. This spreads a long-running conversation across many keys.
    """

    def build_row(**values: Column) -> Column:
        fields = (*_TIME_KEYS, "earliest", "latest")
        return struct(*[values.get(field, lit(None)).alias(field) for field in fields])

    conversation_id = col("conversation_id")
    sent_at = col("time_sent_utc")
    period = _period(wait_hours)
    global_row = build_row(latest=sent_at)
    request_row = build_row(
        conversation_id=conversation_id, message_id=col("message_id"), earliest=sent_at
    )
    current_period_row = build_row(
        conversation_id=conversation_id, period=period, latest=sent_at
    )
    previous_period_row = build_row(
        conversation_id=conversation_id, period=period - 1, earliest=sent_at
    )
    state_rows = (
        when(has_direction(OUTBOUND), array(global_row, request_row))
        .when(
            has_direction(INBOUND),
            array(global_row, current_period_row, previous_period_row),
        )
        .otherwise(array(global_row))
    )
    return (
        events.select(inline(state_rows))
        .groupBy(*_TIME_KEYS)
        .agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))
    )
