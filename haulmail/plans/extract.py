"""Extract tracking emails from the notification log.

Email bodies account for most of the log's size, so filtering and merging operate on narrow rows.
Only `with_event_columns` shuffles bodies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    col,
    collect_set,
    explode_outer,
    lower,
    sort_array,
    struct,
    transform,
    when,
)

from haulmail.functions.addresses import domain_of, has_recipient, is_internal
from haulmail.functions.bodies import clean_body
from haulmail.functions.expressions import sorted_distinct
from haulmail.functions.times import utc_date, utc_hour, in_date_range
from haulmail.operators.joins import lookup_join
from haulmail.operators.partitions import repartition_texts
from haulmail.settings import Settings
from haulmail.sources.workspace import materialize

# Lowercase substrings that identify automated senders and the upstream tracking classification.
AUTOMATED_SENDER_MARKER = "noreply"
TRACKING_TOPIC_MARKER = "tracking"


def is_automated() -> Column:
    """Return whether an event was sent from a no-reply address."""
    return lower("sender").contains(AUTOMATED_SENDER_MARKER)


def is_about_tracking() -> Column:
    """Return whether an event is classified as a tracking email, or null if unclassified."""
    return lower("classification").contains(TRACKING_TOPIC_MARKER)


def deduplicate_events(
    events: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Deduplicate events by ``event_id``, selecting `columns` and the `derived` columns.

    Redelivered events are exact duplicates, so any copy can be kept. Derived columns are computed
    first to avoid shuffling their source text.
    """
    derived_columns = [expr.alias(name) for name, expr in derived.items()]
    return (
        repartition_texts(events)
        .select("event_id", *columns, *derived_columns)
        .dropDuplicates(["event_id"])
    )


def tracking_events(events: DataFrame, settings: Settings) -> DataFrame:
    """Return non-automated tracking events in the configured date range that have a recipient."""
    in_period = in_date_range(
        col("time_sent_utc"), settings.start_date, settings.end_date
    )
    return events.where(
        in_period
        & is_about_tracking()
        & ~is_automated()
        & has_recipient(col("recipients"))
    )


def apply_scope_filters(
    rows: DataFrame, tracking: DataFrame, settings: Settings
) -> DataFrame:
    """Apply the configured conversation length and sender filters to rows built from `tracking`."""
    if settings.multi_message_only:
        multi_message_conversations = (
            tracking.groupBy("conversation_id")
            .agg((F.min("message_id") != F.max("message_id")).alias("several"))
            .where("several")
            .select("conversation_id")
        )
        rows = lookup_join(
            rows, multi_message_conversations, ["conversation_id"], "inner"
        )
    if settings.internal_senders_only:
        rows = rows.where(is_internal(col("sender"), settings.own_domain))
    return rows


def narrow_events(
    events: DataFrame, settings: Settings, **derived: Column
) -> DataFrame:
    """Return in-scope events without text or recipient columns, keeping redelivered duplicates.

    The output has ``event_id``, ``message_id``, ``conversation_id``, ``time_sent_utc``, ``sender``
    and the `derived` columns, which may reference any event column except its ID and recipients.
    """
    tracking = tracking_events(events, settings)
    projected = _select_narrow_columns(tracking, derived).select(
        "message_id", "event_id", "shared.*"
    )
    return apply_scope_filters(projected, tracking, settings)


def merge_duplicate_events(
    events: DataFrame,
    settings: Settings,
    condition: Column | None = None,
    /,
    **derived: Column,
) -> DataFrame:
    """Return merged extract rows with the `narrow_events` columns and ``recipient``.

    Events that differ only in ID and recipients are merged into one row with the smallest ID and
    all distinct recipients. If `condition` is given, only the bodies of matching events are read.
    """
    tracking = tracking_events(events, settings)
    filtered = tracking if condition is None else tracking.where(condition)
    projected = _select_narrow_columns(
        filtered, derived, "recipients", _content_hash().alias("content")
    )
    merged = (
        projected.withColumn("recipient", explode_outer("recipients"))
        .groupBy("message_id", "content")
        .agg(
            F.min("event_id").alias("event_id"),
            sort_array(collect_set("recipient")).alias("recipient"),
            any_value("shared").alias("shared"),
        )
        .select("message_id", "event_id", "recipient", "shared.*")
    )
    return apply_scope_filters(merged, tracking, settings)


def _select_narrow_columns(
    tracking: DataFrame, derived: dict[str, Column], *extra_columns: Column | str
) -> DataFrame:
    derived_columns = [expr.alias(name) for name, expr in derived.items()]
    shared = struct(
        "conversation_id", "time_sent_utc", "sender", *derived_columns
    ).alias("shared")
    partitioned = repartition_texts(tracking) if derived else tracking
    return partitioned.select("message_id", "event_id", shared, *extra_columns)


def _content_hash() -> Column:
    """Hash the columns that duplicates must share. Only compared within a ``message_id``."""
    # Spark's hash skips nulls, so serialize to JSON to distinguish them from empty values.
    return F.expr("""xxhash64(
            conversation_id, time_sent_utc, sender, email_text, email_text IS NULL,
            time_received_utc, to_json(struct(subject, mailboxes, classification, categories))
        )""")


def with_event_columns(
    rows: DataFrame,
    events: DataFrame,
    settings: Settings,
    *columns: str,
    **derived: Column,
) -> DataFrame:
    """Join wide event columns to narrow extract rows on ``event_id``, in a single shuffle."""
    wide_events = deduplicate_events(
        tracking_events(events, settings), *columns, **derived
    )
    return rows.join(wide_events, "event_id")


def with_clean_bodies(events: DataFrame, settings: Settings) -> DataFrame:
    """Materialize `tracking_events` with ``email_text_clean`` in place of the raw body.

    This avoids cleaning twice in jobs that both search and output the text.
    """
    tracking = repartition_texts(tracking_events(events, settings))
    cleaned_body = clean_body("email_text", settings.clean_by_line)
    return materialize(
        tracking.withColumn("email_text_clean", cleaned_body).drop("email_text"),
        "cleaned",
    )


def working_days(calendar: DataFrame, settings: Settings) -> DataFrame:
    """Return each ``calendar_date`` with its ``monthstartdate`` and the month's ``workdays``.

    Only days from the calendar start up to the run date are counted. ``workdays`` is null for
    months with no dates in that range.
    """
    day = col("calendar_date")
    in_range = (day >= settings.calendar_start) & (day < settings.calendar_end)
    workdays = F.sum(when(in_range, (col("workdayflag") == "TRUE").cast("int")))
    return calendar.select(
        day,
        "monthstartdate",
        workdays.over(Window.partitionBy("monthstartdate")).alias("workdays"),
    )


def email_extract(
    events: DataFrame, calendar: DataFrame, settings: Settings
) -> DataFrame:
    """Build the full extract with text, domains, internal address flags and calendar columns."""

    def internal_flag(address: Column) -> Column:
        return is_internal(address, settings.own_domain).cast("int")

    passthrough_columns = (
        "time_received_utc",
        "mailboxes",
        "classification",
        "categories",
    )
    rows = with_event_columns(
        merge_duplicate_events(events, settings),
        events,
        settings,
        "subject",
        "email_text",
        *passthrough_columns,
    )
    days = working_days(calendar, settings).withColumnRenamed(
        "calendar_date", "sent_date"
    )
    # The calendar has one row per day, so the date range bounds the broadcast size.
    period_days = broadcast(
        days.where(days.sent_date.between(settings.start_date, settings.end_date))
    )
    with_sent_date = rows.withColumn("sent_date", utc_date("time_sent_utc"))
    return with_sent_date.join(period_days, "sent_date", "left").select(
        "event_id",
        "conversation_id",
        "message_id",
        "subject",
        "email_text",
        "sender",
        domain_of(col("sender")).alias("sender_domain"),
        internal_flag(col("sender")).alias("sender_is_org"),
        "recipient",
        sorted_distinct(transform("recipient", domain_of)).alias("recipient_domain"),
        sorted_distinct(transform("recipient", internal_flag)).alias(
            "recipient_is_org"
        ),
        "time_sent_utc",
        "sent_date",
        utc_hour("time_sent_utc").alias("sent_hour"),
        *passthrough_columns,
        "monthstartdate",
        "workdays",
    )
