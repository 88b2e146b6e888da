"""Conversation jobs: message ordering, opening messages and full-thread lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    size,
    upper,
)

from haulmail.functions.addresses import OUTBOUND
from haulmail.functions.bodies import clean_body
from haulmail.functions.expressions import sorted_distinct
from haulmail.functions.text import remove_line_feeds
from haulmail.operators.aggregates import distribution
from haulmail.operators.joins import look_up_elements, lookup_join
from haulmail.operators.ordering import top_rows
from haulmail.plans.address_book import carrier_entries
from haulmail.plans.extract import (
    apply_scope_filters,
    tracking_events,
    with_event_columns,
)
from haulmail.plans.messages import (
    build_funnel,
    has_direction,
    with_thread_position,
    opening_messages,
    report_funnel,
)
from haulmail.plans.stages import Stages
from haulmail.reporting import reported
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources.flat_files import write_csv
from haulmail.sources.warehouse import Source, open_source
from haulmail.sources.workspace import materialize, scratch_path

# Maps each thread lookup key to a SQL expression returning the array of a message's values for it.
THREAD_KEYS = {
    "partycode": "partycodes",
    "loadnumber": "loadnumbers",
    "carrier": "carrier_codes",
    "refnum": "matched_refnums",
    "recipient": "array_distinct(external_recipients)",
    "domain": "array_distinct(transform(external_recipients, to -> substring_index(to, '@', -1)))",
    "conversation": "array(conversation_id)",
    "message": "array(message_id)",
}


def tracking_messages(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each tracking message with its thread position, direction and external addresses."""
    messages = Stages.open(spark, source, settings).messages
    return with_thread_position(messages.drop("recipient")).select(
        "message_id",
        "event_id",
        "conversation_id",
        "conversation_row_num",
        "time_sent_utc",
        "sender",
        "direction",
        "external_sender",
        "external_recipients",
        "is_outreach",
        "is_first_outreach",
    )


def longest_conversations(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 25,
) -> DataFrame:
    """Return the `top` tracking conversations ranked by distinct message count."""
    events = tracking_events(open_source(spark, source)["email_events"], settings)
    conversations = (
        apply_scope_filters(events, events, settings)
        .groupBy("conversation_id")
        .agg(
            count_distinct("message_id").alias("messages"),
            F.min("time_sent_utc").alias("first_sent_utc"),
            F.max("time_sent_utc").alias("last_sent_utc"),
        )
    )
    return top_rows(
        conversations, [-col("messages"), "conversation_id"], top, "rank_no"
    )


def first_outreach_threads(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each conversation's external-facing messages up to the first staff outreach.

    The recipient of that outreach is the address an automated request would have to choose.
    Conversations with no outreach are dropped.
    """
    messages = Stages.open(spark, source, settings).messages.select(
        "message_id", "conversation_id", "time_sent_utc", "direction", "is_outreach"
    )
    messages = materialize(messages, "messages")
    report_funnel(messages)
    return opening_messages(messages).select(
        "message_id",
        "conversation_id",
        "time_sent_utc",
        "direction",
        "is_first_outreach",
        "first_outreach_utc",
    )


def filter_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the messages and conversations remaining after each first-outreach filter."""
    return build_funnel(Stages.open(spark, source, settings).messages).drop(
        "most_per_conversation"
    )


def outreach_per_conversation_check(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distribution of outbound opening messages per conversation, ideally always one.

    Higher counts come from outreaches with tied timestamps, or earlier mail with no valid domain.
    """
    openings = opening_messages(Stages.open(spark, source, settings).messages)
    message_count = col("messages_per_conversation")
    counts = (
        openings.where(has_direction(OUTBOUND))
        .groupBy("conversation_id")
        .agg(count("*").alias("messages_per_conversation"))
    )
    with reported(
        distribution(counts, "messages_per_conversation", "conversations"),
        "staff messages per conversation",
        minimum=F.min(message_count),
        maximum=F.max(message_count),
        mean=F.sum(message_count * col("conversations")) / F.sum("conversations"),
        always_one=count_if(message_count != 1) == 0,
    ) as df:
        return materialize(df, "distribution")


def carrier_involved_emails(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the opening messages that involve a carrier, with flags showing how each matched.

    ``by_address``: a sender or recipient is a carrier in the address book. ``by_match``: the
    message references a carrier's load. ``to_carrier``: staff wrote to a carrier's address.
    """
    stages = Stages.open(spark, source, settings)
    openings = stages.match(opening_messages(stages.searched()))
    external_addresses = sorted_distinct(
        array_append("external_recipients", col("external_sender"))
    )
    carrier_addresses = carrier_entries(stages.tables).select("address").distinct()
    has_carrier_address = size("listed") > 0
    return (
        look_up_elements(
            openings, "message_id", external_addresses, carrier_addresses, "listed"
        )
        .select(
            "message_id",
            "conversation_id",
            has_carrier_address.alias("by_address"),
            isnotnull("carrier_code").alias("by_match"),
            (has_carrier_address & has_direction(OUTBOUND)).alias("to_carrier"),
        )
        .where("by_address OR by_match")
    )


def customer_email_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    by: str = "partycode",
    value: str | None = None,
    with_text: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write all threads for one customer to CSV, sorted by conversation and thread position.

    Set `by` to filter on another key in `THREAD_KEYS`: loadnumber, carrier, refnum, recipient,
    domain, conversation or message. For the last two, only that thread is searched. `value`
    defaults to the most frequent value across messages. ``names_customer`` flags the messages that
    match it directly, and `with_text` adds the sender, subject and cleaned body.
    """
    if by not in THREAD_KEYS:
        raise ValueError(f"by must be one of {', '.join(THREAD_KEYS)}, got {by!r}")
    stages = Stages.open(spark, source, settings)
    if by in ("conversation", "message") and value is not None:
        messages = stages.enriched_where(
            _in_selected_threads(stages, **{f"{by}s": [value]})
        )
    else:
        messages = stages.enriched_in_full if by == "refnum" else stages.enriched
    key_values = expr(THREAD_KEYS[by])
    target_value = lit(
        _get_most_frequent_value(messages, key_values) if value is None else value
    ).cast("string")
    has_value = array_contains(
        key_values, upper(target_value) if by == "refnum" else target_value
    )
    conversation_ids = messages.where(has_value).select("conversation_id").distinct()
    threads = with_thread_position(
        lookup_join(messages, conversation_ids, ["conversation_id"], "inner")
    )

    text_columns = (
        {"sender": col("sender"), **_clean_text_columns(settings)} if with_text else {}
    )
    if with_text:
        thread_events = stages.events.join(
            materialize(threads.select("event_id"), "shown"), "event_id"
        )
        threads = with_event_columns(
            threads.drop("sender"), thread_events, settings, **text_columns
        )
    history = threads.select(
        "message_id",
        target_value.alias(by),
        "conversation_id",
        "conversation_row_num",
        "time_sent_utc",
        "direction",
        "loadnumbers",
        has_value.alias("names_customer"),
        *text_columns,
    )
    return _write_transcript_csv(history, output)


def thread_transcripts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    conversations: tuple[str, ...] | None = None,
    messages: tuple[str, ...] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each message's sender, recipients and full cleaned text to CSV, in thread order.

    If `conversations` or `messages` is given, only those threads and the threads containing those
    messages are read; unknown ids match nothing. Otherwise all tracking conversations are written.
    """
    stages = Stages.open(spark, source, settings)
    events = stages.events
    if conversations is not None or messages is not None:
        is_selected = _in_selected_threads(stages, conversations or (), messages or ())
        stages = stages.selecting(is_selected)
        events = events.where(is_selected)
    metadata = stages.messages.withColumn("recipients", array_join("recipient", "; "))
    threads = with_thread_position(
        metadata.drop("recipient", "external_recipients", "external_sender")
    )
    message_counts = threads.groupBy("conversation_id").agg(
        count("*").alias("conversation_messages")
    )
    threads_with_counts = lookup_join(threads, message_counts, ["conversation_id"])
    transcripts = with_event_columns(
        threads_with_counts, events, settings, **_clean_text_columns(settings)
    ).select(
        "message_id",
        "conversation_id",
        "conversation_row_num",
        "conversation_messages",
        "time_sent_utc",
        "direction",
        "sender",
        "recipients",
        "subject",
        "email_text_clean",
    )
    return _write_transcript_csv(transcripts, output)


def _in_selected_threads(
    stages: Stages, conversations: Sequence[str] = (), messages: Sequence[str] = ()
) -> Column:
    """Build a predicate for rows in `conversations` or in a conversation with any of `messages`."""
    conversation_ids = list(conversations)
    if messages:
        selected_messages = stages.without_recipients().messages.where(
            col("message_id").isin(*messages)
        )
        conversation_ids += [
            row.conversation_id
            for row in selected_messages.select("conversation_id").collect()
        ]
    return col("conversation_id").isin(conversation_ids)


def _clean_text_columns(settings: Settings) -> dict[str, Column]:
    cleaned_body = clean_body("email_text", settings.clean_by_line)
    return {"subject": remove_line_feeds("subject"), "email_text_clean": cleaned_body}


def _write_transcript_csv(threads: DataFrame, output: str | None) -> DataFrame:
    ordered = threads.orderBy("conversation_id", "conversation_row_num")
    return write_csv(
        ordered, output or scratch_path(threads.sparkSession, "threads.csv")
    )


def _get_most_frequent_value(messages: DataFrame, values: Column) -> str | None:
    counts = messages.select(explode(values).alias("value")).groupBy("value").count()
    top_row = counts.orderBy(desc("count"), "value").first()
    return top_row["value"] if top_row else None
