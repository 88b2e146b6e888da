"""Deduplicate messages and derive their direction and position within a conversation."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, get, lit, when

from haulmail.functions import addresses
from haulmail.functions.addresses import INTERNAL, OUTBOUND
from haulmail.functions.expressions import sum_or_zero
from haulmail.functions.ratios import percent
from haulmail.operators.aggregates import aggregate_summary_rows
from haulmail.operators.joins import lookup_join
from haulmail.operators.ordering import (
    RunningAggregate,
    first_per_key,
    with_running_aggregates,
)
from haulmail.reporting import log_metrics

THREAD_POSITION_COLUMNS = ("conversation_row_num", "is_first_outreach")


def deduplicate_messages(events: DataFrame, own_domain: str) -> DataFrame:
    """Keep the earliest event per message and add ``external_sender`` (null if internal)."""
    sender = col("sender")
    first_address = get(addresses.extract_external_addresses(sender, own_domain), 0)
    earliest_events = first_per_key(
        events, ["message_id"], ["time_sent_utc", "event_id"]
    )
    return earliest_events.withColumn(
        "external_sender",
        when(~addresses.is_internal(sender, own_domain), first_address),
    )


def with_direction(messages: DataFrame, own_domain: str) -> DataFrame:
    """Add ``direction``, ``external_recipients`` and ``is_outreach`` from the ``recipient`` array.

    An outreach is a message from staff to at least one external recipient.
    """
    recipients = col("recipient")
    direction = addresses.direction(col("sender"), recipients, own_domain)
    has_external_recipient = addresses.has_external_recipient(recipients, own_domain)
    return messages.withColumns(
        {
            "direction": direction,
            "external_recipients": addresses.external_recipients(
                recipients, own_domain
            ),
            "is_outreach": (direction == OUTBOUND) & has_external_recipient,
        }
    )


def has_direction(direction: str) -> Column:
    """Return whether a message has the given direction."""
    return col("direction") == direction


def with_first_outreach(messages: DataFrame) -> DataFrame:
    """Add the conversation's ``first_outreach_utc`` and the flag ``is_first_outreach``.

    Outreaches that tie for first all count.
    """
    first_outreach_times = (
        messages.where("is_outreach")
        .groupBy("conversation_id")
        .agg(F.min("time_sent_utc").alias("first_outreach_utc"))
    )
    joined = lookup_join(messages, first_outreach_times, ["conversation_id"])
    return joined.withColumn("is_first_outreach", _is_first_outreach())


def with_thread_position(messages: DataFrame) -> DataFrame:
    """Add ``conversation_row_num``, by time and then id from 1, and ``is_first_outreach``."""
    ranked = with_running_aggregates(
        messages,
        ["conversation_id"],
        ["time_sent_utc", "message_id"],
        conversation_row_num=RunningAggregate(F.sum, lit(1)),
        first_outreach_utc=RunningAggregate(
            F.min, when(col("is_outreach"), col("time_sent_utc"))
        ),
    )
    return ranked.withColumns(
        {
            "conversation_row_num": col("conversation_row_num").cast("int"),
            "is_first_outreach": _is_first_outreach(),
        }
    ).drop("first_outreach_utc")


def join_thread_positions(messages: DataFrame) -> DataFrame:
    """Run `with_thread_position` on a projection and join back, to avoid sorting wide rows."""
    input_columns = ("conversation_id", "time_sent_utc", "is_outreach")
    positions = with_thread_position(
        messages.select("message_id", *input_columns)
    ).drop(*input_columns)
    return messages.join(positions, "message_id")


def first_messages_from(
    messages: DataFrame, senders: DataFrame, *columns: str
) -> DataFrame:
    """Return the first message of each conversation started by an ``address`` in `senders`.

    The output includes the conversation and message IDs, the sent time and `columns`.
    """
    order_by = ["time_sent_utc", "message_id"]
    projected = messages.selectExpr(
        "conversation_id", *order_by, *columns, "external_sender AS address"
    )
    first_messages = first_per_key(projected, ["conversation_id"], order_by)
    return lookup_join(first_messages, senders, ["address"], "inner")


def _is_first_outreach() -> Column:
    return col("is_outreach") & (col("time_sent_utc") == col("first_outreach_utc"))


def is_opening() -> Column:
    """Return whether a message is non-internal and was sent no later than the first outreach."""
    return ~has_direction(INTERNAL) & (
        col("time_sent_utc") <= col("first_outreach_utc")
    )


def opening_messages(messages: DataFrame) -> DataFrame:
    """Return non-internal messages up to and including each conversation's first outreach."""
    return with_first_outreach(messages).where(is_opening())


def build_funnel(messages: DataFrame) -> DataFrame:
    """Compute first-outreach funnel counts and retention in one pass, one row per filter stage.

    ``most_per_conversation`` is the maximum number of messages retained in any conversation.
    """
    filters = {
        "all": lit(True),
        "not_internal": ~has_direction(INTERNAL),
        "up_to_first_outreach": is_opening(),
        "staff_senders": is_opening() & has_direction(OUTBOUND),
    }
    conversations = (
        with_first_outreach(messages)
        .groupBy("conversation_id")
        .agg(
            *[count_if(condition).alias(stage) for stage, condition in filters.items()]
        )
    )
    output_counts = [sum_or_zero(stage) for stage in filters]
    input_counts = [output_counts[0], *output_counts]
    return aggregate_summary_rows(
        conversations,
        [
            {
                "stage_no": index + 1,
                "stage": stage,
                "messages": output_counts[index],
                "conversations": count_if(col(stage) > 0),
                "removed": input_counts[index] - output_counts[index],
                "step_retention_pct": percent(
                    output_counts[index], input_counts[index]
                ),
                "total_retention_pct": percent(output_counts[index], output_counts[0]),
                "most_per_conversation": coalesce(F.max(stage), lit(0)),
            }
            for index, stage in enumerate(filters)
        ],
    )


def report_funnel(messages: DataFrame) -> None:
    """Log the `build_funnel` stages and warn if a conversation retains multiple staff messages."""
    stages = build_funnel(messages).collect()
    first = stages[0]
    opening = stages[2]
    last = stages[-1]
    log_metrics(
        "messages after each filter",
        **{stage.stage: stage.messages for stage in stages}
    )
    log_metrics(
        "conversations",
        with_outreach=opening.conversations,
        without_outreach=first.conversations - opening.conversations,
        messages_removed=first.messages - opening.messages,
    )
    if last.most_per_conversation > 1:
        log_metrics(
            "some conversations keep more than one staff message",
            logging.WARNING,
            extra_messages=last.messages - last.conversations,
            most_per_conversation=last.most_per_conversation,
        )
