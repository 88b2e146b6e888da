"""Carrier response times and staff handoff times for customer requests.

These jobs include single-message conversations because they need to count unanswered emails.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    try_divide,
    when,
)

from haulmail.functions.addresses import INBOUND, OUTBOUND
from haulmail.functions.ratios import percent
from haulmail.functions.times import add_hours, whole_seconds_between
from haulmail.operators.aggregates import median_and_sums
from haulmail.operators.joins import look_up_elements, lookup_join
from haulmail.operators.ordering import join_next
from haulmail.plans.address_book import CARRIER_ROLE, CUSTOMER_ROLE, listed_addresses
from haulmail.plans.messages import (
    has_direction,
    first_messages_from,
    with_first_outreach,
)
from haulmail.plans.replies import REPLY_COLUMNS, pair_with_replies
from haulmail.plans.stages import Stages
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources.warehouse import Source

ALL_ADDRESSES = "ALL"


def outreach_replies(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    store_messages: bool = False,
) -> DataFrame:
    """Return the reply and delay for each recipient of each first outreach about a carrier's load.

    If `store_messages` is set, messages are searched eagerly and materialized in an intermediate
    table, which avoids much of the query's shuffling and sorting.
    """
    stages = Stages.open(spark, source, settings, multi_message_only=False)
    if store_messages:
        stages = stages.storing_messages(*REPLY_COLUMNS)
    return pair_with_replies(stages.first_outreaches, stages.searched(OUTBOUND))


def contact_response_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute response rates and delays per address, with a per-carrier rollup under 'ALL'."""
    recipient_groups = array("recipient_email", lit(ALL_ADDRESSES))
    outreaches = outreach_replies(spark, source, settings, store_messages=True)
    keys = ["carrier_code", "recipient_email"]
    return median_and_sums(
        outreaches.withColumn("recipient_email", explode(recipient_groups)),
        keys,
        "delay_seconds",
        outreaches=lit(1),
        waited=col("delay_seconds"),
    ).select(
        *keys,
        "outreaches",
        col("count").alias("replies"),
        percent(col("count"), col("outreaches")).alias("response_rate_pct"),
        try_divide("waited", "count").alias("avg_delay_seconds"),
        col("median").alias("median_delay_seconds"),
    )


def fallback_contact_outcomes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute success rates for fallback addresses contacted after an unanswered first outreach.

    An attempt is a conversation in which staff first emailed the address after the first outreach
    and before any external reply. It succeeds if that address later sends a message. Emails to or
    from listed customers do not count as outreaches, attempts or replies.
    """
    stages = Stages.open(spark, source, settings, multi_message_only=False)
    external_addresses = when(
        has_direction(OUTBOUND), col("external_recipients")
    ).otherwise(array_compact(array("external_sender")))
    customers = listed_addresses(stages.tables, CUSTOMER_ROLE).toDF("fallback_email")
    exploded_messages = stages.enriched.withColumn(
        "fallback_email", explode(external_addresses)
    )
    non_customer_messages = lookup_join(
        exploded_messages, customers, ["fallback_email"], "anti"
    )

    sent_time = col("time_sent_utc")
    is_reply = has_direction(INBOUND) & (sent_time > col("first_outreach_utc"))
    conversations = (
        with_first_outreach(non_customer_messages)
        .groupBy("conversation_id")
        .agg(
            F.min(when(col("is_first_outreach"), col("carrier_code"))).alias(
                "carrier_code"
            ),
            F.min("first_outreach_utc").alias("opened"),
            F.min(when(is_reply, sent_time)).alias("answered"),
        )
    )
    addresses = non_customer_messages.groupBy("conversation_id", "fallback_email").agg(
        F.min(when(has_direction(OUTBOUND), sent_time)).alias("asked"),
        F.max(when(has_direction(INBOUND), sent_time)).alias("last_heard"),
    )
    reply_count = count_if(col("last_heard") > col("asked"))
    return (
        lookup_join(addresses, conversations, ["conversation_id"], "inner")
        .where("carrier_code IS NOT NULL AND asked > opened")
        .where("answered IS NULL OR answered > asked")
        .groupBy("carrier_code", "fallback_email")
        .agg(
            count("*").alias("attempts"),
            reply_count.alias("replies"),
            percent(reply_count, count("*")).alias("success_pct"),
        )
    )


def customer_request_handoffs(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    within_hours: int = 24,
) -> DataFrame:
    """Join each load in a customer request to the next carrier outreach about that load.

    A request is the first message of a conversation, if sent from a listed customer address. The
    outreach may be in any conversation and must follow within `within_hours`.
    """
    stages = Stages.open(spark, source, settings, multi_message_only=False)
    messages = stages.enriched
    customers, carriers = (
        listed_addresses(stages.tables, role) for role in (CUSTOMER_ROLE, CARRIER_ROLE)
    )

    def explode_loads(df: DataFrame) -> DataFrame:
        load_number = explode("loadnumbers").alias("loadnumber")
        return df.select(load_number, "time_sent_utc", "message_id", "conversation_id")

    requests = explode_loads(first_messages_from(messages, customers, "loadnumbers"))
    outreaches = messages.where("is_outreach AND match_count > 0")
    with_carrier_recipients = look_up_elements(
        outreaches, "message_id", "external_recipients", carriers, "to"
    )
    handoffs = explode_loads(with_carrier_recipients.where(size("to") > 0))

    is_within_window = col("next.time_sent_utc") <= add_hours(
        "time_sent_utc", within_hours
    )
    return (
        join_next(requests, handoffs, ["loadnumber"], "time_sent_utc", "next")
        .withColumn("next", when(is_within_window, col("next")))
        .select(
            col("message_id").alias("request_message_id"),
            "loadnumber",
            col("next.message_id").alias("handoff_message_id"),
            whole_seconds_between("time_sent_utc", "next.time_sent_utc").alias(
                "delay_seconds"
            ),
            (col("conversation_id") == col("next.conversation_id")).alias(
                "same_conversation"
            ),
        )
    )
