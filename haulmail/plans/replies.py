"""Match staff outreaches to replies and compute response times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct

from haulmail.functions.times import whole_seconds_between
from haulmail.operators.joins import lookup_join
from haulmail.plans.messages import with_first_outreach

# Message columns required to identify first outreaches and their replies.
REPLY_COLUMNS = (
    "message_id",
    "conversation_id",
    "time_sent_utc",
    "is_outreach",
    "external_sender",
    "external_recipients",
)


def pair_with_replies(outreaches: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per first outreach and recipient, with their earliest reply, if any.

    All first outreaches in a conversation have the same timestamp, so replies can be found with a
    min aggregation per conversation and sender, avoiding a pairwise comparison of messages.

    Args:
        outreaches: First outreaches with their ``carrier_code`` and ``contacts``.
        messages: All messages in those conversations.
    """
    replies = (
        with_first_outreach(messages)
        .where("external_sender IS NOT NULL AND time_sent_utc > first_outreach_utc")
        .groupBy("conversation_id", col("external_sender").alias("recipient_email"))
        .agg(F.min(struct("time_sent_utc", "message_id")).alias("reply"))
    )
    outreach_recipients = outreaches.withColumn("recipient_email", explode("contacts"))
    return lookup_join(
        outreach_recipients, replies, ["conversation_id", "recipient_email"]
    ).select(
        "message_id",
        "recipient_email",
        "conversation_id",
        "carrier_code",
        "time_sent_utc",
        col("reply.message_id").alias("reply_message_id"),
        whole_seconds_between("time_sent_utc", "reply.time_sent_utc").alias(
            "delay_seconds"
        ),
    )
