"""Jobs that match messages to loads, customers and carriers and summarize match quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    greatest,
    lit,
    size,
    when,
    zeroifnull,
)

from haulmail.functions.expressions import sum_or_zero
from haulmail.functions.ratios import percent
from haulmail.operators.aggregates import distribution, explode_with_lead_flag
from haulmail.plans import attribution
from haulmail.plans.extract import with_event_columns
from haulmail.plans.matching import is_matched, match_metrics
from haulmail.plans.stages import Stages
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources.warehouse import Source


def subject_only_enrichment(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match messages to shipments by subject only, without reading the bodies."""
    return (
        Stages.open(spark, source, settings, search_bodies=False)
        .without_recipients()
        .matched()
        .select(
            "message_id",
            "conversation_id",
            "extracted_identifiers",
            "matched_refnums",
            "loadnumbers",
            "partycodes",
            "carrier_code",
            "carrier_name",
            "match_count",
        )
    )


def enriched_emails(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each tracking message with its subject and body identifiers and matched shipments."""
    enriched = Stages.open(spark, source, settings).enriched_in_threads()
    return enriched.select(
        "message_id",
        "conversation_id",
        "conversation_row_num",
        "time_sent_utc",
        "direction",
        "external_sender",
        "external_recipients",
        "is_outreach",
        "is_first_outreach",
        "extracted_ids_subject",
        "extracted_ids_body",
        "extracted_identifiers",
        "matched_refnums",
        "loadnumbers",
        "partycodes",
        "carrier_codes",
        "carrier_names",
        "carrier_code",
        "carrier_name",
        "match_count",
        "match_source",
    )


def enrichment_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row counting messages with identifiers and matches from subject, body or both."""
    matched = Stages.open(spark, source, settings).without_recipients().matched()
    return matched.agg(
        *[metric.alias(name) for name, metric in match_metrics().items()]
    )


def match_count_distribution(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distribution of reference number match counts across matched messages."""
    matched = Stages.open(spark, source, settings).without_recipients().matched()
    return distribution(matched.where(is_matched()), "match_count", "messages")


def unmatched_messages(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return messages that match no known shipment, with their subjects for troubleshooting.

    ``reason`` is 'unknown_number' if an extracted identifier contains a digit, which suggests a
    typo or a gap in the crosswalk, and 'no_number' otherwise.
    """
    stages = Stages.open(spark, source, settings)
    identifiers = col("extracted_identifiers")
    unmatched = stages.matched().where(~is_matched())
    has_digit = exists(identifiers, lambda identifier: identifier.rlike(r"\p{Nd}"))
    return with_event_columns(unmatched, stages.events, settings, "subject").select(
        "message_id",
        "conversation_id",
        "direction",
        "subject",
        identifiers,
        when(has_digit, "unknown_number").otherwise("no_number").alias("reason"),
    )


def conversation_backfill(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill every message with the shipments of its conversation's first matched message."""
    stages = Stages.open(spark, source, settings).without_recipients()
    return attribution.backfill(stages.enriched).select(
        "message_id",
        "conversation_id",
        "time_sent_utc",
        "match_count",
        "carrier_code",
        "donor_message_id",
        "loadnumbers_final",
        "partycodes_final",
        "carrier_code_final",
        "carrier_name_final",
    )


def backfill_gain_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row comparing the match rate before and after `conversation_backfill`."""
    conversations = (
        Stages.open(spark, source, settings)
        .without_recipients()
        .matched()
        .groupBy("conversation_id")
        .agg(
            count("*").alias("messages"),
            count_if(is_matched()).alias("matched"),
            attribution.donor().alias("donor"),
        )
    )
    zipped_ids = arrays_zip("donor.loadnumbers_final", "donor.partycodes_final")
    is_lead = col("is_lead")
    total_messages = sum_or_zero(when(is_lead, col("messages")))
    matched_before = sum_or_zero(when(is_lead, col("matched")))
    matched_after = sum_or_zero(when(is_lead & (col("matched") > 0), col("messages")))
    return explode_with_lead_flag(conversations, zipped_ids, "element").agg(
        total_messages.alias("messages"),
        matched_before.alias("matched_before"),
        matched_after.alias("matched_after"),
        (matched_after - matched_before).alias("gained"),
        zeroifnull(percent(matched_before, total_messages)).alias("rate_before_pct"),
        zeroifnull(percent(matched_after, total_messages)).alias("rate_after_pct"),
        count_distinct("element.partycodes_final").alias("unique_partycodes"),
        count_distinct("element.loadnumbers_final").alias("unique_loadnumbers"),
    )


def multi_load_attribution(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each message to the loads in its conversation that belong to its matched carriers.

    A message with no matched carrier is attributed to all of the conversation's loads. A message
    in a conversation without loads produces a single row.
    """
    stages = Stages.open(spark, source, settings).without_recipients()
    loads = attribution.with_owners(
        attribution.conversation_loads(stages.enriched), stages.links
    )
    return attribution.attribute_to_loads(stages.enriched, loads)


def multi_load_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a one-row summary of `multi_load_attribution` fan-out without generating its rows."""
    enriched = Stages.open(spark, source, settings).without_recipients().enriched
    messages = attribution.message_scopes(enriched).select(
        *attribution.SCOPE_KEYS, "message_id"
    )
    loads = attribution.load_scopes(attribution.conversation_loads(enriched))
    scope_counts = (
        messages.unionByName(loads, allowMissingColumns=True)
        .groupBy(*attribution.SCOPE_KEYS)
        .agg(count("message_id").alias("messages"), count("loadnumber").alias("loads"))
    )
    conversations = scope_counts.groupBy("conversation_id").agg(
        F.sum(col("messages") * greatest("loads", lit(1))).alias("rows"),
        F.max("loads").alias("loads"),
        count_if(size("scope") > 0).alias("carriers"),
    )
    multi_row_count = when(col("rows") > 1, col("rows"))
    return conversations.agg(
        count(multi_row_count).alias("multi_row_conversations"),
        sum_or_zero(multi_row_count).alias("multi_row_rows"),
        avg(multi_row_count).alias("avg_rows"),
        count_if(col("loads") > 1).alias("multi_load_conversations"),
        count_if(col("carriers") > 1).alias("multi_carrier_conversations"),
        zeroifnull(F.max("loads")).alias("max_loads"),
    )
