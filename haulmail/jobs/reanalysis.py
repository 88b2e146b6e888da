"""Persist enriched emails once so they can be reanalysed later with different thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from haulmail.plans.contacts import (
    customer_counts,
    first_outreach_counts,
    with_carrier_name,
)
from haulmail.plans.profiles import automation_score, is_candidate, build_profile
from haulmail.plans.saved import SavedEnrichment, save_stages
from haulmail.plans.stages import Stages
from haulmail.settings import DEFAULT_SETTINGS, DEFAULT_THRESHOLDS, Settings, Thresholds
from haulmail.sources.warehouse import Source, open_source
from haulmail.sources.workspace import scratch_path

ALL_CUSTOMERS = "ALL"
# Require fewer emails than the defaults, but a higher share for the top recipient.
SHORT_HISTORY_THRESHOLDS = Thresholds(min_total=5, min_top_pct=80.0)


def save_enrichment(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Save the matched emails, shipment facts and settings for reuse by downstream jobs.

    Those jobs take a `SavedEnrichment` as their source, or ``--from-saved`` on the command line.
    """
    stages = Stages.open(spark, open_source(spark, source), settings)
    return save_stages(stages, output or scratch_path(spark, "enrichment"))


def candidates_from_saved(
    spark: SparkSession,
    saved: str,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """The automation candidates of a saved result: per customer, and per carrier under 'ALL'."""
    stages = Stages.open(spark, SavedEnrichment(spark, saved, settings), settings)
    carrier_profiles = with_carrier_name(
        build_profile(first_outreach_counts(stages)), stages
    )
    profiles = build_profile(customer_counts(stages)).unionByName(
        carrier_profiles.withColumn("partycode", lit(ALL_CUSTOMERS))
    )
    return profiles.where(is_candidate(thresholds)).select(
        "carrier_code",
        "partycode",
        "carrier_name",
        "top_recipient_email",
        "top_recipient_pct",
        "total_emails",
        "unique_recipients",
        automation_score().alias("automation_confidence_score"),
    )


def saved_enrichment_reanalysis(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Thresholds = SHORT_HISTORY_THRESHOLDS,
    saved: str | None = None,
) -> DataFrame:
    """Save the enrichment to the new directory `saved` and select candidates from that data only."""
    saved = saved or scratch_path(spark, "enrichment")
    save_enrichment(spark, source, settings, saved)
    return candidates_from_saved(spark, saved, settings, thresholds)
