"""Statistics over the full event log: fixed-size sketches per group and exact heavy hitters."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    struct,
    substring,
)

from haulmail.functions.addresses import extract_external_addresses
from haulmail.functions.times import utc_month
from haulmail.jobs.responses import outreach_replies
from haulmail.jobs.texts import subject_identifiers
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources.warehouse import Source, open_source

ALL_MONTHS = "ALL"

# HyperLogLog with 2^13 registers has a standard error of about 1.2%.
_REGISTER_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def approx_distinct_contacts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct external recipients and conversations per staff sender and month.

    No topic or date filter is applied. Monthly sketches are merged into an 'ALL' total, so the
    event log is scanned once and only sketches are shuffled.
    """
    domain = settings.own_domain.lower()
    staff_events = open_source(spark, source)["email_events"].where(
        isnotnull("time_sent_utc") & lower("sender").endswith(f"@{domain}")
    )
    monthly_sketches = (
        staff_events.select(
            lower("sender").alias("sender"),
            utc_month("time_sent_utc").alias("month"),
            "conversation_id",
            explode_outer(
                extract_external_addresses(concat_ws(" ", "recipients"), domain)
            ).alias("to"),
        )
        .groupBy("sender", "month")
        .agg(
            hll_sketch_agg("to", _REGISTER_BITS).alias("addresses"),
            hll_sketch_agg("conversation_id", _REGISTER_BITS).alias("conversations"),
        )
    )
    periods = array(substring(col("month").cast("string"), 1, 7), lit(ALL_MONTHS))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("sender", "period")
        .agg(
            hll_sketch_estimate(hll_union_agg("addresses")).alias("approx_addresses"),
            hll_sketch_estimate(hll_union_agg("conversations")).alias(
                "approx_conversations"
            ),
        )
    )


def approx_reply_delay_percentiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate p50, p90 and p99 reply delays per carrier, plus an overall row with a null carrier.

    The percentiles indicate how long to wait before trying a fallback address.
    """
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "delay_seconds", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        outreach_replies(spark, source, settings)
        .where("delay_seconds IS NOT NULL")
        .rollup("carrier_code")
        .agg(
            count("*").alias("replies"),
            *[quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)],
        )
        .where("replies > 0")
    )


def approx_frequent_identifiers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    min_share: float = 0.0015,
) -> DataFrame:
    """Return identifiers that account for at least `min_share` of all occurrences in subjects.

    Most are false positives that belong on a stop list. At most ``1 / min_share`` identifiers can
    reach that share, so each task can limit its output to that many without missing any.
    """
    occurrences = subject_identifiers(spark, source, settings).select(
        explode("identifiers").alias("identifier")
    )
    # The rollup's grand total row has a null identifier and always holds the largest count.
    top_counts = (
        occurrences.rollup("identifier")
        .agg(count("*").alias("approx_events"))
        .orderBy(desc("approx_events"), "identifier")
        .limit(math.floor(1 / min_share) + 1)
    )
    return (
        top_counts.agg(
            collect_list(struct("*")).alias("leaders"),
            F.max("approx_events").alias("total_finds"),
        )
        .select(inline("leaders"), "total_finds")
        .where("identifier IS NOT NULL")
        .where(col("approx_events") >= col("total_finds") * min_share)
    )
