"""Jobs that identify carriers whose tracking requests can be auto-routed to one known address."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    desc,
    get,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from haulmail.functions.expressions import sum_or_zero
from haulmail.functions.ratios import percent
from haulmail.operators.aggregates import (
    RowSpec,
    median_and_sums,
    aggregate_summary_rows,
    add_placeholder_rows,
)
from haulmail.operators.joins import lookup_join
from haulmail.plans.contacts import (
    CARRIER_COLUMNS,
    FIRST_OUTREACH_COLUMNS,
    customer_counts,
    first_outreach_counts,
    with_carrier_name,
)
from haulmail.plans.profiles import (
    automation_score,
    is_candidate,
    build_profile,
    build_short_profile,
)
from haulmail.plans.stages import Stages
from haulmail.reporting import reported
from haulmail.settings import DEFAULT_SETTINGS, DEFAULT_THRESHOLDS, Settings, Thresholds
from haulmail.sources.flat_files import write_csv
from haulmail.sources.warehouse import Source
from haulmail.sources.workspace import materialize, scratch_path

# The 'high' tier needs a top-recipient share above this percentage and at least this many emails.
HIGH_TIER_PCT, HIGH_TIER_TOTAL = 80, 20


def carrier_automation_candidates(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    output: str | None = None,
) -> DataFrame:
    """Find carriers that staff contact often and mostly at one address, with a confidence score.

    Results are written as CSV in descending score order. Nothing is written if there are none.
    """
    stages = Stages.open(spark, source, settings).reading(*FIRST_OUTREACH_COLUMNS)
    profiles = with_carrier_name(build_profile(first_outreach_counts(stages)), stages)
    return _write_candidates(profiles, CARRIER_COLUMNS, thresholds, output)


def carrier_customer_automation_candidates(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    output: str | None = None,
) -> DataFrame:
    """Find and score carrier-customer pairs whose first outreach mostly goes to one address.

    This also finds carriers that use one mailbox per customer and have no dominant address overall.
    """
    profiles = build_profile(customer_counts(Stages.open(spark, source, settings)))
    return _write_candidates(
        profiles, (*CARRIER_COLUMNS, "partycode"), thresholds, output
    )


def _write_candidates(
    profiles: DataFrame, keys: Sequence[str], thresholds: Thresholds, output: str | None
) -> DataFrame:
    scored_df = profiles.select(
        *keys,
        "top_recipient_email",
        "top_recipient_pct",
        "total_emails",
        automation_score().alias("automation_confidence_score"),
        "unique_recipients",
    )
    candidate_count = count_if(is_candidate(thresholds))
    with reported(
        scored_df,
        "automation candidates",
        profiles=count("*"),
        candidates=candidate_count,
        coverage_pct=percent(candidate_count, count("*")),
    ) as observed_df:
        candidates = materialize(observed_df, "scores").where(is_candidate(thresholds))
    if not candidates.isEmpty():
        sorted_df = candidates.orderBy(desc("automation_confidence_score"), *keys)
        write_csv(
            sorted_df, output or scratch_path(profiles.sparkSession, "candidates.csv")
        )
    return candidates


def candidate_summary(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Summarize candidate coverage and statistics, with one row each for carriers and pairs."""
    stages = Stages.open(spark, source, settings)
    counts_by_level = {
        "carrier": first_outreach_counts(stages),
        "carrier_customer": customer_counts(stages),
    }
    carrier_profiles, pair_profiles = (
        build_profile(counts).withColumn("analysis_level", lit(level))
        for level, counts in counts_by_level.items()
    )
    profiles = add_placeholder_rows(
        carrier_profiles.unionByName(pair_profiles.select(*carrier_profiles.columns)),
        [{"analysis_level": level} for level in counts_by_level],
    )

    def null_unless_candidate(value: Column) -> Column:
        return when(is_candidate(thresholds), value)

    totals = median_and_sums(
        profiles.withColumn(
            "addresses", null_unless_candidate(col("unique_recipients"))
        ),
        ["analysis_level"],
        "addresses",
        profiles=isnotnull("total_emails").cast("int"),
        profile_emails=zeroifnull("total_emails"),
        emails=null_unless_candidate(col("total_emails")),
        shares=null_unless_candidate(col("top_recipient_pct")),
        scores=null_unless_candidate(automation_score()),
    )
    return totals.select(
        "analysis_level",
        "profiles",
        "profile_emails",
        col("count").alias("candidates"),
        percent(col("count"), col("profiles")).alias("coverage_pct"),
        try_divide("emails", "count").alias("avg_total_emails"),
        try_divide("shares", "count").alias("avg_top_pct"),
        try_divide("scores", "count").alias("avg_score"),
        col("median").alias("median_unique_recipients"),
    )


def automation_tiers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Assign each carrier an automation tier, a primary address and two fallbacks.

    Requests to 'high' carriers can be sent automatically. For 'medium' (the remaining candidates),
    the address needs manual approval; for 'low', one of the three is selected manually. 'too_few'
    indicates insufficient history.
    """
    profiles = build_short_profile(
        first_outreach_counts(Stages.open(spark, source, settings)), 3
    )
    top_pct = col("top_recipient_pct")
    total_emails = col("total_emails")
    tier = (
        when((top_pct > HIGH_TIER_PCT) & (total_emails >= HIGH_TIER_TOTAL), "high")
        .when(top_pct < thresholds.min_top_pct, "low")
        .when(total_emails >= thresholds.min_total, "medium")
        .otherwise("too_few")
    )
    return profiles.select(
        "carrier_code",
        tier.alias("tier"),
        total_emails,
        top_pct,
        get("recipients", 0).alias("primary_email"),
        get("recipients", 1).alias("secondary_email"),
        get("recipients", 2).alias("tertiary_email"),
        aggregate("recipient_percentages", lit(0.0), lambda acc, x: acc + x).alias(
            "top_three_pct"
        ),
    )


def threshold_sweep(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    min_totals: tuple[int, ...] = (5, 10, 20),
    min_top_pcts: tuple[int, ...] = (70, 80),
) -> DataFrame:
    """Compute the percentage of carriers and emails each threshold combination would automate."""

    def build_coverage_row(min_total: int, min_top_pct: int) -> RowSpec:
        meets_thresholds = is_candidate(Thresholds(min_total, min_top_pct))
        candidate_count = count_if(meets_thresholds)
        covered_emails = sum_or_zero(when(meets_thresholds, col("total_emails")))
        return {
            "min_total": min_total,
            "min_top_pct": min_top_pct,
            "candidates": candidate_count,
            "covered_emails": covered_emails,
            "carrier_coverage_pct": percent(candidate_count, count("*")),
            "email_coverage_pct": percent(covered_emails, F.sum("total_emails")),
        }

    profiles = build_profile(
        first_outreach_counts(Stages.open(spark, source, settings))
    )
    return aggregate_summary_rows(
        profiles,
        [build_coverage_row(*pair) for pair in product(min_totals, min_top_pcts)],
    )


def customer_dedicated_contacts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare each candidate pair's top address with its carrier's to flag dedicated contacts."""
    stages = Stages.open(spark, source, settings)
    candidate_pairs = build_profile(customer_counts(stages)).where(
        is_candidate(thresholds)
    )
    carrier_profiles = build_profile(first_outreach_counts(stages)).select(
        "carrier_code",
        col("top_recipient_email").alias("carrier_email"),
        col("top_recipient_pct").alias("carrier_pct"),
        is_candidate(thresholds).alias("carrier_is_candidate"),
    )
    return (
        lookup_join(candidate_pairs, carrier_profiles, ["carrier_code"])
        .select(
            "carrier_code",
            "partycode",
            col("top_recipient_email").alias("pair_email"),
            col("top_recipient_pct").alias("pair_pct"),
            "carrier_email",
            "carrier_pct",
            (col("carrier_email") != col("top_recipient_email")).alias("is_dedicated"),
            "carrier_is_candidate",
        )
        .fillna(False)
    )
