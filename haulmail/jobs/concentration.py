"""Reports on how concentrated each carrier's email volume is across addresses.

The six analysis jobs write their profiles as CSV, sorted by concentration in descending order. The
recipient analyses also log match rates and the message count after each filter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    nullif,
    posexplode,
    when,
)

from haulmail.functions.expressions import sum_or_zero
from haulmail.operators.aggregates import aggregate_summary_rows
from haulmail.operators.joins import lookup_join
from haulmail.operators.ordering import top_rows
from haulmail.plans import contacts
from haulmail.plans.attribution import backfill, conversation_loads, with_owners
from haulmail.plans.contacts import CARRIER_COLUMNS
from haulmail.plans.messages import report_funnel
from haulmail.plans.profiles import (
    RECIPIENT,
    SENDER,
    build_profile,
    build_short_profile,
)
from haulmail.plans.stages import Stages
from haulmail.reporting import log_metrics, reported
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources.flat_files import write_csv
from haulmail.sources.warehouse import Source
from haulmail.sources.workspace import materialize, scratch_path

NO_CUSTOMER = "NO_PARTYCODE"

# Minimum share, in percent, for the top address to count as a dedicated or primary contact.
DEDICATED_PCT, PRIMARY_PCT = 80, 40

_NUM_TOP_CARRIERS_REPORTED = 5


def carrier_recipient_analysis(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Profile external recipients of staff email on each carrier's loads, including follow-ups."""
    counts = contacts.recipient_counts(
        Stages.open(spark, source, settings).enriched, CARRIER_COLUMNS
    )
    profiles = _write_profiles(
        _build_address_profiles(counts, RECIPIENT), RECIPIENT, CARRIER_COLUMNS, output
    )
    _report_top_carriers(profiles)
    return profiles


def carrier_sender_analysis(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Profile external senders of email on each carrier's loads, regardless of their employer."""
    stages = Stages.open(spark, source, settings, internal_senders_only=False)
    counts = contacts.sender_counts(
        stages.without_recipients().matched_inbound(), CARRIER_COLUMNS
    )
    profiles = _write_profiles(
        _build_address_profiles(counts, SENDER), SENDER, CARRIER_COLUMNS, output
    )
    _report_top_carriers(profiles)
    return profiles


def customer_set_recipient_analysis(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Profile recipients by carrier and the conversation's set of customers."""
    keys = (*CARRIER_COLUMNS, "partycode")
    messages = _with_customer_set(Stages.open(spark, source, settings).enriched)
    counts = contacts.recipient_counts(messages, keys)
    return _write_profiles(
        _build_address_profiles(counts, RECIPIENT), RECIPIENT, keys, output
    )


def customer_set_sender_analysis(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Profile external senders by carrier and the conversation's set of customers."""
    keys = (*CARRIER_COLUMNS, "partycode")
    stages = Stages.open(spark, source, settings, internal_senders_only=False)
    counts = contacts.sender_counts(
        _with_customer_set(stages.without_recipients().enriched), keys
    )
    return _write_profiles(
        _build_address_profiles(counts, SENDER), SENDER, keys, output
    )


def first_outreach_carrier_analysis(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Profile first-outreach recipients by carrier, counting each message once per load."""
    stages = Stages.open(spark, source, settings)
    loads = with_owners(conversation_loads(stages.enriched), stages.links)
    report_funnel(stages.enriched)
    profiles = _build_address_profiles(
        contacts.first_outreach_counts(stages, loads), RECIPIENT
    )
    return _write_profiles(
        contacts.with_carrier_name(profiles, stages), RECIPIENT, CARRIER_COLUMNS, output
    )


def carrier_customer_recipient_analysis(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Profile first-outreach recipients by carrier-customer pair."""
    stages = Stages.open(spark, source, settings)
    report_funnel(stages.enriched)
    keys = (*CARRIER_COLUMNS, "partycode", "partyname")
    customer_names = stages.links.groupBy("partycode").agg(
        F.min("partyname").alias("partyname")
    )
    counts = lookup_join(
        contacts.customer_counts(stages), customer_names, ["partycode"]
    )
    pairs = build_profile(counts.select(*keys, "address", "emails")).drop("top_emails")
    pairs = _write_profiles(pairs, RECIPIENT, keys, output)
    dedicated_stats = pairs.where(_is_dedicated()).agg(
        count("*").alias("pairs"), avg("total_emails").alias("avg_total_emails")
    )
    log_metrics(
        f"pairs with a top share of {DEDICATED_PCT}% or more",
        **dedicated_stats.first().asDict(),
    )
    return pairs


def top_carrier_contacts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    top_n: int = 20,
    max_addresses: int = 10,
) -> DataFrame:
    """Return the `top_n` carriers by recipient concentration, each with its top recipients."""
    messages = Stages.open(spark, source, settings).matched_outbound()
    counts = contacts.recipient_counts(messages, ["carrier_code"])
    return _rank_by_concentration(counts, RECIPIENT, top_n, max_addresses)


def top_carrier_senders(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    top_n: int = 20,
    max_addresses: int = 10,
) -> DataFrame:
    """Return the `top_n` carriers by inbound sender concentration, each with its top senders."""
    stages = Stages.open(spark, source, settings, internal_senders_only=False)
    counts = contacts.sender_counts(
        stages.without_recipients().matched_inbound(), ["carrier_code"]
    )
    return _rank_by_concentration(counts, SENDER, top_n, max_addresses)


def high_concentration_pairs(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return carrier-customer pairs with a dedicated contact, regardless of email volume."""
    pairs = build_profile(
        contacts.customer_counts(Stages.open(spark, source, settings))
    )
    return pairs.where(_is_dedicated()).select(
        *CARRIER_COLUMNS,
        "partycode",
        "top_recipient_email",
        "top_recipient_pct",
        "total_emails",
    )


def concentration_bands(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count carrier-customer pairs by band: dedicated contact, primary contact or shared pool."""
    pairs = build_profile(
        contacts.customer_counts(Stages.open(spark, source, settings))
    )
    has_primary = col("top_recipient_pct") >= PRIMARY_PCT
    band_conditions = {
        "dedicated": _is_dedicated(),
        "primary_backup": has_primary & ~_is_dedicated(),
        "shared_pool": ~has_primary,
    }
    return aggregate_summary_rows(
        pairs,
        [
            {
                "band": band,
                "pairs": count_if(in_band),
                "carriers": count_distinct(when(in_band, col("carrier_code"))),
                "total_emails": sum_or_zero(when(in_band, col("total_emails"))),
                "avg_total_emails": avg(when(in_band, col("total_emails"))),
            }
            for band, in_band in band_conditions.items()
        ],
    )


def _is_dedicated() -> Column:
    return col("top_recipient_pct") >= DEDICATED_PCT


def _rank_by_concentration(
    counts: DataFrame, role: str, top_n: int, max_addresses: int
) -> DataFrame:
    sort_keys = [-col(f"top_{role}_pct"), -col("total_emails"), "carrier_code"]
    return (
        top_rows(
            build_short_profile(counts, max_addresses, role),
            sort_keys,
            top_n,
            "carrier_rank",
        )
        .select("*", posexplode(arrays_zip(f"{role}s", f"{role}_percentages")))
        .select(
            "carrier_rank",
            (col("pos") + 1).alias(f"{role}_rank"),
            "carrier_code",
            "total_emails",
            col(f"col.{role}s").alias(f"{role}_email"),
            col(f"col.{role}_percentages").alias(f"{role}_pct"),
        )
    )


def _with_customer_set(matched: DataFrame) -> DataFrame:
    customers = nullif(concat_ws(",", "partycodes_final"), lit(""))
    return backfill(matched).withColumn(
        "partycode", coalesce(customers, lit(NO_CUSTOMER))
    )


def _build_address_profiles(counts: DataFrame, role: str) -> DataFrame:
    return build_profile(counts, role).drop(f"top_{role}_email", "top_emails")


def _write_profiles(
    profiles: DataFrame, role: str, keys: Sequence[str], output: str | None
) -> DataFrame:
    metrics = {"profiles": count("*"), "total_emails": sum_or_zero("total_emails")}
    with reported(profiles, f"{role} profiles", **metrics) as observed:
        profiles = materialize(observed, "profiles")
    sorted_profiles = profiles.orderBy(
        desc(f"top_{role}_pct"), desc("total_emails"), *keys
    )
    write_csv(
        sorted_profiles, output or scratch_path(profiles.sparkSession, "profiles.csv")
    )
    return profiles


def _report_top_carriers(profiles: DataFrame) -> None:
    totals = profiles.select("carrier_code", "total_emails")
    top_carriers = totals.orderBy(desc("total_emails"), "carrier_code").take(
        _NUM_TOP_CARRIERS_REPORTED
    )
    log_metrics("busiest carriers", total_emails=dict(top_carriers))
