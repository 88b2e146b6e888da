"""Jobs that classify external domains and senders and detect potentially misdirected email."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    sort_array,
    transform,
    when,
)

from haulmail.functions.addresses import (
    INBOUND,
    INTERNAL,
    OUTBOUND,
    domain_of,
    extract_external_domains,
)
from haulmail.operators.aggregates import explode_with_lead_flag
from haulmail.operators.joins import lookup_join
from haulmail.plans import address_book
from haulmail.plans.messages import has_direction
from haulmail.plans.stages import Stages
from haulmail.reporting import reported
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources.warehouse import Source
from haulmail.sources.workspace import materialize


def carrier_recipient_domains(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the external recipient domains of email about each carrier's loads."""
    stages = Stages.open(spark, source, settings)
    messages = stages.match(stages.searched().where(~has_direction(INTERNAL)))
    domains = extract_external_domains(col("recipient"), settings.own_domain)
    return (
        explode_with_lead_flag(
            messages.where("carrier_code IS NOT NULL"), domains, "domain"
        )
        .groupBy("carrier_code", "domain")
        .agg(count_if("is_lead").alias("messages"))
        .groupBy("carrier_code")
        .agg(
            F.sum("messages").alias("messages"),
            sort_array(collect_list("domain")).alias("domains"),
            count("domain").alias("domain_count"),
        )
    )


def domain_overlap_by_sender_type(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count messages from staff and from external senders for each external recipient domain."""
    domains = extract_external_domains(col("recipient"), settings.own_domain)
    has_outbound = col("outbound_messages") > 0
    has_inbound = col("inbound_messages") > 0
    domain_counts = (
        Stages.open(spark, source, settings)
        .messages.select("direction", explode(domains).alias("domain_name"))
        .groupBy("domain_name")
        .agg(
            *[
                count_if(has_direction(direction)).alias(f"{direction}_messages")
                for direction in (OUTBOUND, INBOUND)
            ]
        )
        .withColumn("in_both", has_outbound & has_inbound)
    )
    with reported(
        domain_counts,
        "recipient domains",
        from_staff=count_if(has_outbound),
        from_outside=count_if(has_inbound),
        from_both=count_if("in_both"),
    ) as observed:
        return materialize(observed, "domains")


def cross_carrier_recipients(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count staff messages about one carrier's load that were sent to another carrier's domain.

    These indicate an incorrect match, a rebooked load or affiliated carriers.
    """
    stages = Stages.open(spark, source, settings)
    domains = array_distinct(transform("external_recipients", domain_of))
    outbound = stages.matched_outbound().where("carrier_code IS NOT NULL")
    domain_owners = address_book.carrier_domains(stages.tables)
    message_domains = outbound.withColumn("domain_name", explode(domains))
    return (
        lookup_join(message_domains, domain_owners, ["domain_name"], "inner")
        .where(~array_contains("carrier_codes", col("owner_code")))
        .groupBy("carrier_code", "domain_name", "owner_code")
        .agg(
            count("*").alias("messages"),
            count_distinct("conversation_id").alias("conversations"),
        )
    )


def external_sender_roles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each external sender as a carrier or customer contact and record the match basis.

    The role is looked up in the address book by address, falling back to the domain when all of
    that domain's listed addresses have the same role.
    """
    stages = Stages.open(spark, source, settings).without_recipients()
    senders = (
        stages.messages.where("external_sender IS NOT NULL")
        .groupBy(col("external_sender").alias("address"))
        .agg(count("*").alias("messages"))
        .withColumn("domain_name", domain_of(col("address")))
    )
    roles = address_book.listed_roles(stages.tables)
    sender_roles = senders.join(roles, "address", "left")
    match_basis = (
        when(isnotnull("listed_role"), "address")
        .when(isnotnull("domain_role"), "domain")
        .otherwise("none")
    )
    return lookup_join(
        sender_roles, address_book.domain_roles(roles), ["domain_name"]
    ).select(
        col("address").alias("sender_email"),
        coalesce("listed_role", "domain_role", lit("unknown")).alias("sender_role"),
        match_basis.alias("basis"),
        "messages",
    )
