"""Jobs that build the crosswalk from reference numbers to loads and report ambiguities and gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    size,
    sort_array,
    when,
)

from haulmail.functions.addresses import INBOUND, OUTBOUND
from haulmail.operators.joins import lookup_join
from haulmail.operators.ordering import join_previous
from haulmail.plans import shipments
from haulmail.plans.matching import all_identifiers
from haulmail.plans.messages import has_direction
from haulmail.plans.stages import Stages
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources.warehouse import Source, open_source
from haulmail.sources.workspace import materialize


def load_crosswalk(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per load, customer and carrier name, with all its raw reference numbers."""
    stages = Stages.open(spark, source, settings)
    grouped_refnums = stages.references.groupBy(
        "loadnumber", "partycode", "carrier_code"
    ).agg(
        F.min("partyname").alias("partyname"),
        sort_array(collect_set("refnum")).alias("refnums"),
    )
    carrier_names = shipments.carrier_records(stages.tables).distinct()
    return lookup_join(
        grouped_refnums, carrier_names, ["carrier_code"], "inner"
    ).select(
        "loadnumber",
        "partycode",
        "carrier_code",
        "carrier_name",
        "partyname",
        "refnums",
    )


def crosswalk_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a one-row summary of crosswalk size and reference number counts per entry."""
    return load_crosswalk(spark, source, settings).agg(
        count("*").alias("entries"),
        count_distinct("loadnumber").alias("loads"),
        count_distinct("partycode").alias("customers"),
        count_distinct("carrier_code").alias("carriers"),
        avg(size("refnums")).alias("avg_refnums"),
        F.max(size("refnums")).alias("max_refnums"),
    )


def refnum_lookup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the email-matching lookup from each uppercased reference number to one shipment."""
    return Stages.open(spark, source, settings).lookup


def ambiguous_refnums(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return reference numbers that map to multiple loads and can cause incorrect matches."""
    return (
        shipments.normalize_references(Stages.open(spark, source, settings).references)
        .groupBy("refnum")
        .agg(
            count_distinct("loadnumber").alias("load_count"),
            count_distinct("partycode").alias("customer_count"),
            count_distinct("carrier_code").alias("carrier_count"),
            F.max("loadnumber").alias("winning_loadnumber"),
        )
        .where("load_count > 1")
    )


def multi_carrier_loads(spark: SparkSession, source: Source) -> DataFrame:
    """Return loads excluded from the crosswalk because multiple carriers have active bookings."""
    return (
        shipments.carrier_bookings(open_source(spark, source))
        .groupBy("loadnumber")
        .agg(
            sort_array(collect_set("carrier_code")).alias("carrier_codes"),
            count("*").alias("booking_rows"),
        )
        .where(size("carrier_codes") > 1)
    )


def missing_crosswalk_loads(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return known loads mentioned in email but missing from the crosswalk, with the reason."""
    stages = Stages.open(spark, source, settings).without_recipients()
    loads = stages.tables["activity"].select("loadnumber").distinct()
    missing_loads = loads.join(
        stages.links.select("loadnumber").distinct(), "loadnumber", "anti"
    )
    missing_identifiers = missing_loads.withColumn(
        "identifier", col("loadnumber").cast("string")
    )
    mentions = stages.searched().select(
        "conversation_id", explode(all_identifiers()).alias("identifier")
    )
    mention_counts = (
        lookup_join(mentions, missing_identifiers, ["identifier"], "inner")
        .groupBy("loadnumber")
        .agg(
            count("*").alias("messages"),
            count_distinct("conversation_id").alias("conversations"),
        )
    )
    carrier_counts = (
        shipments.carrier_bookings(stages.tables)
        .groupBy("loadnumber")
        .agg(count_distinct("carrier_code").alias("carrier_count"))
    )
    reason = (
        when(col("carrier_count") == 0, "no_carrier")
        .when(col("carrier_count") > 1, "several_carriers")
        .otherwise("no_customer_link")
    )
    load_stats = mention_counts.join(carrier_counts, "loadnumber", "left").fillna(
        0, ["carrier_count"]
    )
    return load_stats.withColumn("reason", reason)


def time_aware_reference_match(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve each matched reference number to its latest load as of the message's send time.

    Customers reuse reference numbers, and the standard lookup always picks the highest load number.
    ``differs`` flags matches where that lookup returns the wrong load or one not yet created.
    """
    stages = Stages.open(spark, source, settings).without_recipients()
    creation_times = (
        shipments.live(stages.tables["activity"])
        .groupBy("loadnumber")
        .agg(F.min("createdatetime").alias("time"))
    )
    timestamped_links = lookup_join(
        stages.links, creation_times, ["loadnumber"], "inner"
    )
    references = shipments.normalize_references(
        shipments.load_references(stages.tables, timestamped_links)
    )
    candidates = references.select(
        "refnum", "time", "loadnumber", "carrier_code"
    ).distinct()
    candidates = materialize(candidates, "candidates")

    mentions = stages.searched().select(
        "message_id",
        col("time_sent_utc").alias("time"),
        explode(all_identifiers()).alias("refnum"),
    )
    max_loadnumbers = candidates.groupBy("refnum").agg(
        F.max("loadnumber").alias("lookup_loadnumber")
    )
    matches = lookup_join(mentions, max_loadnumbers, ["refnum"], "inner")
    return join_previous(matches, candidates, ["refnum"], "time", "current").select(
        "message_id",
        "refnum",
        "current.loadnumber",
        "current.carrier_code",
        "lookup_loadnumber",
        (~equal_null("current.loadnumber", "lookup_loadnumber")).alias("differs"),
    )


def load_email_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the tracking messages matched to each crosswalk load, including loads with none."""
    stages = Stages.open(spark, source, settings)
    count_exprs = {
        "messages": count("*"),
        "outbound_messages": count_if(has_direction(OUTBOUND)),
        "inbound_messages": count_if(has_direction(INBOUND)),
        "conversations": count_distinct("conversation_id"),
    }
    message_stats = (
        stages.matched()
        .withColumn("loadnumber", explode(col("loadnumbers").cast("array<bigint>")))
        .groupBy("loadnumber")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.min("time_sent_utc").alias("first_sent_utc"),
            F.max("time_sent_utc").alias("last_sent_utc"),
        )
    )
    loads = stages.links.select("loadnumber", "carrier_code").distinct()
    return loads.join(message_stats, "loadnumber", "left").fillna(0, list(count_exprs))
