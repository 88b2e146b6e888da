"""Email activity for the broker's mailboxes, workers and branches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    instr,
    lit,
    lower,
    substr,
    try_divide,
    zeroifnull,
)

from haulmail.functions.addresses import OUTBOUND
from haulmail.functions.expressions import sorted_distinct
from haulmail.functions.times import utc_month
from haulmail.operators.joins import look_up_elements, lookup_join
from haulmail.operators.ordering import last_per_key
from haulmail.plans.extract import working_days
from haulmail.plans.messages import has_direction, with_first_outreach
from haulmail.plans.stages import Stages
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources.warehouse import Source, Warehouse, open_source

INDIVIDUAL, SHARED = "Individual", "Shared"
NO_BRANCH = "NO_BRANCH"


def mailbox_types(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each mailbox in the event log as individual or shared, and count its messages.

    The type is derived from the worker table because the type recorded on events is unreliable.
    """
    tables = open_source(spark, source)
    mailboxes = (
        _get_mailbox_messages(tables["email_events"])
        .groupBy("mailbox_name")
        .agg(count_distinct("message_id").alias("messages"))
    )
    individual_mailboxes = _get_workers(tables).select(
        "mailbox_name", lit(INDIVIDUAL).alias("mailbox_type")
    )
    return (
        mailboxes.join(individual_mailboxes.distinct(), "mailbox_name", "left")
        .select("mailbox_name", "mailbox_type", "messages")
        .fillna(SHARED, ["mailbox_type"])
    )


def worker_email_attribution(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each tracking message to the worker who sent it and the workers who received it."""
    stages = Stages.open(spark, source, settings)
    workers = _get_latest_worker_per_address(stages.tables)
    logins = workers.select("address", "seven_letter")
    messages = look_up_elements(
        stages.messages, "message_id", "recipient", logins, "got_by"
    )
    active_mailboxes = _get_mailbox_messages(stages.events).select(
        "mailbox_name", lit(INDIVIDUAL).alias("mailbox_type")
    )
    senders = workers.join(active_mailboxes.distinct(), "mailbox_name", "left")
    return lookup_join(
        messages, senders.withColumnRenamed("address", "sender"), ["sender"]
    ).select(
        "message_id",
        col("seven_letter").alias("sender_seven_letter"),
        "job_category",
        "branchcode",
        "rollupbranchname",
        sorted_distinct("got_by.seven_letter").alias("recipient_seven_letters"),
        coalesce("mailbox_type", lit(SHARED)).alias("sender_mailbox_type"),
    )


def branch_monthly_workload(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each branch's outbound tracking email volume per month and per working day.

    Emails from shared mailboxes and unknown senders are counted under 'NO_BRANCH'.
    """
    stages = Stages.open(spark, source, settings)
    sender_counts = (
        with_first_outreach(stages.messages.where(has_direction(OUTBOUND)))
        .groupBy(
            col("sender").alias("address"),
            utc_month("time_sent_utc").alias("month_start"),
        )
        .agg(
            count("*").alias("messages"), count_if("is_first_outreach").alias("firsts")
        )
    )
    branch_counts = (
        sender_counts.join(
            _get_latest_worker_per_address(stages.tables), "address", "left"
        )
        .fillna(NO_BRANCH, ["branchcode"])
        .groupBy("branchcode", "month_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("firsts").alias("first_outreaches"),
            count_distinct(lower("address")).alias("senders"),
        )
    )
    monthly_workdays = (
        working_days(stages.tables["dim_date"], settings)
        .selectExpr("monthstartdate AS month_start", "workdays")
        .distinct()
    )
    return branch_counts.join(monthly_workdays, "month_start", "left").select(
        *branch_counts.columns,
        zeroifnull("workdays").alias("workdays"),
        try_divide("messages", "workdays").alias("messages_per_workday"),
    )


def _get_workers(tables: Warehouse) -> DataFrame:
    """Return worker records with an address and a known branch, plus their individual mailbox."""
    address = col("address")
    domain_suffix = substr(address, greatest(instr(address, "@"), lit(1)))
    return (
        tables["worker"]
        .withColumnRenamed("email_address", "address")
        .where(address.isNotNull())
        .join(tables["dim_branch"], "branchcode")
        .withColumn("mailbox_name", concat("seven_letter", domain_suffix))
    )


def _get_latest_worker_per_address(tables: Warehouse) -> DataFrame:
    """Deduplicate workers by address, keeping the latest record for rehired workers."""
    return last_per_key(_get_workers(tables), ["address"], ["worker_id"])


def _get_mailbox_messages(events: DataFrame) -> DataFrame:
    mailbox_messages = events.select("message_id", inline("mailboxes"))
    return mailbox_messages.where("mailbox_id IS NOT NULL AND mailbox_name IS NOT NULL")
