"""Data quality checks for raw email events, shipment tables and the email extract."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_contains,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    when,
)

from haulmail.functions.addresses import has_recipient
from haulmail.functions.bodies import clean_body
from haulmail.functions.expressions import sum_or_zero
from haulmail.functions.ratios import percent
from haulmail.functions.text import remove_line_feeds
from haulmail.functions.times import utc_date
from haulmail.operators.joins import lookup_join
from haulmail.plans.extract import merge_duplicate_events
from haulmail.plans.shipments import ORDER_PARTY_ENTITY
from haulmail.reporting import reported
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources.flat_files import write_parquet
from haulmail.sources.warehouse import Source, Warehouse, open_source
from haulmail.sources.workspace import scratch_path

# Foreign keys used by the crosswalk joins, mapping child column to parent column.
_SHIPMENT_FOREIGN_KEYS = {
    "activity.ordernumber": "customer_order.customerordernumber",
    "order_party.customerorderid": "customer_order.customerorderid",
    "order_party.partynumber": "party.partynumber",
    "reference_number.foreignid": "order_party.orderpartyid",
    "load_book.load_num": "activity.loadnumber",
    "load_book.carrier_code": "party.partycode",
}


def email_event_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate and validate email events, and return the quarantined ones.

    Full records are written in a single pass to the ``verdict=sound`` and ``verdict=quarantined``
    partitions of `output`, along with their failure ``reasons`` and ``deliveries`` count.

    Raises:
        SchemaMismatch: A column of the event log is missing or has the wrong type.
    """
    tables = open_source(spark, source)
    tables.check("email_events")
    events = tables["email_events"]
    distinct_events = events.groupBy("event_id").agg(
        *[any_value(name).alias(name) for name in events.columns if name != "event_id"],
        count("*").alias("deliveries"),
    )
    error_conditions = _event_error_conditions()
    reasons = array_compact(
        array(
            *[when(error_conditions[name], name) for name in sorted(error_conditions)]
        )
    )
    is_valid = size("reasons") == 0
    validated_events = (
        distinct_events.join(_find_conflicting_events(events), "event_id", "left")
        .select(*distinct_events.columns, reasons.alias("reasons"))
        .withColumn("verdict", when(is_valid, "sound").otherwise("quarantined"))
    )
    error_counts = {
        name: count_if(array_contains("reasons", name)) for name in error_conditions
    }
    with reported(
        validated_events, "event validation", sound=count_if(is_valid), **error_counts
    ) as df:
        stored_events = write_parquet(
            df, output or scratch_path(spark, "validated"), ["verdict"]
        )
    quarantined_events = stored_events.where("verdict = 'quarantined'")
    return quarantined_events.select("event_id", "message_id", "reasons", "deliveries")


def _event_error_conditions() -> dict[str, Column]:
    def is_empty(column: str) -> Column:
        return isnull(column) | (col(column) == "")

    return {
        "no_sent_time": isnull("time_sent_utc"),
        "received_before_sent": col("time_received_utc") < col("time_sent_utc"),
        "bad_sender": isnull("sender") | ~col("sender").contains("@"),
        "no_recipient": ~has_recipient(col("recipients")),
        "bad_recipient": exists("recipients", lambda address: ~address.contains("@")),
        "no_classification": is_empty("classification"),
        "no_content": is_empty("subject") & is_empty("email_text"),
        "conversation_conflict": col("in_conflict"),
    }


def _find_conflicting_events(events: DataFrame) -> DataFrame:
    """Find events whose message has multiple conversation IDs, without reading email bodies."""
    conflicting_messages = (
        events.groupBy("message_id")
        .agg(
            (F.min("conversation_id") != F.max("conversation_id")).alias("in_conflict")
        )
        .where("in_conflict")
    )
    conflicting_events = lookup_join(
        events, conflicting_messages, ["message_id"], "inner"
    )
    return conflicting_events.groupBy("event_id").agg(
        bool_or("in_conflict").alias("in_conflict")
    )


def shipment_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the non-deleted rows dropped by each foreign key join in the crosswalk, by cause."""
    tables = open_source(spark, source)
    audits = [
        _audit_foreign_key(tables, child, parent)
        for child, parent in _SHIPMENT_FOREIGN_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, audits)


def _audit_foreign_key(
    tables: Warehouse, child_column: str, parent_column: str
) -> DataFrame:
    """Count child rows by link status, using a union and per-key counts to avoid join fan-out."""
    child_keys = (
        _select_keys(tables, child_column)
        .where("is_live")
        .select("key", lit(1).alias("children"))
    )
    key_stats = (
        child_keys.unionByName(
            _select_keys(tables, parent_column), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(
            F.sum("children").alias("children"),
            bool_or("is_live").alias("parent_is_live"),
        )
    )
    has_key = isnotnull("key")
    parent_is_live = col("parent_is_live")
    conditions = {
        "child_rows": lit(True),
        "null_keys": ~has_key,
        "no_parent": has_key & parent_is_live.isNull(),
        "deleted_parent": has_key & ~parent_is_live,
        "linked": has_key & parent_is_live,
    }
    return key_stats.agg(
        lit(child_column).alias("link_name"),
        *[
            sum_or_zero(when(condition, col("children"))).alias(name)
            for name, condition in conditions.items()
        ],
    )


def _select_keys(tables: Warehouse, qualified_column: str) -> DataFrame:
    table_name, key_column = qualified_column.split(".")
    table = tables[table_name]
    if table_name == "reference_number":
        table = table.where(col("entityid") == ORDER_PARTY_ENTITY)
    is_live = (
        col("is_deleted").eqNullSafe(0) if "is_deleted" in table.columns else lit(True)
    )
    return table.select(col(key_column).alias("key"), is_live.alias("is_live"))


def extract_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with the extract's size, date range and body length reduction from cleaning."""
    extract = merge_duplicate_events(
        open_source(spark, source)["email_events"],
        settings,
        raw_length=length(remove_line_feeds("email_text")),
        clean_length=length(clean_body("email_text", settings.clean_by_line)),
    )
    avg_raw = avg("raw_length")
    avg_clean = avg("clean_length")
    return extract.agg(
        count("*").alias("row_count"),
        count_distinct("message_id").alias("messages"),
        count_distinct("conversation_id").alias("conversations"),
        utc_date(F.min("time_sent_utc")).alias("first_sent_date"),
        utc_date(F.max("time_sent_utc")).alias("last_sent_date"),
        avg_raw.alias("avg_raw_length"),
        avg_clean.alias("avg_clean_length"),
        when(avg_raw == 0, 0.0)
        .otherwise(percent(avg_raw - avg_clean, avg_raw))
        .alias("reduction_pct"),
    )


def repeated_messages(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return duplicate messages in the extract, with distinct counts showing how they differ."""
    extract = merge_duplicate_events(
        open_source(spark, source)["email_events"],
        settings,
        # Wrap in an array so that count_distinct counts null as a distinct value.
        label=array("classification"),
        mailbox_list=array("mailboxes"),
    )
    return (
        extract.groupBy("message_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("conversation_id").alias("conversation_count"),
            count_distinct("label").alias("classification_count"),
            count_distinct("mailbox_list").alias("mailbox_list_count"),
        )
        .where("row_count > 1")
    )
