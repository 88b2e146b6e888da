"""Email and shipment extracts for downstream consumers."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, length, substring

from haulmail.functions.addresses import domain_of
from haulmail.functions.expressions import sum_or_zero
from haulmail.functions.text import remove_line_feeds
from haulmail.plans import shipments
from haulmail.plans.attribution import backfill
from haulmail.plans.extract import (
    email_extract,
    merge_duplicate_events,
    narrow_events,
    with_clean_bodies,
    with_event_columns,
)
from haulmail.plans.matching import (
    truncation_metrics,
    extract_identifier_columns,
    limit_identifiers,
    match_shipments,
)
from haulmail.plans.messages import deduplicate_messages
from haulmail.plans.stages import Stages
from haulmail.reporting import log_metrics, reported
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources import flat_files
from haulmail.sources.sql_files import (
    EMAIL_EXTRACT_SQL,
    REFERENCE_EXTRACT_SQL,
    run_sql_file,
    standard_parameters,
)
from haulmail.sources.warehouse import Source, open_source
from haulmail.sources.workspace import materialize, scratch_path


def tracking_email_extract(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write the period's tracking emails to Parquet with domain, staff flag and calendar columns.

    Excludes automated emails, emails without recipients and single-message conversations.
    Events that differ only in their recipients are merged into one row.
    """
    tables = open_source(spark, source)
    extract = email_extract(tables["email_events"], tables["dim_date"], settings)
    with reported(
        extract,
        "mail extract",
        rows=count("*"),
        first_sent_date=F.min("sent_date"),
        last_sent_date=F.max("sent_date"),
    ) as df:
        return flat_files.write_parquet(df, output or scratch_path(spark, "emails"))


def load_reference_extract(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write all reference numbers for single-carrier truckloads to Parquet.

    Each reference number is joined to its load, customer and carrier, giving one row per active
    booking and carrier record. The start date is the only setting that applies.
    """
    stages = Stages.open(spark, source, settings)
    references = stages.references.select(
        "loadnumber", "partycode", "partyname", "refnum"
    ).distinct()
    bookings = shipments.active_bookings(stages.tables).join(
        shipments.carrier_records(stages.tables), "carrier_code"
    )
    extract = references.join(bookings, "loadnumber").drop("equipment_type")
    with reported(extract, "reference extract", rows=count("*")) as df:
        return flat_files.write_parquet(df, output or scratch_path(spark, "references"))


def newline_free_extract(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the email extract for flat files, with no nulls or line feeds in string columns."""
    events = open_source(spark, source)["email_events"]
    text_columns = ("subject", "email_text", "classification")
    extract = with_event_columns(
        merge_duplicate_events(events, settings), events, settings, *text_columns
    ).select(
        "event_id",
        "conversation_id",
        "message_id",
        "subject",
        "email_text",
        "sender",
        domain_of(col("sender")).alias("sender_domain"),
        "classification",
        "time_sent_utc",
    )
    return extract.withColumns(
        {
            name: remove_line_feeds(name)
            for name, dtype in extract.dtypes
            if dtype == "string"
        }
    )


def sql_file_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    sql_file: str | Path = EMAIL_EXTRACT_SQL,
    parameters: Mapping[str, object] | None = None,
    limit: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run a SQL file against the source tables and export the result (default: emails from staff).

    The query can use the `standard_parameters` derived from the settings, plus `parameters`, which
    take precedence. The format is Parquet if `output` ends in ``.parquet`` and CSV otherwise.
    Overwrites any previous export at that path and returns the data read back from it.
    """
    query_parameters = standard_parameters(settings) | dict(parameters or {})
    result = run_sql_file(open_source(spark, source), sql_file, query_parameters, limit)
    log_metrics("SQL export columns", columns=result.columns)
    output = output or scratch_path(spark, "export.parquet")
    with reported(result, "SQL export", rows=count("*")) as df:
        return flat_files.write_by_suffix(df, output, replace=True)


def reference_sql_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Run the bundled SQL version of `load_reference_extract` through `sql_file_export`."""
    return sql_file_export(
        spark, source, settings, REFERENCE_EXTRACT_SQL, output=output
    )


def spreadsheet_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    cell_length: int | None = flat_files.SPREADSHEET_MAX_CELL_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Export each message with its cleaned body and its conversation's shipments as a spreadsheet.

    The raw body is excluded. The cleaned body is truncated to `cell_length` characters (by default,
    roughly the cell size limit) and truncation metrics are reported. None disables truncation.
    """
    stages = Stages.open(spark, source, settings)
    cleaned_events = with_clean_bodies(stages.events, settings)
    clean_text = col("email_text_clean")
    parsed_events = narrow_events(
        cleaned_events,
        settings,
        **extract_identifier_columns(col("subject"), clean_text, settings),
    )
    messages = limit_identifiers(
        deduplicate_messages(parsed_events, settings.own_domain), settings
    )
    with reported(
        match_shipments(messages, stages.lookup), "body search", **truncation_metrics()
    ) as df:
        matched_messages = materialize(df, "enriched")

    messages_with_text = with_event_columns(
        backfill(matched_messages),
        cleaned_events,
        settings,
        subject=remove_line_feeds("subject"),
        text=clean_text,
    )
    cell_text = (
        col("text") if cell_length is None else substring("text", 1, cell_length)
    )
    truncated_chars = length("text") - length(cell_text)
    metrics = {
        "rows_cut": count_if(truncated_chars > 0),
        "characters_cut": sum_or_zero(truncated_chars),
    }
    with reported(messages_with_text, "spreadsheet", rows=count("*"), **metrics) as df:
        sheet = _select_spreadsheet_columns(
            df.withColumn("email_text_clean", cell_text)
        )
        return flat_files.write_spreadsheet(
            sheet, output or scratch_path(spark, "messages.csv")
        )


def _select_spreadsheet_columns(messages: DataFrame) -> DataFrame:
    return messages.select(
        "message_id",
        "conversation_id",
        "time_sent_utc",
        "subject",
        "email_text_clean",
        *[
            concat_ws(",", name).alias(name)
            for name in ("loadnumbers_final", "partycodes_final", "carrier_code_final")
        ],
    )
