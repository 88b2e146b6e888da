"""Match messages to shipments using identifiers extracted from subjects and bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrays_overlap,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    nullif,
    size,
    sort_array,
    when,
)

from haulmail.functions.bodies import clean_body
from haulmail.functions.expressions import (
    empty_string_array,
    sorted_distinct,
    sum_or_zero,
)
from haulmail.functions.identifiers import (
    body_finds,
    merge_distinct_matches,
    subject_finds,
)
from haulmail.functions.ratios import percent
from haulmail.operators.joins import look_up_elements
from haulmail.settings import Settings

IDENTIFIER_COLUMNS = ("extracted_ids_subject", "extracted_ids_body")


def identifier_columns(
    settings: Settings, condition: Column | None = None
) -> dict[str, Column]:
    """Build the `IDENTIFIER_COLUMNS` for a raw event, before `limit_identifiers` is applied.

    Identifier extraction is the most expensive step. If `condition` is given, events that do not
    satisfy it skip extraction and get empty arrays.
    """
    subject, body = (
        col(column) if condition is None else when(condition, col(column))
        for column in ("subject", "email_text")
    )
    return extract_identifier_columns(
        subject, clean_body(body, settings.clean_by_line), settings
    )


def extract_identifier_columns(
    subject: Column, cleaned_body: Column, settings: Settings
) -> dict[str, Column]:
    """Build the `IDENTIFIER_COLUMNS` from a subject and an already cleaned body."""
    subject_ids = merge_distinct_matches(subject_finds(subject, settings.load_prefixes))
    body_ids = empty_string_array()
    if settings.search_bodies:
        body_ids = merge_distinct_matches(
            body_finds(cleaned_body, settings.load_prefixes)
        )
    return dict(zip(IDENTIFIER_COLUMNS, (subject_ids, body_ids)))


def truncate_identifiers(identifiers: Column, settings: Settings) -> Column:
    """Return the first ``body_identifier_limit`` identifiers, or all if no limit is set."""
    limit = settings.body_identifier_limit
    return identifiers if limit is None else F.slice(identifiers, 1, limit)


def limit_identifiers(df: DataFrame, settings: Settings) -> DataFrame:
    """Truncate body identifiers and record the number dropped in ``identifiers_cut``."""
    body_ids = col("extracted_ids_body")
    retained_ids = truncate_identifiers(body_ids, settings)
    return df.withColumns(
        {
            "extracted_ids_body": retained_ids,
            "identifiers_cut": size(body_ids) - size(retained_ids),
        }
    )


def truncation_metrics() -> dict[str, Column]:
    """Return aggregates for the bodies truncated and identifiers dropped by `limit_identifiers`."""
    dropped_count = col("identifiers_cut")
    return {
        "bodies_cut": count_if(dropped_count > 0),
        "identifiers_cut": sum_or_zero(dropped_count),
    }


def all_identifiers() -> Column:
    """Return the union of subject and body identifiers in ascending order."""
    return sort_array(array_union("extracted_ids_subject", "extracted_ids_body"))


def match_shipments(
    messages: DataFrame, lookup: DataFrame, key: str = "message_id"
) -> DataFrame:
    """Enrich each message with the loads, customers and carriers that match its identifiers.

    The array columns contain all matches. ``carrier_code`` and ``carrier_name`` come from the
    smallest matched reference number, and ``match_source`` indicates whether the subject, body or
    both matched. ``load_carriers`` pairs each load with its carrier.

    Args:
        messages: One row per `key`, with the `identifier_columns`.
        lookup: The result of `shipments.resolve_refnums`.
        key: The column that identifies a message.
    """
    matched_refnums = col("hits.refnum")
    in_subject = arrays_overlap(matched_refnums, "extracted_ids_subject")
    in_body = arrays_overlap(matched_refnums, "extracted_ids_body")
    source = (
        when(in_subject & in_body, "both")
        .when(in_subject, "subject")
        .when(in_body, "body")
    )
    return look_up_elements(messages, key, all_identifiers(), lookup, "hits").select(
        *messages.columns,
        all_identifiers().alias("extracted_identifiers"),
        matched_refnums.alias("matched_refnums"),
        sorted_distinct(col("hits.loadnumber").cast("array<string>")).alias(
            "loadnumbers"
        ),
        sorted_distinct("hits.partycode").alias("partycodes"),
        sorted_distinct("hits.carrier_code").alias("carrier_codes"),
        sorted_distinct("hits.carrier_name").alias("carrier_names"),
        get("hits.carrier_code", 0).alias("carrier_code"),
        get("hits.carrier_name", 0).alias("carrier_name"),
        size("hits").alias("match_count"),
        source.alias("match_source"),
        arrays_zip("hits.loadnumber", "hits.carrier_code").alias("load_carriers"),
    )


def is_matched() -> Column:
    """Return whether a message matches at least one known shipment."""
    return col("match_count") > 0


def match_metrics() -> dict[str, Column]:
    """Return aggregate extraction and match metrics for the output of `match_shipments`."""
    message_count = count("*")
    matched_count = count_if(is_matched())
    subject_count, body_count, both_count = (
        count_if(col("match_source") == source)
        for source in ("subject", "body", "both")
    )
    nonzero_match_count = nullif(col("match_count"), lit(0))
    return {
        "messages": message_count,
        "with_subject_ids": count_if(size("extracted_ids_subject") > 0),
        "with_body_ids": count_if(size("extracted_ids_body") > 0),
        "with_any_ids": count_if(size("extracted_identifiers") > 0),
        "matched": matched_count,
        "unmatched": message_count - matched_count,
        "with_carrier": count("carrier_code"),
        "matched_subject": subject_count,
        "matched_body": body_count,
        "matched_both": both_count,
        "body_extra_value": body_count + both_count - subject_count,
        "total_loadnumbers": sum_or_zero(size("loadnumbers")),
        "total_partycodes": sum_or_zero(size("partycodes")),
        "match_rate_pct": percent(matched_count, message_count),
        "avg_identifiers": avg(size("extracted_identifiers")),
        "avg_matches": avg("match_count"),
        "avg_matches_when_matched": avg(nonzero_match_count),
        "max_matches": F.max(nonzero_match_count),
    }
