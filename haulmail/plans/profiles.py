"""Contact profiles: the distribution of emails across addresses, per carrier or other group.

Profiles are built from pre-aggregated ``emails`` counts, with one row per group and ``address``.
All other columns are grouping keys. Downstream steps therefore process at most one row per
address in a group, regardless of its email volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from haulmail.functions.ratios import confidence_score, rounded_percent
from haulmail.operators.ordering import top_per_key
from haulmail.settings import Thresholds

RECIPIENT, SENDER = "recipient", "sender"


def count_addresses(
    df: DataFrame, keys: Sequence[str], addresses: Column | str
) -> DataFrame:
    """Explode `addresses` and count occurrences per group and address, including duplicates."""
    exploded = df.select(*keys, explode(addresses).alias("address"))
    return exploded.groupBy(*keys, "address").agg(count("*").alias("emails"))


def top_address_value(value: Column | str = "address") -> Column:
    """Aggregate counts to the most frequent address's `value`. Ties go to the smallest address."""
    return min_by(value, struct(-col("emails"), "address"))


def build_profile(counts: DataFrame, role: str = RECIPIENT) -> DataFrame:
    """Return one row per group with its addresses and their percentages, by descending count.

    Output columns are named after the address `role`. For recipients they are
    ``recipients``, ``recipient_percentages``, ``total_emails``, ``unique_recipients``,
    ``top_recipient_pct``, ``top_recipient_email`` and ``top_emails``. Only the two array columns
    require collecting a group's addresses, and Spark prunes them if they are not selected.
    """
    keys = _group_columns(counts)
    ranking = sort_array(collect_list(struct(-col("emails"), "address", "emails")))
    groups = counts.groupBy(*keys).agg(
        ranking.alias("ranking"),
        F.sum("emails").alias("total_emails"),
        count("*").alias("unique"),
        top_address_value().alias("top_address"),
        F.max("emails").alias("top_emails"),
    )
    return groups.select(
        *keys,
        col("ranking.address").alias(f"{role}s"),
        transform("ranking.emails", _percent_of_total).alias(f"{role}_percentages"),
        "total_emails",
        col("unique").alias(f"unique_{role}s"),
        _percent_of_total(col("top_emails")).alias(f"top_{role}_pct"),
        col("top_address").alias(f"top_{role}_email"),
        "top_emails",
    )


def build_short_profile(
    counts: DataFrame, top_n: int, role: str = RECIPIENT
) -> DataFrame:
    """Return the total, top percentage and first `top_n` array entries of `build_profile`."""
    keys = _group_columns(counts)
    # Each group's subtotal row is ranked along with its addresses and always ranks first.
    with_totals = counts.groupingSets([[*keys, "address"], keys], *keys, "address").agg(
        F.sum("emails").alias("emails")
    )
    order_by = [desc("emails"), asc_nulls_first("address")]
    entry = when(col("rank") > 1, struct("rank", "address", "emails"))
    groups = (
        top_per_key(with_totals, keys, order_by, top_n + 1, "rank")
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(entry)).alias("ranking"),
            F.max("emails").alias("total_emails"),
        )
    )
    return groups.select(
        *keys,
        col("ranking.address").alias(f"{role}s"),
        transform("ranking.emails", _percent_of_total).alias(f"{role}_percentages"),
        "total_emails",
        _percent_of_total(get("ranking.emails", 0)).alias(f"top_{role}_pct"),
    )


def is_candidate(thresholds: Thresholds) -> Column:
    """Return whether a recipient profile meets the thresholds, using its rounded top percentage."""
    return _has_history(thresholds) & (
        col("top_recipient_pct") >= thresholds.min_top_pct
    )


def is_routable(thresholds: Thresholds) -> Column:
    """Like `is_candidate`, but use the exact top percentage, as the routing tables do."""
    meets_min_top_pct = (
        col("top_emails") * 100 >= col("total_emails") * thresholds.min_top_pct
    )
    return _has_history(thresholds) & meets_min_top_pct


def automation_score() -> Column:
    """Return a 0-100 confidence score for auto-routing requests to a profile's top recipient."""
    return confidence_score(col("top_recipient_pct"), col("total_emails"))


def _has_history(thresholds: Thresholds) -> Column:
    return (col("total_emails") >= thresholds.min_total) & (
        col("unique_recipients") >= thresholds.min_unique
    )


def _group_columns(counts: DataFrame) -> list[str]:
    return [column for column in counts.columns if column not in ("address", "emails")]


def _percent_of_total(emails: Column) -> Column:
    return rounded_percent(emails, col("total_emails"))
