"""Attribute messages to their conversation's shipments, either by backfill or per load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from haulmail.operators.joins import fan_out_join, lookup_join
from haulmail.plans.matching import is_matched
from haulmail.reporting import reported
from haulmail.sources.workspace import materialize

_INHERITED_COLUMNS = ("loadnumbers", "partycodes", "carrier_code", "carrier_name")

# Messages join to loads on a scope: an array of one carrier, or an empty array for any carrier.
# An equi-join on the scope avoids generating pairs that would be filtered out afterwards.
SCOPE_KEYS = ("conversation_id", "scope")


def donor() -> Column:
    """Aggregate a conversation to the ID and shipments of its first matched message, or null."""
    donor_fields = struct(
        col("message_id").alias("donor_message_id"),
        *[col(name).alias(f"{name}_final") for name in _INHERITED_COLUMNS],
    )
    return min_by(
        donor_fields, when(is_matched(), struct("time_sent_utc", "message_id"))
    )


def backfill(matched: DataFrame, donors_among: DataFrame | None = None) -> DataFrame:
    """Backfill every message with the columns of its conversation's `donor`.

    Replies concern the same load but rarely repeat the number from the start of the thread.
    If `matched` contains partial conversations, pass the complete ones as `donors_among`.
    """
    donors = (
        (matched if donors_among is None else donors_among)
        .where(is_matched())
        .groupBy("conversation_id")
        .agg(donor().alias("donor"))
        .select("conversation_id", "donor.*")
    )
    return lookup_join(matched, donors, ["conversation_id"])


def conversation_loads(matched: DataFrame) -> DataFrame:
    """Return the distinct ``(conversation_id, loadnumber, carrier_code)`` load references."""
    return matched.select("conversation_id", inline("load_carriers")).distinct()


def with_owners(loads: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add each load's minimum ``partycode`` and ``carrier_name``; report loads with no party."""
    owners = crosswalk.groupBy("loadnumber").agg(
        F.min("partycode").alias("partycode"),
        F.min("first_carrier_name").alias("carrier_name"),
    )
    unmatched_load = when(isnull("partycode"), col("loadnumber"))
    with reported(
        lookup_join(loads, owners, ["loadnumber"]),
        "matched loads",
        mentions=count("*"),
        not_in_crosswalk=count(unmatched_load),
        first_not_in_crosswalk=F.min(unmatched_load),
    ) as rows:
        return materialize(rows, "loads")


def message_scopes(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per referenced carrier, or one any-carrier row if none."""
    scoped = messages.withColumn("scope", explode_outer("carrier_codes"))
    return scoped.withColumn("scope", array_compact(array("scope"))).drop(
        "carrier_codes"
    )


def load_scopes(loads: DataFrame) -> DataFrame:
    """Explode each `conversation_loads` row into two scopes: its own carrier and any carrier."""
    return loads.withColumn("scope", explode(array(array("carrier_code"), array())))


def attribute_to_loads(matched: DataFrame, loads: DataFrame) -> DataFrame:
    """Join each message to its conversation's loads, limited to the carriers it references, if any.

    `loads` is the output of `with_owners`. A message whose conversation has no loads keeps one row.
    """
    messages = matched.select(
        "message_id", "conversation_id", "loadnumbers", "carrier_codes"
    )
    load_number = col("loadnumber").cast("string")
    return fan_out_join(
        message_scopes(messages), load_scopes(loads), SCOPE_KEYS
    ).select(
        "message_id",
        load_number.alias("loadnumber_final"),
        "conversation_id",
        col("partycode").alias("partycode_final"),
        col("carrier_code").alias("carrier_code_final"),
        col("carrier_name").alias("carrier_name_final"),
        coalesce(array_contains("loadnumbers", load_number), lit(False)).alias(
            "is_own_load"
        ),
    )


def recipients_per_load(messages: DataFrame, loads: DataFrame) -> DataFrame:
    """Return ``(carrier_code, address, emails)``, counting recipients once per attributed load.

    Equivalent to counting the rows of `attribute_to_loads`. Both sides are pre-aggregated and the
    counts multiplied, which avoids join fan-out for long threads that reference many loads.
    """
    mention_counts = (
        message_scopes(messages)
        .select(*SCOPE_KEYS, explode("external_recipients").alias("address"))
        .groupBy(*SCOPE_KEYS, "address")
        .agg(count("*").alias("mentions"))
    )
    load_counts = loads.groupBy("conversation_id", "carrier_code").agg(
        count("*").alias("loads")
    )
    return (
        lookup_join(mention_counts, load_scopes(load_counts), SCOPE_KEYS, "inner")
        .groupBy("carrier_code", "address")
        .agg(F.sum(col("mentions") * col("loads")).alias("emails"))
    )
