"""Strategies for counting email contacts per carrier. Each produces counts for `profiles`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_set,
    explode,
    expr,
    flatten,
    isnotnull,
    struct,
)

from haulmail.functions.addresses import OUTBOUND
from haulmail.functions.expressions import sorted_distinct
from haulmail.operators.joins import look_up_elements, lookup_join
from haulmail.plans.attribution import backfill, conversation_loads, recipients_per_load
from haulmail.plans.messages import has_direction, with_first_outreach
from haulmail.plans.profiles import count_addresses
from haulmail.plans.shipments import active_bookings
from haulmail.plans.stages import Stages
from haulmail.sources.warehouse import Warehouse

CARRIER_COLUMNS = ("carrier_code", "carrier_name")
# Columns of a matched message that `first_outreach_counts` requires.
FIRST_OUTREACH_COLUMNS = (
    "conversation_id",
    "time_sent_utc",
    "is_outreach",
    "external_recipients",
    "carrier_codes",
    "load_carriers",
)


def recipient_counts(matched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count external recipients of outbound messages that directly reference a carrier's load."""
    sent = matched.where(has_direction(OUTBOUND) & isnotnull("carrier_code"))
    return count_addresses(sent, keys, "external_recipients")


def sender_counts(matched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count external senders of messages that directly reference a carrier's load."""
    received = matched.where("external_sender IS NOT NULL AND carrier_code IS NOT NULL")
    return count_addresses(received, keys, array("external_sender"))


def first_outreach_counts(stages: Stages, loads: DataFrame | None = None) -> DataFrame:
    """Count first-outreach recipients per carrier, once for each attributed load.

    Pass `loads` to reuse a precomputed result of `conversation_loads`.
    """
    loads = conversation_loads(stages.enriched) if loads is None else loads
    first_outreaches = with_first_outreach(stages.enriched).where("is_first_outreach")
    return recipients_per_load(first_outreaches, loads)


def with_carrier_name(rows: DataFrame, stages: Stages) -> DataFrame:
    """Add ``first_carrier_name`` as ``carrier_name`` and move the carrier columns to the front."""
    carrier_names = stages.carriers.selectExpr(
        "carrier_code", "first_carrier_name AS carrier_name"
    )
    other_cols = [column for column in rows.columns if column != "carrier_code"]
    return lookup_join(rows, carrier_names, ["carrier_code"]).select(
        *CARRIER_COLUMNS, *other_cols
    )


def customer_counts(stages: Stages) -> DataFrame:
    """Count first-outreach recipients per carrier and customer.

    The carrier comes from the message itself; the customers are backfilled from its conversation.
    """
    first_outreaches = with_first_outreach(stages.enriched).where("is_first_outreach")
    attributed = backfill(first_outreaches, donors_among=stages.enriched)
    per_customer = attributed.withColumn("partycode", explode("partycodes_final"))
    return recipient_counts(per_customer, (*CARRIER_COLUMNS, "partycode"))


def with_equipment(matched: DataFrame, tables: Warehouse) -> DataFrame:
    """Add the ``equipment_types`` booked for each message's carrier on the loads it references."""
    equipment_lookup = (
        active_bookings(tables)
        .groupBy(struct("loadnumber", "carrier_code").alias("booking"))
        .agg(collect_set("equipment_type").alias("types"))
    )
    booking_keys = expr(
        "filter(load_carriers, named -> named.carrier_code = carrier_code)"
    )
    joined = look_up_elements(
        matched, "message_id", booking_keys, equipment_lookup, "equipment_types"
    )
    return joined.withColumn(
        "equipment_types", sorted_distinct(flatten("equipment_types.types"))
    )
