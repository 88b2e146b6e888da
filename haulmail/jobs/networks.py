"""Graph clustering and role inference based on shared loads, addresses and conversations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    zeroifnull,
)

from haulmail.operators.components import cluster_members
from haulmail.operators.joins import lookup_join
from haulmail.operators.neighbours import (
    count_neighbours,
    propagate_scores,
    filter_shared_memberships,
)
from haulmail.plans.address_book import CARRIER_ROLE, entries, listed_roles
from haulmail.plans.shipments import carriers
from haulmail.plans.stages import Stages
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources.warehouse import Source, open_source
from haulmail.sources.workspace import materialize

_NEUTRAL_SCORE = 0.5


def shipment_case_clusters(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster conversations that share loads, directly or transitively, into cases.

    This lets the customer and carrier conversations about a shipment be reviewed together.
    """
    matched_messages = (
        Stages.open(spark, source, settings).without_recipients().matched()
    )
    loads = matched_messages.select("conversation_id", explode_outer("loadnumbers"))
    return cluster_members(loads.toDF("member", "group")).toDF(
        "conversation_id", "case_id", "case_conversations", "case_loads"
    )


def carrier_contact_families(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster carriers that share addresses in the address book, directly or transitively.

    Emails that appear to go to the wrong carrier often go to an affiliate's shared mailbox.
    """
    tables = open_source(spark, source)
    carrier_codes = carriers(tables).selectExpr("carrier_code AS partycode")
    addresses = lookup_join(entries(tables), carrier_codes, ["partycode"], "inner")
    memberships = addresses.unionByName(carrier_codes, allowMissingColumns=True)
    families = cluster_members(
        memberships.selectExpr("partycode AS member", "address AS group")
    )
    return families.drop("groups").toDF("carrier_code", "family_id", "family_size")


def address_role_propagation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    steps: int = 10,
) -> DataFrame:
    """Estimate how likely each external address is to belong to a carrier rather than a customer.

    Uses label propagation, with listed carriers fixed at 1 and listed customers at 0. Every other
    address starts at a neutral score and, in each of `steps` iterations, takes the mean score of
    the addresses it shares conversations with.
    """
    stages = Stages.open(spark, source, settings)
    participants = array_append("external_recipients", col("external_sender"))
    memberships = materialize(
        stages.messages.select(explode(participants), "conversation_id")
        .toDF("member", "group")
        .where("member IS NOT NULL")
        .distinct(),
        "memberships",
    )
    roles = materialize(
        listed_roles(stages.tables).toDF("member", "listed_role"), "roles"
    )
    listed_score = (col("listed_role") == CARRIER_ROLE).cast("double")
    shared_memberships = materialize(filter_shared_memberships(memberships), "shared")
    seed_scores = roles.select("member", listed_score.alias("score"))
    scores = propagate_scores(shared_memberships, seed_scores, _NEUTRAL_SCORE, steps)
    # Clamp to [0, 1], since accumulated rounding error can push scores slightly out of range.
    estimated_score = least(
        greatest(coalesce("score", lit(_NEUTRAL_SCORE)), lit(0.0)), lit(1.0)
    )
    return (
        memberships.select("member")
        .distinct()
        .join(roles, "member", "left")
        .join(count_neighbours(shared_memberships), "member", "left")
        .join(scores, "member", "left")
        .select(
            col("member").alias("email_address"),
            "listed_role",
            zeroifnull("neighbours").alias("neighbours"),
            coalesce(listed_score, estimated_score).alias("carrier_score"),
        )
    )
