"""Route customer tracking requests to carrier addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, isnull, lit, struct, when

from haulmail.functions.expressions import empty_string_array
from haulmail.functions.ratios import percent
from haulmail.operators.joins import lookup_join
from haulmail.plans.address_book import CUSTOMER_ROLE, listed_addresses
from haulmail.plans.contacts import customer_counts, first_outreach_counts
from haulmail.plans.matching import IDENTIFIER_COLUMNS, match_shipments
from haulmail.plans.messages import first_messages_from
from haulmail.plans.profiles import (
    automation_score,
    is_candidate,
    build_profile,
    build_short_profile,
)
from haulmail.plans.stages import Stages
from haulmail.reporting import reported
from haulmail.settings import DEFAULT_SETTINGS, DEFAULT_THRESHOLDS, Settings, Thresholds
from haulmail.sources.flat_files import write_parquet
from haulmail.sources.warehouse import Source, open_source
from haulmail.sources.workspace import materialize, scratch_path


def tracking_request_routing(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    choices: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Route each load in a customer request to a carrier address and write the result to Parquet.

    A request is the first message of a conversation, if sent from a listed customer address. Its
    ``route`` is the first of these that applies:

    - 'no_load': the request references no load.
    - 'carrier_customer': the carrier-customer pair is an automation candidate.
    - 'carrier': the carrier is an automation candidate.
    - 'manual': the carrier's top `choices` addresses are listed for manual selection.
    - 'no_contact': staff have never emailed the carrier.
    """
    stages = Stages.open(spark, open_source(spark, source), settings)
    requests = _get_requested_loads(stages)
    carrier_counts = materialize(first_outreach_counts(stages), "carrier-counts")
    pair_keys = ["carrier_code", "partycode"]
    for join_keys, route_lookup in (
        (
            pair_keys,
            _build_candidate_routes(
                customer_counts(stages), pair_keys, "carrier_customer", thresholds
            ),
        ),
        (
            pair_keys[:1],
            _build_candidate_routes(
                carrier_counts, pair_keys[:1], "carrier", thresholds
            ),
        ),
        (
            pair_keys[:1],
            build_short_profile(carrier_counts, choices).select(
                "carrier_code", "recipients"
            ),
        ),
    ):
        requests = lookup_join(requests, route_lookup, join_keys)

    automatic_route = coalesce("carrier_customer", "carrier")
    fallback_route = (
        when(isnull("loadnumber"), "no_load")
        .when(isnull("recipients"), "no_contact")
        .otherwise("manual")
    )
    routes = requests.select(
        "request_message_id",
        "loadnumber",
        "partycode",
        "carrier_code",
        coalesce(automatic_route["route"], fallback_route).alias("route"),
        coalesce(
            automatic_route["addresses"], "recipients", empty_string_array()
        ).alias("addresses"),
        automatic_route["score"].alias("automation_confidence_score"),
    )
    automatic_count = count("automation_confidence_score")
    with reported(
        routes,
        "request routing",
        rows=count("*"),
        automatic=automatic_count,
        automatic_pct=percent(automatic_count, count("*")),
    ) as df:
        return write_parquet(df, output or scratch_path(spark, "routed-requests"))


def _get_requested_loads(stages: Stages) -> DataFrame:
    """Return one row per request and load, with the load's carrier and lowest customer code.

    A request with no matching load produces a single row with a null load number.
    """
    customers = listed_addresses(stages.tables, CUSTOMER_ROLE)
    requests = first_messages_from(
        stages.searched_with_singles(), customers, *IDENTIFIER_COLUMNS
    )
    loads = match_shipments(requests, stages.lookup).selectExpr(
        "message_id AS request_message_id", "explode_outer(loadnumbers) AS loadnumber"
    )
    load_parties = stages.links.groupBy(col("loadnumber").cast("string")).agg(
        F.min("partycode").alias("partycode"),
        F.min("carrier_code").alias("carrier_code"),
    )
    return lookup_join(loads, load_parties, ["loadnumber"])


def _build_candidate_routes(
    counts: DataFrame, keys: list[str], route: str, thresholds: Thresholds
) -> DataFrame:
    """Return each automation candidate's `keys` and its routing details in a struct named `route`."""
    route_struct = struct(
        lit(route).alias("route"),
        array("top_recipient_email").alias("addresses"),
        automation_score().alias("score"),
    )
    return (
        build_profile(counts)
        .where(is_candidate(thresholds))
        .select(*keys, route_struct.alias(route))
    )
