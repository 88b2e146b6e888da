"""Predict which address staff will contact for a new tracking request.

A request has several contexts: its carrier alone, the carrier with each of its customers, and the
carrier with each equipment type. Within a context, an address is scored by its recency-weighted
share of past contacts. Its score for the request is the maximum across those contexts. A request's
top addresses are therefore always among the top addresses of some context, so the model only needs
to store those.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_overlap,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    expr,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
)

from haulmail.functions.ratios import percent
from haulmail.functions.times import utc_day_start, utc_date
from haulmail.operators.joins import look_up_elements, lookup_join
from haulmail.operators.ordering import top_per_key
from haulmail.plans.contacts import with_equipment
from haulmail.plans.profiles import count_addresses, top_address_value
from haulmail.plans.stages import Stages
from haulmail.reporting import reported
from haulmail.settings import DEFAULT_SETTINGS, HOLDOUT_START, Settings
from haulmail.sources.flat_files import write_parquet
from haulmail.sources.warehouse import Source
from haulmail.sources.workspace import materialize, scratch_path

NUM_SUGGESTIONS = 3

_MODEL_SCHEMA = (
    "context array<string>, best array<struct<penalty:double,address:string>>"
)
_HALF_LIFE_DAYS = 45
# Added to each context's total weight, so that one old contact cannot outrank many recent ones.
_SMOOTHING = 1.0

_CONTEXTS_EXPR = """concat(
    array(array(carrier_code)),
    transform(partycodes, customer -> array(carrier_code, 'customer', customer)),
    transform(equipment_types, kind -> array(carrier_code, 'equipment', kind))
)"""


def next_contact_recommender(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    holdout_start: date = HOLDOUT_START,
    output: str | None = None,
) -> DataFrame:
    """Suggest the top three carrier addresses, best first, for each first outreach in the holdout set.

    The report compares the top suggestion against a baseline of the carrier's most used address.
    """
    stages = Stages.open(spark, source, settings)
    contacted = stages.first_outreaches.where(size("contacts") > 0)
    outreaches = with_equipment(contacted, stages.tables).select(
        "message_id",
        "carrier_code",
        "time_sent_utc",
        "partycodes",
        "equipment_types",
        "contacts",
    )
    outreaches = materialize(outreaches, "outreaches")
    path = output or scratch_path(spark, "model")
    is_holdout = col("time_sent_utc") >= utc_day_start(holdout_start)
    train_df = outreaches.where(~is_holdout)
    train(train_df, holdout_start, path)

    baseline = (
        count_addresses(train_df, ["carrier_code"], "contacts")
        .groupBy("carrier_code")
        .agg(top_address_value().alias("usual"))
    )
    hits = count_if(array_contains("contacts", get("suggestions", 0)))
    with reported(
        lookup_join(
            suggest(outreaches.where(is_holdout), path), baseline, ["carrier_code"]
        ),
        "contact recommender",
        requests=count("*"),
        hits=hits,
        hit_rate_pct=percent(hits, count("*")),
        hits_among_all_suggestions=count_if(arrays_overlap("contacts", "suggestions")),
        hits_of_usual_address=count_if(array_contains("contacts", col("usual"))),
    ) as predictions:
        return materialize(
            predictions.select("message_id", "carrier_code", "suggestions"),
            "suggestions",
        )


def train(outreaches: DataFrame, as_of_date: date, path: str) -> None:
    """Train and save the model from past requests with ``time_sent_utc`` and ``contacts``."""
    age_days = datediff(lit(as_of_date), utc_date("time_sent_utc"))
    weights = (
        outreaches.withColumn("context", explode(expr(_CONTEXTS_EXPR)))
        .withColumn("address", explode("contacts"))
        .groupBy("context", "address")
        .agg(F.sum(F.pow(0.5, age_days / _HALF_LIFE_DAYS)).alias("weight"))
    )
    totals = weights.groupBy("context").agg(F.sum("weight").alias("total"))
    # Round so that floating-point summation order does not affect tie-breaking.
    penalty = F.round(-col("weight") / (col("total") + _SMOOTHING), 9).alias("penalty")
    scores = lookup_join(weights, totals, ["context"]).select(
        "context", penalty, "address"
    )
    top_addresses = (
        top_per_key(
            scores, ["context"], ["penalty", "address"], NUM_SUGGESTIONS, "rank"
        )
        .groupBy("context")
        .agg(collect_list(struct("penalty", "address")).alias("best"))
    )
    write_parquet(top_addresses, path)


def suggest(requests: DataFrame, path: str) -> DataFrame:
    """Add ``suggestions`` using the model saved at `path`. Unseen carriers get no suggestions.

    `requests` must have ``message_id``, ``carrier_code``, ``partycodes`` and ``equipment_types``.
    """
    model = requests.sparkSession.read.schema(_MODEL_SCHEMA).parquet(path)
    candidates = look_up_elements(
        requests, "message_id", expr(_CONTEXTS_EXPR), model, "offers"
    )
    ranked = array_distinct(sort_array(flatten("offers.best"))["address"])
    return candidates.select(
        *requests.columns, F.slice(ranked, 1, NUM_SUGGESTIONS).alias("suggestions")
    )
