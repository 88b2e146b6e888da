"""Predict which recipients reply quickly to a first outreach.

The model is a table of outreach and timely reply counts per carrier, address and hour of day.
An address's reply rate is smoothed towards its carrier's rate, which is smoothed towards the
overall rate, with more shrinkage for smaller samples. The odds are then adjusted for the hour.
Unseen addresses fall back to the carrier rate, and unseen carriers to the overall rate.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    zeroifnull,
)

from haulmail.functions.expressions import sum_or_zero
from haulmail.functions.times import HOUR_SECONDS, utc_day_start, utc_hour
from haulmail.jobs.responses import outreach_replies
from haulmail.models.evaluation import evaluate_predictions
from haulmail.operators.joins import lookup_join
from haulmail.settings import DEFAULT_SETTINGS, HOLDOUT_START, Settings
from haulmail.sources.flat_files import write_parquet
from haulmail.sources.warehouse import Source
from haulmail.sources.workspace import materialize, scratch_path

_MODEL_SCHEMA = "factor string, value string, outreaches bigint, replies bigint"

# Pseudocounts: the number of outreaches at which an observed rate has the same weight as its prior.
_PRIOR_WEIGHTS = {"carrier": 20, "address": 6, "hour": 20}


def reply_likelihood_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    holdout_start: date = HOLDOUT_START,
    within_hours: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Predict how likely each holdout first-outreach recipient is to reply within `within_hours`."""
    is_timely = col("delay_seconds") <= within_hours * HOUR_SECONDS
    outreaches = outreach_replies(spark, source, settings).select(
        "message_id",
        "recipient_email",
        "carrier_code",
        "time_sent_utc",
        coalesce(is_timely, lit(False)).alias("replied_in_time"),
    )
    outreaches = materialize(outreaches, "outreaches")
    path = output or scratch_path(spark, "model")
    is_holdout = col("time_sent_utc") >= utc_day_start(holdout_start)
    train(outreaches.where(~is_holdout), path)
    scored = score(outreaches.where(is_holdout), path).drop("time_sent_utc")
    return evaluate_predictions(
        scored, "reply model", col("replied_in_time"), "reply_probability"
    )


def train(outreaches: DataFrame, path: str) -> None:
    """Train and save the model from one row per outreach recipient, labelled ``replied_in_time``."""
    factors = [
        struct(lit(name).alias("factor"), value) for name, value in _factors().items()
    ]
    counts = (
        outreaches.select(inline(array(*factors)), "replied_in_time")
        .groupBy("factor", "value")
        .agg(
            count("*").alias("outreaches"), count_if("replied_in_time").alias("replies")
        )
    )
    write_parquet(counts, path)


def score(outreaches: DataFrame, path: str) -> DataFrame:
    """Add ``reply_probability`` to each row using the model saved at `path`."""
    model = outreaches.sparkSession.read.schema(_MODEL_SCHEMA).parquet(path)
    hourly = model.where("factor = 'hour'")
    base_rate = hourly.agg(
        (sum_or_zero("replies") + 1) / (sum_or_zero("outreaches") + 2)
    ).first()[0]

    joined = outreaches
    for name, value in _factors().items():
        factor_counts = model.where(col("factor") == name).select(
            "value", struct("outreaches", "replies").alias(name)
        )
        joined = lookup_join(joined.select("*", value), factor_counts, ["value"]).drop(
            "value"
        )

    def smooth_rate(name: str, prior: Column | float) -> Column:
        num_replies = zeroifnull(f"{name}.replies")
        num_outreaches = zeroifnull(f"{name}.outreaches")
        return (num_replies + prior * _PRIOR_WEIGHTS[name]) / (
            num_outreaches + _PRIOR_WEIGHTS[name]
        )

    address_rate = smooth_rate("address", smooth_rate("carrier", base_rate))
    odds = (
        _odds(address_rate)
        * _odds(smooth_rate("hour", base_rate))
        / _odds(lit(base_rate))
    )
    return joined.select(
        *outreaches.columns, (odds / (odds + 1)).alias("reply_probability")
    )


def _factors() -> dict[str, Column]:
    return {
        "carrier": col("carrier_code").alias("value"),
        "address": col("recipient_email").alias("value"),
        "hour": utc_hour("time_sent_utc").cast("string").alias("value"),
    }


def _odds(probability: Column) -> Column:
    return probability / greatest(1 - probability, lit(1e-12))
