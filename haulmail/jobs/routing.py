"""Carrier contact analysis by time and equipment type, and incremental routing table updates.

A contact is one external recipient of a first outreach that references a carrier's load.
"""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    when,
    zeroifnull,
)

from haulmail.functions.expressions import sum_or_zero
from haulmail.functions.ratios import confidence_score, percent
from haulmail.functions.times import (
    utc_day_start,
    month_starts,
    utc_date,
    utc_hour,
    utc_month,
    utc_weekday,
)
from haulmail.operators.aggregates import (
    RowSpec,
    explode_with_lead_flag,
    aggregate_summary_rows,
)
from haulmail.operators.joins import lookup_join
from haulmail.plans.contacts import with_equipment
from haulmail.plans.profiles import (
    count_addresses,
    is_routable,
    top_address_value,
    build_profile,
)
from haulmail.plans.stages import Stages
from haulmail.reporting import reported
from haulmail.settings import (
    DEFAULT_SETTINGS,
    DEFAULT_THRESHOLDS,
    HOLDOUT_START,
    Settings,
    Thresholds,
)
from haulmail.sources.stored_tables import KeyedTable
from haulmail.sources.warehouse import Source
from haulmail.sources.workspace import materialize, scratch_path

_ROUTES_SCHEMA = (
    "carrier_code string, status string, first_month date, last_month date, months_qualified int, "
    "top_recipient_email string, top_contacts bigint, total_contacts bigint"
)


def recency_weighted_contacts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    half_life_days: float = 30.0,
) -> DataFrame:
    """Score each carrier's addresses, weighting contacts by exponential time decay.

    A contact's weight halves every `half_life_days`. Age is measured at the end of the period, so
    addresses that are no longer used lose weight.
    """
    if half_life_days <= 0:
        raise ValueError("half_life_days must be positive")
    sent_date = utc_date("time_sent_utc")
    weight = F.pow(0.5, datediff(lit(settings.end_date), sent_date) / half_life_days)
    addresses = materialize(
        Stages.open(spark, source, settings)
        .first_outreaches.withColumn("recipient_email", explode("contacts"))
        .groupBy("carrier_code", "recipient_email")
        .agg(
            count("*").alias("contacts"),
            F.sum(weight).alias("weight"),
            F.max(sent_date).alias("last_contact_date"),
        ),
        "addresses",
    )
    totals = addresses.groupBy("carrier_code").agg(F.sum("weight").alias("total"))
    weighted_pct = percent(col("weight"), col("total"))
    return lookup_join(addresses, totals, ["carrier_code"]).select(
        *addresses.columns,
        weighted_pct.alias("weighted_pct"),
        confidence_score(weighted_pct, col("total")).alias("recency_score"),
    )


def monthly_contact_stability(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each carrier's top address per month, flagging changes from its last active month."""
    monthly_profiles = build_profile(
        _count_monthly_contacts(Stages.open(spark, source, settings))
    )
    top_email = col("top_recipient_email")
    previous_top_email = lag(top_email).over(
        Window.partitionBy("carrier_code").orderBy("month_start")
    )
    return monthly_profiles.select(
        "carrier_code",
        "month_start",
        col("total_emails").alias("contacts"),
        top_email,
        percent(col("top_emails"), col("total_emails")).alias("top_pct"),
        previous_top_email.alias("previous_top_email"),
        coalesce(previous_top_email != top_email, lit(False)).alias("changed"),
    )


def equipment_specialist_contacts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each carrier's top address per equipment type, flagged if not its overall top one."""
    stages = Stages.open(spark, source, settings)
    # Append null as a rollup key for all of a carrier's contacts, with or without known equipment.
    equipment_types = array_append("equipment_types", lit(None).cast("string"))
    outreaches = with_equipment(stages.first_outreaches, stages.tables)
    exploded_outreaches = outreaches.withColumn(
        "equipment_type", explode(equipment_types)
    )
    profiles = build_profile(
        count_addresses(
            exploded_outreaches, ["carrier_code", "equipment_type"], "contacts"
        )
    )
    top_email = col("top_recipient_email")
    overall_top_email = F.max(when(isnull("equipment_type"), top_email)).over(
        Window.partitionBy("carrier_code")
    )
    return profiles.select(
        "carrier_code",
        "equipment_type",
        col("total_emails").alias("contacts"),
        top_email,
        percent(col("top_emails"), col("total_emails")).alias("top_pct"),
        (top_email != overall_top_email).alias("is_specialist"),
    ).where("equipment_type IS NOT NULL")


def outreach_time_patterns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count first outreaches by carrier, UTC weekday and hour, and flag each carrier's peak."""
    hourly_counts = (
        Stages.open(spark, source, settings)
        .first_outreaches.groupBy(
            "carrier_code",
            utc_weekday("time_sent_utc").alias("weekday_no"),
            utc_hour("time_sent_utc").alias("sent_hour"),
        )
        .agg(count("*").alias("outreaches"))
    )
    # Each window partition has at most 168 rows, one per hour of the week.
    carrier_window = Window.partitionBy("carrier_code")
    rank_window = carrier_window.orderBy(desc("outreaches"), "weekday_no", "sent_hour")
    return hourly_counts.select(
        "*",
        percent(col("outreaches"), F.sum("outreaches").over(carrier_window)).alias(
            "share_pct"
        ),
        (row_number().over(rank_window) == 1).alias("is_peak"),
    )


def routing_backtest(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Select addresses from emails before `holdout_start` and measure their holdout accuracy."""
    carriers = _backtest(
        Stages.open(spark, source, settings).first_outreaches, holdout_start
    )
    return carriers.where(is_routable(thresholds)).select(
        "carrier_code",
        "routed_email",
        col("total_emails").alias("history_contacts"),
        "later_outreaches",
        "hits",
        percent(col("hits"), col("later_outreaches")).alias("accuracy_pct"),
    )


def threshold_backtest(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    holdout_start: date = HOLDOUT_START,
    min_totals: tuple[int, ...] = (5, 10, 20),
    min_top_pcts: tuple[int, ...] = (50, 70, 80, 90),
) -> DataFrame:
    """Compute the holdout coverage and accuracy of `routing_backtest` for each threshold pair.

    Shows the trade-off: stricter thresholds improve accuracy but reduce coverage.
    """

    def build_summary_row(min_total: int, min_top_pct: int) -> RowSpec:
        routable = is_routable(Thresholds(min_total, min_top_pct))
        routed_count = sum_or_zero(when(routable, col("later_outreaches")))
        return {
            "min_total": min_total,
            "min_top_pct": min_top_pct,
            "carriers": count_if(routable),
            "routed_outreaches": routed_count,
            "coverage_pct": percent(routed_count, F.sum("later_outreaches")),
            "accuracy_pct": percent(F.sum(when(routable, col("hits"))), routed_count),
        }

    carriers = _backtest(
        Stages.open(spark, source, settings).first_outreaches, holdout_start
    )
    return aggregate_summary_rows(
        carriers,
        [build_summary_row(*pair) for pair in product(min_totals, min_top_pcts)],
    )


def _backtest(outreaches: DataFrame, holdout_start: date) -> DataFrame:
    """Return each carrier's pre-holdout profile and the holdout hit count of its top address."""
    is_holdout = col("time_sent_utc") >= utc_day_start(holdout_start)
    addresses = (
        explode_with_lead_flag(outreaches, "contacts", "address")
        .where("address IS NOT NULL")
        .groupBy("carrier_code", "address")
        .agg(
            count_if(~is_holdout).alias("emails"),
            count_if(is_holdout).alias("later_contacts"),
            count_if(is_holdout & col("is_lead")).alias("later_outreaches"),
        )
    )
    return addresses.groupBy("carrier_code").agg(
        top_address_value().alias("routed_email"),
        F.max("emails").alias("top_emails"),
        F.sum("emails").alias("total_emails"),
        count_if(col("emails") > 0).alias("unique_recipients"),
        F.sum("later_outreaches").alias("later_outreaches"),
        top_address_value("later_contacts").alias("hits"),
    )


def candidate_monthly_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    month: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally refresh the routing table through `month` (default: the period's last month).

    Unprocessed months are evaluated in order, each using all contacts up to the end of that month.
    Qualifying carriers are upserted; those that no longer qualify are soft-deleted as 'removed'.
    Months are never reprocessed, so late-arriving emails only count from the next month onwards.
    """
    table = KeyedTable(
        spark, output or scratch_path(spark, "routes"), _ROUTES_SCHEMA, ["carrier_code"]
    )
    months = month_starts(settings.start_date, month or settings.end_date)
    pending_months = [
        month_start
        for month_start in months
        if f"{month_start:%Y-%m}" > max(table.batches, default="")
    ]
    if pending_months and pending_months[-1] > settings.end_date:
        raise ValueError(
            f"{pending_months[-1]:%Y-%m} lies after the end date {settings.end_date}"
        )
    if pending_months:
        monthly_counts = materialize(
            _count_monthly_contacts(Stages.open(spark, source, settings)), "counts"
        )
        for month_start in pending_months:
            _refresh_routes(table, monthly_counts, month_start, thresholds)
    return table.read()


def _refresh_routes(
    table: KeyedTable, monthly_counts: DataFrame, month: date, thresholds: Thresholds
) -> None:
    cumulative_counts = (
        monthly_counts.where(col("month_start") <= month)
        .groupBy("carrier_code", "address")
        .agg(F.sum("emails").alias("emails"))
    )
    new_routes = (
        build_profile(cumulative_counts).where(is_routable(thresholds)).alias("new")
    )
    qualifies = isnotnull("new.total_emails")
    top_email = coalesce("new.top_recipient_email", "old.top_recipient_email")
    routes = new_routes.join(table.read().alias("old"), "carrier_code", "full").select(
        "carrier_code",
        when(qualifies, "active").otherwise("removed").alias("status"),
        coalesce("first_month", lit(month)).alias("first_month"),
        when(qualifies, month).otherwise(col("last_month")).alias("last_month"),
        (zeroifnull("months_qualified") + qualifies.cast("int")).alias(
            "months_qualified"
        ),
        top_email.alias("top_recipient_email"),
        coalesce("top_emails", "top_contacts").alias("top_contacts"),
        coalesce("total_emails", "total_contacts").alias("total_contacts"),
    )
    status_counts = {
        status: count_if(col("status") == status) for status in ("active", "removed")
    }
    with reported(routes, f"routes after {month:%Y-%m}", **status_counts) as df:
        table.replace(f"{month:%Y-%m}", df)


def _count_monthly_contacts(stages: Stages) -> DataFrame:
    outreaches = stages.first_outreaches.withColumn(
        "month_start", utc_month("time_sent_utc")
    )
    return count_addresses(outreaches, ["carrier_code", "month_start"], "contacts")
