"""Streaming jobs that match emails against a periodically refreshed shipment lookup."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, count, explode

from haulmail.functions.addresses import OUTBOUND, external_recipients
from haulmail.operators.joins import lookup_join
from haulmail.operators.ordering import first_per_key
from haulmail.operators.partitions import repartition_texts
from haulmail.plans.matching import (
    IDENTIFIER_COLUMNS,
    all_identifiers,
    truncation_metrics,
    identifier_columns,
    limit_identifiers,
)
from haulmail.plans.messages import has_direction
from haulmail.plans.profiles import is_routable, build_profile
from haulmail.plans.stages import Stages
from haulmail.reporting import log_metrics
from haulmail.settings import DEFAULT_SETTINGS, DEFAULT_THRESHOLDS, Settings, Thresholds
from haulmail.sources.files import escape_glob
from haulmail.sources.stored_tables import AppendOnlyTable, KeyedTable
from haulmail.sources.warehouse import Source, Warehouse, open_source
from haulmail.sources.workspace import cached, scratch_path
from haulmail.streaming.events import accepted_events
from haulmail.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    for_each_batch,
    run,
    upsert_batch,
)

_CONTACTS_SCHEMA = "carrier_code string, message_id string, address string"
_MATCHES_SCHEMA = (
    "event_id bigint, refnum string, message_id string, in_subject boolean, in_body boolean, "
    "loadnumber bigint, partycode string, carrier_code string"
)


class _RefreshingLookup:
    """A shipment lookup table that batches can read by key, rebuilt when its TTL expires."""

    def __init__(
        self, warehouse: Warehouse, settings: Settings, refresh_minutes: float
    ) -> None:
        self._tables = warehouse
        self._settings = settings
        self._lifetime = 60 * refresh_minutes
        schema = Stages(warehouse, settings).lookup.schema
        path = scratch_path(warehouse.spark, "lookup")
        self._stored = KeyedTable(warehouse.spark, path, schema, ["refnum"])
        self._expires = time.monotonic()

    @contextmanager
    def hits(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Consume the full batch and yield its events joined to shipments on their identifiers."""
        if time.monotonic() >= self._expires:
            latest_lookup = Stages(self._tables.reopened(), self._settings).lookup
            self._stored.replace(str(len(self._stored.batches)), latest_lookup)
            self._expires = time.monotonic() + self._lifetime
        with cached(limit_identifiers(batch, self._settings)) as events:
            metrics = [
                metric.alias(name) for name, metric in truncation_metrics().items()
            ]
            log_metrics("body search", **events.agg(*metrics).first().asDict())
            candidates = events.withColumn("refnum", explode(all_identifiers()))
            yield lookup_join(
                candidates, self._stored.read(matching=candidates), ["refnum"], "inner"
            )


def stream_email_matching(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
    refresh_minutes: float = 15,
    output: str | None = None,
) -> DataFrame:
    """Append a row to a stored table for each identifier in a new email that matches a shipment.

    Each batch uses a snapshot of the shipment tables that is at most `refresh_minutes` old.
    """
    output = output or scratch_path(spark, "matching")
    lookup = _RefreshingLookup(open_source(spark, source), settings, refresh_minutes)
    event_identifiers = deduplicate_stream(
        repartition_texts(accepted_events(spark, source, settings, pace))
        .withColumns(identifier_columns(settings))
        .select("event_id", "message_id", *IDENTIFIER_COLUMNS),
        "event_id",
    )
    table = AppendOnlyTable(spark, f"{output}/matches", _MATCHES_SCHEMA)
    location_flags = {
        "in_subject": array_contains("extracted_ids_subject", col("refnum")),
        "in_body": array_contains("extracted_ids_body", col("refnum")),
    }

    def append_matches(batch: DataFrame, batch_id: int) -> None:
        with lookup.hits(batch) as matches:
            table.append(str(batch_id), matches.withColumns(location_flags))

    run(pace, for_each_batch(event_identifiers, f"{output}/checkpoint", append_matches))
    return table.read()


def stream_carrier_top_contact(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    pace: TriggerConfig = AVAILABLE_NOW,
    refresh_minutes: float = 15,
    output: str | None = None,
) -> DataFrame:
    """Maintain a table of each carrier's most used address and its eligibility for automation.

    One stream matches outbound emails to carriers and appends to a contact log. A second stream
    deduplicates and counts the contacts, so batches replayed after a restart are not counted twice.
    Each batch uses a snapshot of the shipment tables that is at most `refresh_minutes` old.
    """
    output = output or scratch_path(spark, "top-contacts")
    lookup = _RefreshingLookup(open_source(spark, source), settings, refresh_minutes)
    outbound_events = (
        repartition_texts(
            accepted_events(spark, source, settings, pace).where(
                has_direction(OUTBOUND)
            )
        )
        .withColumns(identifier_columns(settings))
        .withColumn(
            "addresses", external_recipients(col("recipients"), settings.own_domain)
        )
        .select("event_id", "message_id", "addresses", *IDENTIFIER_COLUMNS)
    )

    def append_contacts(batch: DataFrame, _: int) -> None:
        with lookup.hits(batch) as matches:
            projected = matches.select(
                "event_id", "refnum", "carrier_code", "message_id", "addresses"
            )
            contacts = first_per_key(projected, ["event_id"], ["refnum"]).select(
                "carrier_code", "message_id", explode("addresses").alias("address")
            )
            contacts.distinct().write.parquet(f"{output}/contacts", mode="append")

    contact_counts = (
        spark.readStream.schema(_CONTACTS_SCHEMA)
        .parquet(f"{escape_glob(output)}/contacts/part-*")
        .dropDuplicates()
        .groupBy("carrier_code", "address")
        .agg(count("*").alias("emails"))
    )
    counts_table = KeyedTable(
        spark, f"{output}/counts", contact_counts.schema, ["carrier_code", "address"]
    )
    schema = _summarize_top_contacts(counts_table.read(), thresholds).schema
    carriers_table = KeyedTable(spark, f"{output}/carriers", schema, ["carrier_code"])

    def update_carriers(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(counts_table, batch, batch_id)
        changed_carriers = counts_table.written_by(str(batch_id)).select("carrier_code")
        carriers_table.upsert(
            str(batch_id),
            _summarize_top_contacts(
                counts_table.read(matching=changed_carriers), thresholds
            ),
        )

    run(
        pace,
        for_each_batch(
            outbound_events, f"{output}/checkpoint/contacts", append_contacts
        ),
        for_each_batch(contact_counts, f"{output}/checkpoint/counts", update_carriers),
    )
    return carriers_table.read()


def _summarize_top_contacts(counts: DataFrame, thresholds: Thresholds) -> DataFrame:
    return build_profile(counts).select(
        "carrier_code",
        col("total_emails").alias("total_contacts"),
        "unique_recipients",
        "top_recipient_email",
        col("top_emails").alias("top_contacts"),
        is_routable(thresholds).alias("is_candidate"),
    )
