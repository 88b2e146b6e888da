"""Pipeline stages from the source tables to matched messages, the input to most jobs."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    monotonically_increasing_id,
    size,
)

from haulmail.functions.addresses import INBOUND, INTERNAL, OUTBOUND, is_internal
from haulmail.functions.ratios import percent
from haulmail.plans.extract import (
    apply_scope_filters,
    merge_duplicate_events,
    narrow_events,
    tracking_events,
)
from haulmail.plans.matching import (
    IDENTIFIER_COLUMNS,
    all_identifiers,
    truncation_metrics,
    identifier_columns,
    is_matched,
    limit_identifiers,
    match_shipments,
)
from haulmail.plans.messages import (
    THREAD_POSITION_COLUMNS,
    deduplicate_messages,
    has_direction,
    with_thread_position,
    with_direction,
    with_first_outreach,
    join_thread_positions,
)
from haulmail.plans.shipments import (
    carriers,
    load_links,
    load_references,
    resolve_refnums,
)
from haulmail.reporting import reported
from haulmail.settings import Settings
from haulmail.sources.warehouse import Source, Warehouse, open_source
from haulmail.sources.workspace import materialize

# Columns of a matched message that only explain how it was matched.
_EVIDENCE_COLUMNS = (
    "sender",
    "recipient",
    "extracted_ids_subject",
    "extracted_ids_body",
    "extracted_identifiers",
    "identifiers_cut",
    "matched_refnums",
    "carrier_names",
    "match_source",
)
# Columns needed to deduplicate messages and compute their thread positions.
_SELECTION_COLUMNS = (
    "message_id",
    "event_id",
    "conversation_id",
    "time_sent_utc",
    "sender",
)
_THREADING_COLUMNS = (*_SELECTION_COLUMNS, "is_outreach")


class Stages:
    """Intermediate DataFrames for a given set of source tables and settings.

    A standalone job gets lazy DataFrames that compute only what it needs. If it reads one of them
    twice in a query, Spark reuses the underlying shuffle, so identifiers are still extracted only
    once. Jobs that share a `Warehouse` instead read the matched messages from a table that the
    first job materializes.

    Args:
        tables: The source tables.
        settings: Email filters and processing options.
        shared: Whether multiple jobs will use these stages.
        recipients: Whether messages include their recipients and direction.
    """

    def __init__(
        self,
        tables: Warehouse,
        settings: Settings,
        shared: bool = False,
        recipients: bool = True,
    ) -> None:
        self.tables = tables
        self.settings = settings
        self.shared = shared
        self.recipients = recipients
        self._selection: Column | None = None
        self._searched_events: DataFrame | None = None
        self._enriched_columns: tuple[str, ...] = ("*",)

    @classmethod
    def open(
        cls, spark: SparkSession, source: Source, settings: Settings, **changes: bool
    ) -> Self:
        """Return the stages for a job's arguments, overriding its settings with `changes`."""
        settings = replace(settings, **changes)
        if isinstance(source, Warehouse):
            return source.shared.setdefault(
                settings, cls(source, settings, shared=True)
            )
        return cls(open_source(spark, source), settings)

    def without_recipients(self) -> "Stages":
        """Return stages for a job that needs neither recipients nor directions.

        Merging duplicate events affects no other columns, so that step can be skipped.
        """
        return (
            self
            if self.shared
            else Stages(self.tables, self.settings, recipients=False)
        )

    def reading(self, *columns: str) -> "Stages":
        """Return stages for a job that reads only the given columns of `enriched`.

        Spark cannot prune columns across a materialization, so the job declares them up front.
        """
        if self.shared:
            return self
        stages = Stages(self.tables, self.settings, recipients=self.recipients)
        stages._selection, stages._enriched_columns = self._selection, columns
        return stages

    def storing_messages(self, *columns: str) -> "Stages":
        """Return stages that materialize the given columns of `searched` for reuse across branches.

        With a lazy DataFrame, each branch fetches and sorts all messages again to deduplicate
        them. These stages deduplicate once, and each branch scans only the columns it needs.
        """
        return (
            self
            if self.shared
            else _StoredMessages(self.tables, self.settings, columns)
        )

    def selecting(self, condition: Column) -> "Stages":
        """Return stages with messages filtered by a condition on conversation or sent time.

        Other messages' bodies are not read. If all messages are being matched anyway, filter that
        result instead.
        """
        stages = Stages(self.tables, self.settings)
        stages._selection = condition
        return stages

    def enriched_where(self, condition: Column) -> DataFrame:
        """Return `enriched` filtered by a condition on conversation or sent time."""
        return (
            self.enriched.where(condition)
            if self.shared
            else self.selecting(condition).enriched
        )

    @property
    def events(self) -> DataFrame:
        """The raw email event log."""
        return self.tables["email_events"]

    @cached_property
    def carriers(self) -> DataFrame:
        """Carriers and their names."""
        return carriers(self.tables)

    @cached_property
    def links(self) -> DataFrame:
        """Loads with their orders, customers and carrier."""
        return self._kept_if_shared(
            load_links(self.tables, self.settings.start_date), "links"
        )

    @cached_property
    def references(self) -> DataFrame:
        """All reference numbers that identify a load."""
        return load_references(self.tables, self.links)

    @cached_property
    def lookup(self) -> DataFrame:
        """Lookup table mapping each reference number to a single shipment."""
        return self._kept_if_shared(resolve_refnums(self.references), "lookup")

    def messages_with(self, **derived_columns: Column) -> DataFrame:
        """Return one row per tracking message, with columns derived from its raw event."""
        domain = self.settings.own_domain
        if not self.recipients:
            return deduplicate_messages(
                narrow_events(self.events, self.settings, **derived_columns), domain
            )
        merged = merge_duplicate_events(
            self.events, self.settings, self._selection, **derived_columns
        )
        if self._selection is not None:
            # A message is represented by its earliest event, which may fall outside the filter.
            earliest_events = deduplicate_messages(
                narrow_events(self.events, self.settings), domain
            )
            merged = merged.join(earliest_events.select("event_id"), "event_id", "semi")
        return self._as_messages(merged)

    @cached_property
    def messages(self) -> DataFrame:
        """One row per tracking message."""
        return self._kept_if_shared(self.messages_with(), "messages")

    def searched(self, direction: str | None = None) -> DataFrame:
        """Return all messages with extracted identifiers, ready to filter and pass to `match`.

        If `direction` is set, extraction may be skipped for messages in the opposite direction.
        """
        return self.enriched_in_full if self.shared else self._search(direction)

    def searched_with_singles(self) -> DataFrame:
        """Return all messages with extracted identifiers, regardless of sender or thread length.

        The extraction results are materialized and reused by downstream stages.
        """
        return self._as_messages(self._stored_search().drop("row_id"))

    def match(self, messages: DataFrame) -> DataFrame:
        """Match messages from `searched` to the shipments they reference."""
        return messages if self.shared else match_shipments(messages, self.lookup)

    def matched(self) -> DataFrame:
        """Return all messages with their matched shipments."""
        return self.match(self.searched())

    def matched_outbound(self) -> DataFrame:
        """Return messages from staff to external recipients, with their matched shipments."""
        return self.match(self.searched(OUTBOUND).where(has_direction(OUTBOUND)))

    def matched_inbound(self) -> DataFrame:
        """Return messages that have an external sender address, with their matched shipments."""
        return self.match(self.searched(INBOUND).where("external_sender IS NOT NULL"))

    @cached_property
    def enriched_in_full(self) -> DataFrame:
        """All `matched` messages, materialized. The write logs match rates and filter counts."""
        return self._write_matched()

    @cached_property
    def enriched(self) -> DataFrame:
        """Like `enriched_in_full`, for jobs that need neither identifiers nor raw addresses."""
        return (
            self.enriched_in_full
            if self.shared
            else self._write_matched(*_EVIDENCE_COLUMNS)
        )

    @cached_property
    def first_outreaches(self) -> DataFrame:
        """First outreaches matched to a carrier's load, with their recipients in ``contacts``."""
        outreaches = with_first_outreach(self.searched(OUTBOUND)).where(
            "is_first_outreach"
        )
        carrier_outreaches = self.match(outreaches).where("carrier_code IS NOT NULL")
        return carrier_outreaches.withColumn(
            "contacts", array_distinct("external_recipients")
        )

    def enriched_in_threads(self) -> DataFrame:
        """Return `enriched_in_full` with `THREAD_POSITION_COLUMNS` added."""
        if self.shared:
            return join_thread_positions(self.enriched_in_full)
        return self.write_in_threads(lambda rows: materialize(rows, "enriched"))

    def write_in_threads(self, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Pass the rows of `enriched_in_threads` to `write` without materializing them first.

        Thread positions and matches are computed from narrow projections of the materialized
        events, keyed by ``row_id``. The other columns are shuffled only once, to join with both.
        """
        if "enriched_in_full" in vars(self):
            return write(join_thread_positions(self.enriched_in_full))
        columns = match_shipments(self._search(None), self.lookup).columns
        events = self._stored_search()
        domain = self.settings.own_domain
        candidates = with_direction(events, domain).select(
            "row_id", *_THREADING_COLUMNS
        )
        deduplicated = deduplicate_messages(
            apply_scope_filters(candidates, events, self.settings), domain
        )
        thread_positions = (
            with_thread_position(deduplicated.drop("event_id", "sender"))
            .where("message_id IS NOT NULL")
            .select("row_id", "external_sender", *THREAD_POSITION_COLUMNS)
        )
        identifiers = events.select("row_id", *IDENTIFIER_COLUMNS)
        messages = (
            match_shipments(identifiers, self.lookup, "row_id")
            .join(thread_positions, "row_id")
            .join(events.drop(*IDENTIFIER_COLUMNS), "row_id")
        )
        messages_with_direction = with_direction(messages, domain)
        with self._reporting_matches(
            messages_with_direction, size("extracted_identifiers")
        ) as rows:
            return write(rows.select(*columns, *THREAD_POSITION_COLUMNS))

    def _write_matched(self, *excluded_columns: str) -> DataFrame:
        matched = match_shipments(self._search(None), self.lookup)
        columns = (
            matched.drop(*excluded_columns).select(*self._enriched_columns).columns
        )
        if self.recipients and self._selection is None:
            metrics_context = self._reporting_matches(
                self._matched_by_row(), col("identifier_count")
            )
        else:
            metrics_context = self._reporting_matches(
                matched, size("extracted_identifiers")
            )
        with metrics_context as rows:
            return materialize(rows.select(*columns), "enriched")

    def _matched_by_row(self) -> DataFrame:
        """Build the `matched` messages from the materialized events, adding ``identifier_count``.

        Deduplication and the identifier lookup take two shuffles each. Only the columns they need
        go through those shuffles, keyed by ``row_id``; the other columns are shuffled once.
        """
        events = self._stored_search()
        domain = self.settings.own_domain
        # A thread's events are clustered in the raw log, so partial aggregation shrinks the shuffle.
        raw_events = tracking_events(self.events, self.settings)
        candidates = apply_scope_filters(
            events.select("row_id", *_SELECTION_COLUMNS), raw_events, self.settings
        )
        deduplicated = deduplicate_messages(candidates.drop("conversation_id"), domain)
        identifiers = events.select("row_id", *IDENTIFIER_COLUMNS)
        events_with_counts = events.withColumn(
            "identifier_count", size(all_identifiers())
        )
        return (
            match_shipments(identifiers, self.lookup, "row_id")
            .join(deduplicated.select("row_id", "external_sender"), "row_id")
            .join(
                with_direction(events_with_counts, domain).drop(*IDENTIFIER_COLUMNS),
                "row_id",
            )
        )

    def _reporting_matches(
        self, matched: DataFrame, identifier_count: Column
    ) -> AbstractContextManager[DataFrame]:
        metrics = {
            "messages": count("*"),
            "with_identifiers": count_if(identifier_count > 0),
            "matched": count("carrier_code"),
            "match_rate_pct": percent(count("carrier_code"), count("*")),
            **truncation_metrics(),
        }
        if self.recipients:
            metrics |= {
                "not_internal": count_if(~has_direction(INTERNAL)),
                "outbound": count_if(has_direction(OUTBOUND)),
                "outbound_matched": count_if(has_direction(OUTBOUND) & is_matched()),
            }
        return reported(matched, "matching", **metrics)

    def _stored_search(self) -> DataFrame:
        """Materialize merged events for all senders and threads, with identifiers and ``row_id``."""
        if self._searched_events is None:
            relaxed_settings = replace(
                self.settings, multi_message_only=False, internal_senders_only=False
            )
            merged = merge_duplicate_events(
                self.events, relaxed_settings, **identifier_columns(relaxed_settings)
            )
            rows = merged.withColumn("row_id", monotonically_increasing_id())
            self._searched_events = materialize(
                limit_identifiers(rows, relaxed_settings), "searched", "zstd"
            )
        return self._searched_events

    def _search(self, direction: str | None) -> DataFrame:
        if (events := self._searched_events) is not None:
            return self._as_messages(
                apply_scope_filters(events.drop("row_id"), events, self.settings)
            )
        is_internal_sender = is_internal(col("sender"), self.settings.own_domain)
        sender_filter = {
            INBOUND: ~is_internal_sender,
            OUTBOUND: is_internal_sender,
        }.get(direction)
        messages = self.messages_with(
            **identifier_columns(self.settings, sender_filter)
        )
        return limit_identifiers(messages, self.settings)

    def _as_messages(self, merged: DataFrame) -> DataFrame:
        domain = self.settings.own_domain
        return with_direction(deduplicate_messages(merged, domain), domain)

    def _kept_if_shared(self, rows: DataFrame, name: str) -> DataFrame:
        return materialize(rows, name) if self.shared else rows


class _StoredMessages(Stages):
    """Stages that materialize `searched` with the selected columns, identifiers and ``row_id``."""

    def __init__(
        self, tables: Warehouse, settings: Settings, columns: tuple[str, ...]
    ) -> None:
        super().__init__(tables, settings)
        self._columns = columns
        self._stored: dict[str | None, DataFrame] = {}

    def searched(self, direction: str | None = None) -> DataFrame:
        if direction not in self._stored:
            row_id = monotonically_increasing_id().alias("row_id")
            rows = (
                super()
                .searched(direction)
                .select(row_id, *self._columns, *IDENTIFIER_COLUMNS)
            )
            self._stored[direction] = materialize(rows, "messages")
        return self._stored[direction]

    def match(self, messages: DataFrame) -> DataFrame:
        identifiers = messages.select("row_id", *IDENTIFIER_COLUMNS)
        matches = match_shipments(identifiers, self.lookup, "row_id")
        return matches.join(messages.drop(*IDENTIFIER_COLUMNS), "row_id")
