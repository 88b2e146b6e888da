"""Tests for batch job outputs, reported metrics and parameters."""

import csv
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from haulmail import FolderWarehouse, Settings, Thresholds
from haulmail.jobs import (
    automation,
    concentration,
    domains,
    enrichment,
    extracts,
    quality,
    responses,
    routing,
    threads,
)
from haulmail.sources.schemas import SchemaMismatchError
from tests.brute_force import EXPECTED
from tests.helpers import (
    assert_same_rows,
    column,
    event,
    reply,
    collect_rows,
    make_shipment_tables,
    write_tables,
)

LOAD, OTHER_LOAD = 70_000_001, 70_000_002
EXTERNAL_ADDRESS = "desk@tow.example"


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd_folder):
    return FolderWarehouse(spark, odd_folder)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Return a warehouse with two threads about one load each and an unanswered request."""
    events = [
        event(1, subject=f"Load {LOAD}", email_text="🚚" * 40_000),
        reply(2, 1),
        event(
            3,
            48,
            conversation_id="c2",
            email_text=f"About\n{OTHER_LOAD}",
            recipients=[EXTERNAL_ADDRESS],
        ),
        reply(4, 49, conversation_id="c2", email_text=f"<b>{OTHER_LOAD}</b>"),
        event(5, 72, conversation_id="c3"),
    ]
    tables = make_shipment_tables((LOAD, "C1", "T1"), (OTHER_LOAD, "C2", "T2"))
    folder = write_tables(
        tmp_path_factory.mktemp("small"), email_events=events, **tables
    )
    return FolderWarehouse(spark, folder)


def read_csv_rows(folder):
    rows = []
    for part in sorted(Path(folder).glob("part-*")):
        with part.open(newline="", encoding="utf-8-sig") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.mark.parametrize(
    ("changes", "events"),
    [
        ({}, [1, 2, 3, 4]),
        ({"internal_senders_only": True}, [1, 3]),
        ({"internal_senders_only": True, "own_domain": "Haul.example"}, [2, 4]),
        ({"multi_message_only": False}, [1, 2, 3, 4, 5]),
        ({"start_date": date(2026, 2, 4), "end_date": date(2026, 2, 4)}, [3, 4]),
    ],
)
def test_extract_respects_settings(spark, small, tmp_path, reports, changes, events):
    extracts.tracking_email_extract(
        spark, small, Settings(**changes), str(tmp_path / "out")
    )
    assert sorted(pq.read_table(tmp_path / "out")["event_id"].to_pylist()) == events
    assert reports()["mail extract"]["rows"] == len(events)


@pytest.mark.parametrize(("run_date", "workdays"), [(None, 2), (date(2026, 2, 10), 5)])
def test_workdays_are_counted_before_run_date(spark, odd_warehouse, run_date, workdays):
    # The edge-case calendar is missing Monday, 9 February, so only the preceding week counts.
    settings = Settings(date(2026, 2, 1), date(2026, 2, 3), run_date)
    for job in (extracts.tracking_email_extract, extracts.sql_file_export):
        assert set(column(job(spark, odd_warehouse, settings), "workdays")) == {
            workdays
        }


def test_workdays_are_null_when_month_has_no_days_before_run_date(spark, odd_warehouse):
    settings = Settings(date(2026, 2, 1), date(2026, 2, 3), run_date=date(2026, 2, 1))
    for job in (extracts.tracking_email_extract, extracts.sql_file_export):
        assert {
            row["workdays"] for row in collect_rows(job(spark, odd_warehouse, settings))
        } == {None}


@pytest.mark.parametrize(("limit", "matched"), [(20, 20), (None, 40)])
def test_identifier_limit_is_optional_and_reports_truncation(
    spark, tmp_path, reports, limit, matched
):
    loads = range(LOAD, LOAD + 40)
    events = [event(1, email_text=" ".join(map(str, loads))), reply(2, 1)]
    tables = make_shipment_tables(*[(load, "C1", "T1") for load in loads])
    folder = write_tables(tmp_path, email_events=events, **tables)
    result = enrichment.enriched_emails(
        spark, folder, Settings(body_identifier_limit=limit)
    )
    assert column(result, "match_count") == [0, matched]
    metrics = reports()["matching"]
    assert (metrics["bodies_cut"], metrics["identifiers_cut"]) == (
        matched < 40,
        40 - matched,
    )


@pytest.mark.parametrize(
    ("changes", "matched"),
    [
        ({}, ["m1", "m4"]),
        ({"search_bodies": False}, ["m1"]),
        ({"body_identifier_limit": 0}, ["m1"]),
        ({"clean_by_line": True}, ["m1", "m3", "m4"]),
    ],
)
def test_matching_respects_settings(spark, small, changes, matched):
    result = enrichment.enriched_emails(spark, small, Settings(**changes))
    assert column(result.where("match_count > 0"), "message_id") == matched


def test_profiles_are_sorted_by_concentration_and_reported(
    spark, odd_folder, odd_model, tmp_path, reports
):
    output = str(tmp_path / "out")
    result = collect_rows(
        concentration.carrier_recipient_analysis(spark, odd_folder, output=output)
    )
    written_pcts = [float(row["top_recipient_pct"]) for row in read_csv_rows(output)]
    assert written_pcts == sorted(
        (row["top_recipient_pct"] for row in result), reverse=True
    )
    totals = {row["carrier_code"]: row["total_emails"] for row in result}
    assert reports()["busiest carriers"]["total_emails"] == totals
    direction_counts = Counter(message.direction for message in odd_model.messages)
    assert reports()["matching"]["outbound"] == direction_counts["outbound"]
    assert reports()["matching"]["matched"] == sum(
        m.match_count > 0 for m in odd_model.enriched
    )


def test_sender_analysis_retains_external_senders(spark, small):
    internal_only = Settings(internal_senders_only=True)
    result = concentration.carrier_sender_analysis(spark, small, internal_only)
    assert column(result, "carrier_code") == ["T2"]


def test_first_outreach_analysis_reports_filter_funnel(
    spark, odd_warehouse, odd_model, reports
):
    concentration.first_outreach_carrier_analysis(spark, odd_warehouse)
    funnel = {row.stage: row.messages for row in EXPECTED["filter_funnel"](odd_model)}
    assert reports()["messages after each filter"] == funnel
    assert reports()["matched loads"]["not_in_crosswalk"] == 0
    assert "some conversations keep more than one staff message" in reports()


def test_reported_metrics_match_results(spark, odd_warehouse, reports):
    pairs = collect_rows(
        concentration.carrier_customer_recipient_analysis(spark, odd_warehouse)
    )
    totals = [pair["total_emails"] for pair in pairs if pair["top_recipient_pct"] >= 80]
    pair_metrics = reports()["pairs with a top share of 80% or more"]
    assert pair_metrics == {
        "pairs": len(totals),
        "avg_total_emails": sum(totals) / len(totals),
    }

    overlap_df = domains.domain_overlap_by_sender_type(spark, odd_warehouse)
    assert reports()["recipient domains"]["from_both"] == sum(
        column(overlap_df, "in_both")
    )

    outreach_df = threads.outreach_per_conversation_check(spark, odd_warehouse)
    outreach_metrics = reports()["staff messages per conversation"]
    assert outreach_metrics["maximum"] == max(
        column(outreach_df, "messages_per_conversation")
    )
    assert outreach_metrics["always_one"] is False


def test_candidates_are_written_only_when_non_empty(
    spark, odd_warehouse, tmp_path, reports
):
    job = automation.carrier_customer_automation_candidates
    output = tmp_path / "out"
    job(spark, odd_warehouse, thresholds=Thresholds(min_unique=999), output=str(output))
    assert not output.exists()
    job(spark, odd_warehouse, thresholds=Thresholds(1, 0.0), output=str(output))
    scores = [
        float(row["automation_confidence_score"]) for row in read_csv_rows(output)
    ]
    assert len(scores) > 3 and scores == sorted(scores, reverse=True)
    assert reports()["automation candidates"]["coverage_pct"] == 100


def test_customers_are_excluded_from_fallback_contacts_and_replies(spark, tmp_path):
    buyer = "buyer@shop.example"
    events = [
        event(1, 0, recipients=[buyer]),
        event(2, 1, subject=f"Load {LOAD}"),
        event(3, 2, recipients=["boss@shop.example"]),
        reply(4, 3, sender=buyer),
        event(5, 4, recipients=[EXTERNAL_ADDRESS]),
        reply(6, 5, sender=EXTERNAL_ADDRESS),
    ]
    contacts = [(buyer, "C1"), ("boss@shop.example", "C1")]
    tables = {
        "email_events": events,
        "party_contact": contacts,
        **make_shipment_tables((LOAD, "C1", "T1")),
    }
    result = responses.fallback_contact_outcomes(
        spark, write_tables(tmp_path, **tables)
    )
    assert result.collect() == [("T1", EXTERNAL_ADDRESS, 1, 1, 100.0)]


def test_half_life_is_configurable(spark, small):
    result = routing.recency_weighted_contacts(spark, small, half_life_days=49)
    assert column(result, "weight") == [0.25]


def test_sql_export_binds_parameters_safely_and_applies_limit(
    spark, small, tmp_path, reports
):
    sql_file = tmp_path / "thread.sql"
    sql_file.write_text(
        "SELECT message_id FROM email_events WHERE conversation_id = :thread;\n"
    )
    output = str(tmp_path / "new" / "folders" / "out.txt")

    def export(thread, limit=None):
        kwargs = {
            "sql_file": sql_file,
            "parameters": {"thread": thread},
            "limit": limit,
        }
        extracts.sql_file_export(spark, small, output=output, **kwargs)
        return sorted(row["message_id"] for row in read_csv_rows(output))

    assert export("c1") == ["m1", "m2"]
    assert export("c1' OR '1' = '1") == []
    assert len(export("c1", limit=1)) == reports()["SQL export"]["rows"] == 1
    with pytest.raises(FileNotFoundError):
        extracts.sql_file_export(spark, small, sql_file=tmp_path / "missing.sql")


def test_spreadsheet_export_writes_bom_and_truncates_long_cells(
    spark, small, tmp_path, reports
):
    extracts.spreadsheet_export(spark, small, output=str(tmp_path / "out"))
    for part in (tmp_path / "out").glob("part-*"):
        assert part.read_bytes().startswith(b"\xef\xbb\xbfmessage_id,")
    assert (
        max(row["email_text_clean"] for row in read_csv_rows(tmp_path / "out"))
        == "🚚" * 32_000
    )
    assert reports()["spreadsheet"] == {
        "rows": 4,
        "rows_cut": 1,
        "characters_cut": 8_000,
    }
    untruncated_df = extracts.spreadsheet_export(spark, small, cell_length=None)
    assert max(column(untruncated_df, "email_text_clean")) == "🚚" * 40_000


@pytest.mark.parametrize(
    ("by", "value"),
    [
        ("partycode", "C2"),
        ("loadnumber", str(OTHER_LOAD)),
        ("carrier", "T2"),
        ("refnum", str(OTHER_LOAD)),
        ("recipient", EXTERNAL_ADDRESS),
        ("domain", "tow.example"),
        ("conversation", "c2"),
        ("message", "m4"),
    ],
)
def test_threads_can_be_looked_up_by_any_key(spark, small, tmp_path, by, value):
    threads.customer_email_history(
        spark, small, by=by, value=value, output=str(tmp_path / "out")
    )
    assert [row["message_id"] for row in read_csv_rows(tmp_path / "out")] == [
        "m3",
        "m4",
    ]


def test_message_lookup_searches_only_its_thread_and_can_include_text(
    spark, small, reports
):
    job = threads.customer_email_history
    result = job(spark, small.folder, by="message", value="m4", with_text=True)
    assert reports()["matching"]["messages"] == 2
    assert column(result, "email_text_clean") == [str(OTHER_LOAD), f"About{OTHER_LOAD}"]
    assert result.columns[-3:] == ["sender", "subject", "email_text_clean"]


def test_filtered_transcripts_deduplicate_messages_across_threads(spark, tmp_path):
    events = [
        *(event(1), reply(2, 1), event(3, 2, conversation_id="c2")),
        reply(4, 3, conversation_id="c2", message_id="m2"),
    ]
    folder = write_tables(tmp_path / "in", email_events=events)
    output = str(tmp_path / "out")
    threads.thread_transcripts(spark, folder, messages=("m2", "unknown"), output=output)
    assert [row["message_id"] for row in read_csv_rows(output)] == ["m1", "m2"]
    (message,) = threads.thread_transcripts(
        spark, folder, conversations=("c2",)
    ).collect()
    assert (message.message_id, message.conversation_messages) == ("m3", 1)
    assert threads.thread_transcripts(spark, folder, messages=("unknown",)).isEmpty()


def test_validation_deduplicates_stored_events(
    spark, odd_folder, odd_model, tmp_path, reports
):
    quarantined = collect_rows(
        quality.email_event_validation(spark, odd_folder, str(tmp_path / "out"))
    )
    stored_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        stored_df.drop("reasons", "deliveries", "verdict"), odd_model.events
    )
    reason_counts = Counter(reason for row in quarantined for reason in row["reasons"])
    valid_count = len(odd_model.events) - len(quarantined)
    assert reports()["event validation"] == {"sound": valid_count, **reason_counts}


def test_validation_error_lists_mismatched_columns(spark, tmp_path):
    pq.write_table(pa.table({"event_id": ["1"]}), tmp_path / "email_events.parquet")
    with pytest.raises(
        SchemaMismatchError, match="event_id is string, not bigint.*sender is missing"
    ):
        quality.email_event_validation(spark, str(tmp_path))
