"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from haulmail.catalog import discover_jobs
from haulmail.cli import main
from tests.helpers import event, reply, make_shipment_tables, write_tables


@pytest.fixture
def source(tmp_path):
    events = [event(1, subject="Trip 42 70000001"), reply(2, 1)]
    tables = make_shipment_tables((70_000_001, "C1", "T1"))
    return ["--source", write_tables(tmp_path / "in", email_events=events, **tables)]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_options_are_passed_to_job(source, tmp_path):
    output = str(tmp_path / "out.parquet")
    main(
        ["subject_identifiers", *source, "--load-prefixes", "TRIP", "--output", output]
    )
    assert sorted(pq.read_table(output)["identifiers"].to_pylist()) == [
        [],
        ["42", "70000001"],
    ]


def test_sql_parameters_are_bound_to_statement(source, tmp_path, capsys):
    sql_file = tmp_path / "echo.sql"
    sql_file.write_text("SELECT :word AS word, :enddate AS day")
    options = ["--parameters", "word=a=b", "--end-date", "2026-02-03"]
    main(["sql_file_export", *source, "--sql-file", str(sql_file), *options])
    assert "a=b|2026-02-03" in capsys.readouterr().out


def test_matching_runs_once_for_multiple_jobs(source, tmp_path, caplog):
    jobs = ["carrier_automation_candidates", "automation_tiers", "enrichment_summary"]
    main(
        [
            "several",
            *jobs,
            *source,
            "--min-total",
            "1",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    tiers = pq.read_table(tmp_path / "out" / "automation_tiers.parquet")
    assert tiers["tier"].to_pylist() == ["medium"]
    assert any((tmp_path / "out" / "carrier_automation_candidates").glob("*.csv"))
    assert [getattr(record, "title", None) for record in caplog.records].count(
        "matching"
    ) == 1


def test_job_resumes_from_saved_enrichment(source, tmp_path, capsys):
    saved_path = str(tmp_path / "saved")
    no_limit_args = ["--body-identifier-limit", "none"]
    main(["save_enrichment", *source, *no_limit_args, "--output", saved_path])
    main(
        [
            "automation_tiers",
            "--from-saved",
            saved_path,
            *no_limit_args,
            "--min-total",
            "1",
        ]
    )
    assert "medium" in capsys.readouterr().out


def test_invalid_settings_raise_usage_error(source, capsys):
    with pytest.raises(SystemExit):
        main(["filter_funnel", *source, "--end-date", "2020-01-01"])
    assert "before start_date" in capsys.readouterr().err
