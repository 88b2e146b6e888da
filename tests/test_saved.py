"""Tests for analyses that read saved email enrichment results."""

from datetime import date

import pytest

from haulmail import FolderWarehouse, Settings, Thresholds
from haulmail.jobs import enrichment, responses, texts, threads
from haulmail.jobs.reanalysis import candidates_from_saved, save_enrichment
from haulmail.plans.saved import SavedEnrichment, UnusableEnrichment
from tests.brute_force import EXPECTED
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def saved(spark, odd_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("saved"))
    save_enrichment(spark, odd_folder, output=folder)
    return folder


def test_new_session_reads_only_saved_enrichment(spark, saved, odd_model):
    result = candidates_from_saved(
        spark.newSession(), saved, thresholds=Thresholds(5, 80)
    )
    assert all(saved in path for path in result.inputFiles())
    assert_same_rows(result, EXPECTED["saved_enrichment_reanalysis"](odd_model))


@pytest.mark.parametrize(
    "job",
    [
        enrichment.enriched_emails,
        enrichment.multi_load_attribution,
        threads.filter_funnel,
    ],
)
def test_results_from_saved_enrichment_match_results_from_source(
    spark, saved, odd_model, job
):
    assert_same_rows(
        job(spark, SavedEnrichment(spark, saved)), EXPECTED[job.__name__](odd_model)
    )


@pytest.mark.parametrize("settings", [Settings(), Settings(internal_senders_only=True)])
def test_save_enrichment_is_independent_of_job_order(
    spark, odd_folder, reports, settings
):
    standalone_df = save_enrichment(spark, odd_folder, settings)
    metrics = reports()["matching"]
    warehouse = FolderWarehouse(spark, odd_folder)
    enrichment.enriched_emails(spark, warehouse, settings)
    assert reports()["matching"] == metrics
    assert_same_rows(
        standalone_df, collect_rows(save_enrichment(spark, warehouse, settings))
    )


def test_mismatched_settings_and_incomplete_results_are_rejected(
    spark, saved, tmp_path
):
    SavedEnrichment(spark, saved, Settings(run_date=date(2026, 3, 1)))
    with pytest.raises(UnusableEnrichment, match="search_bodies was True, not False"):
        SavedEnrichment(spark, saved, Settings(search_bodies=False))
    (tmp_path / "settings").mkdir()
    with pytest.raises(UnusableEnrichment, match="no finished result"):
        SavedEnrichment(spark, str(tmp_path))


@pytest.mark.parametrize("job", [texts.clean_email_bodies, responses.outreach_replies])
def test_jobs_requiring_raw_events_reject_saved_enrichment(spark, saved, job):
    with pytest.raises(UnusableEnrichment, match="email_events"):
        job(spark, SavedEnrichment(spark, saved))


def test_saved_enrichment_is_never_overwritten(spark, saved, odd_folder):
    with pytest.raises(FileExistsError):
        save_enrichment(spark, odd_folder, output=saved)
