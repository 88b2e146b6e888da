"""Tests comparing each job that has an exact result with its brute-force reference."""

import pytest

from haulmail import FolderWarehouse
from haulmail.catalog import discover_jobs
from tests.brute_force import EXPECTED
from tests.brute_force.model import ReferenceModel
from tests.helpers import assert_same_rows, write_tables


@pytest.fixture(scope="module")
def odd_results(run_jobs, odd_folder):
    return run_jobs(odd_folder, EXPECTED)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def empty_results(spark, run_jobs, empty_folder):
    return run_jobs(FolderWarehouse(spark, empty_folder), discover_jobs())


@pytest.mark.parametrize("name", discover_jobs())
def test_job_handles_empty_input(empty_results, empty_folder, name):
    expected = EXPECTED[name](ReferenceModel(empty_folder)) if name in EXPECTED else []
    assert_same_rows(empty_results[name].result(), expected)
