import logging
from concurrent.futures import ThreadPoolExecutor

import pytest

from haulmail import FolderWarehouse
from haulmail.catalog import discover_jobs
from haulmail.session import build_session
from tests.brute_force import EXPECTED
from tests.brute_force.model import ReferenceModel
from tests.helpers import collect_rows, sample, write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Yield a session whose time zone has a half-hour offset and DST, to expose UTC assumptions."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def run_jobs(request, spark):
    """Provide a function that runs jobs on a source and returns their rows as completed futures.

    Query planning dominates the runtime on small tables, so jobs run concurrently. Jobs that no
    selected test references are skipped.
    """
    selected = {
        item.name.partition("[")[2].rstrip("]") for item in request.session.items
    }
    jobs = discover_jobs()

    def run(source, job_names):
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(
                    lambda job: collect_rows(job(spark, source)), jobs[name]
                )
                for name in job_names
                if name in selected
            }

    return run


@pytest.fixture(scope="session")
def sample_warehouse(spark):
    return FolderWarehouse(spark, sample("sf0.01"))


@pytest.fixture(scope="session")
def sample_results(run_jobs, sample_warehouse):
    return run_jobs(sample_warehouse, EXPECTED)


@pytest.fixture(scope="session")
def sample_model():
    return ReferenceModel(sample("sf0.01"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def odd_model(odd_folder):
    return ReferenceModel(odd_folder)


@pytest.fixture(scope="session", params=["odd", "sf0.1"])
def model(request, odd_folder):
    """Return a reference model for the edge-case tables or the large sample.

    The edge-case tables are too small and too random to train on.
    """
    reference_model = ReferenceModel(
        odd_folder if request.param == "odd" else sample(request.param)
    )
    reference_model.is_learnable = request.param != "odd"
    return reference_model


@pytest.fixture
def reports(caplog):
    """Provide a function that returns the run report metrics logged so far, keyed by title."""
    caplog.set_level(logging.INFO, "haulmail")
    return lambda: {r.title: r.figures for r in caplog.records if r.name == "haulmail"}


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
