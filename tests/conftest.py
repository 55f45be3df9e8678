"""Shared Spark session and data directory fixtures."""

import functools
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from flowloom.session import build_session
from tests import awkward_tables
from tests.support import LARGE_TABLE_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Retry failed tasks, as on a cluster.
    # A time zone with daylight saving time exposes results that depend on the session time zone.
    settings = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("flowloom-tests", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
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


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_TABLE_CONF)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a directory of tables that are empty except for a single day request."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), {"day_requests": [(1, "Monday")]}
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def rows_by_folder(spark, sample_dir, awkward_dir, empty_dir):
    """Run a built-in job concurrently on all three data directories and cache the results."""
    data_dirs = [sample_dir, awkward_dir, empty_dir]

    @functools.lru_cache(maxsize=4)
    def run_job(job):
        def collect_rows(data_dir):
            return job(spark, data_dir).collect()

        with ThreadPoolExecutor(len(data_dirs)) as pool:
            return {
                data_dir: pool.submit(collect_rows, data_dir) for data_dir in data_dirs
            }

    return run_job


@pytest.fixture
def rows_of(rows_by_folder, any_dir):
    """Return a function that gets a built-in job's output rows for ``any_dir``."""
    return lambda job: rows_by_folder(job)[any_dir].result()
