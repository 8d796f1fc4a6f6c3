"""Spark session and test data fixtures. ``TEST_DATA_DIR`` is the directory containing sf0.001, sf0.01 and sf0.1."""

import functools
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from spendcast.schema import HISTORY_EXPORT
from spendcast.session import local_session
from tests.awkward_tables import make_edge_case_tables
from tests.support import to_csv_bytes, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        memory="4g",
        settings={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    (directory / f"{HISTORY_EXPORT.name}.csv").write_bytes(
        to_csv_bytes(HISTORY_EXPORT, [])
    )
    return write_tables(directory)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def result_of(spark):
    """Return a function that runs a job on a data directory and caches the Arrow result across tests."""
    return functools.cache(lambda job, data_dir: job(spark, data_dir).toArrow())


@pytest.fixture(scope="module")
def _job_pool():
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run_ahead(request, _job_pool):
    """Return a function that gets the result of the current test's ``job``.

    Small jobs leave cores idle, so the test's other parametrized cases are submitted concurrently.
    """
    pool, futures = _job_pool

    def get_result(session, data_dir):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                job = item.callspec.params["job"]
                futures[item.nodeid] = pool.submit(
                    lambda job=job: job(session, data_dir).toArrow()
                )
        return futures[request.node.nodeid].result()

    return get_result
