"""Shared fixtures, including the Spark session and test data directories."""

import os
from types import SimpleNamespace

import pytest

from shelfrank.models.als import AlsTrainer
from shelfrank.runtime import start_session
from tests.brute_force import vectors_by_id
from tests.made_up_tables import make_edge_case_tables, write_tables
from tests.support import CLUSTER_LIMITS, collect_sorted_rows, settings


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "shelfrank tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose date logic that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(make_edge_case_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = {
        name: table.slice(0, 0) for name, table in make_edge_case_tables().items()
    }
    return write_tables(empty_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cluster_limits(spark):
    with settings(spark, CLUSTER_LIMITS):
        yield


@pytest.fixture(params=["default_limits", "cluster_limits"])
def any_limits(request):
    """Run a test with default limits and with cluster limits to cover both sets of code paths."""
    if request.param == "cluster_limits":
        request.getfixturevalue("cluster_limits")


@pytest.fixture
def fits(monkeypatch):
    """Record the training ratings, settings and resulting factors of every ALS fit in the test."""
    recorded_fits, original_fit = [], AlsTrainer.fit

    def recording_fit(trainer, als_settings):
        model = original_fit(trainer, als_settings)
        users = vectors_by_id(model.users)
        books = vectors_by_id(model.books)
        recorded_fits.append(
            SimpleNamespace(
                ratings=collect_sorted_rows(trainer.ratings),
                settings=als_settings,
                users=users,
                books=books,
            )
        )
        return model

    monkeypatch.setattr(AlsTrainer, "fit", recording_fit)
    return recorded_fits
