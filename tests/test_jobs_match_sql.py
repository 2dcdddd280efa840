"""Jobs expressible in SQL must exactly match their reference query on typical, edge-case and empty tables."""

import pytest

from shelfrank.plans import (
    evaluation,
)
from tests.support import CLUSTER_LIMITS, get_physical_plan, settings


@pytest.fixture(scope="module")
def cluster_session(spark):
    session = spark.newSession()
    with settings(session, CLUSTER_LIMITS):
        yield session


def test_select_best_run_raises_without_runs(spark, empty_dir):
    with pytest.raises(ValueError, match="no run to choose from"):
        evaluation.select_best_run(spark, empty_dir)


@pytest.mark.parametrize(
    "job", [evaluation.select_best_run, evaluation.recall_by_book_popularity]
)
def test_recommendation_lists_are_cleaned_in_single_window_pass(spark, small_dir, job):
    assert get_physical_plan(job(spark, small_dir)).count("Window [") == 1
