"""Test ranking and ranking metrics against hand-computed values and MLlib."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.mllib.evaluation import RankingMetrics

from shelfrank.operators.bootstrap import bootstrap_mean_intervals
from shelfrank.operators.metrics import evaluate, user_metrics
from shelfrank.operators.ranking import top_k_unseen
from shelfrank.plans.evaluation import bootstrap_ndcg_intervals, per_user_metrics
from tests.support import collect_sorted_rows, table

USER_BOOK_SCHEMA = "user_id bigint, book_id bigint"


def build_metric_inputs(spark, cases):
    """Build recommendation and relevance DataFrames from one ``(recommended books, relevant books)`` per user."""
    recommended = [
        (user, book, rank)
        for user, (books, _) in enumerate(cases)
        for rank, book in enumerate(books, 1)
    ]
    relevant = [(user, book) for user, (_, books) in enumerate(cases) for book in books]
    return table(spark, f"{USER_BOOK_SCHEMA}, rank_order int", recommended), table(
        spark, USER_BOOK_SCHEMA, relevant
    )


def test_top_k_unseen_assigns_consecutive_ranks_and_breaks_ties_by_book_id(spark):
    scores = [
        (1, 10, 4.75),
        (1, 30, 4.5),
        (1, 20, 4.5),
        (1, 40, 1.0),
        (2, 10, 3.0),
        (3, 10, -0.25),
    ]
    seen_df = table(spark, USER_BOOK_SCHEMA, [(1, 10), (2, 10), (3, 20)])
    recs_df = top_k_unseen(
        table(spark, f"{USER_BOOK_SCHEMA}, predicted_rating float", scores),
        seen_df,
        k=2,
    )
    assert collect_sorted_rows(recs_df) == [
        (1, 20, 4.5, 1),
        (1, 30, 4.5, 2),
        (3, 10, -0.25, 1),
    ]


def test_user_metrics_use_correct_denominators(spark):
    cases = [
        ([10, 20, 30], [10, 30]),
        ([10, 20, 30], [20, 40, 50, 60]),
        ([40], [40, 50]),
        ([10, 20, 30], [99]),
    ]
    metrics_df = user_metrics(
        *build_metric_inputs(spark, [*cases, ([10], []), ([], [10])]), k=3
    )
    expected = [
        (0, 2, 2, 2 / 3, 1, 5 / 6, 0.919721),
        (1, 4, 1, 1 / 3, 1 / 4, 1 / 8, 0.296082),
        (2, 2, 1, 1 / 3, 1 / 2, 1 / 2, 0.613147),
        (3, 1, 0, 0, 0, 0, 0),
    ]
    np.testing.assert_allclose(collect_sorted_rows(metrics_df), expected, atol=1e-6)


def test_metrics_are_zero_when_no_users_can_be_evaluated(spark):
    assert collect_sorted_rows(
        evaluate(*build_metric_inputs(spark, [([10], []), ([], [10])]))
    ) == [(0, 0, 0, 0, 0)]


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_mean_metrics_match_mllib(spark):
    rng, k = random.Random(1), 10
    cases = [
        (
            rng.sample(range(30), rng.randint(1, k)),
            rng.sample(range(30), rng.randint(1, 25)),
        )
        for _ in range(200)
    ]
    mllib = RankingMetrics(spark.sparkContext.parallelize(cases, 1))
    expected = (
        mllib.meanAveragePrecision,
        mllib.ndcgAt(k),
        mllib.precisionAt(k),
        mllib.recallAt(k),
        200,
    )
    assert collect_sorted_rows(evaluate(*build_metric_inputs(spark, cases), k)) == [
        pytest.approx(expected, rel=1e-12)
    ]


def test_small_sample_bootstrap_matches_exact_distribution(spark):
    scores = [0.0, 0.1, 0.35, 0.9]
    rows = [(1, user, score) for user, score in enumerate(scores)] + [(2, 1, 0.25)]
    multi_user_row, single_user_row = collect_sorted_rows(
        bootstrap_mean_intervals(
            table(spark, "run_id bigint, user_id bigint, x double", rows), "x"
        )
    )

    resample_means = [np.mean(resample) for resample in product(scores, repeat=4)]
    bounds = np.percentile(resample_means, [0.5, 6, 94, 99.5], method="inverted_cdf")
    assert (
        bounds[0] - 1e-12 <= multi_user_row[3] <= bounds[1] + 1e-12
        and bounds[2] - 1e-12 <= multi_user_row[4] <= bounds[3] + 1e-12
    )
    assert single_user_row == (2, 1, 0.25, 0.25, 0.25)


def test_multi_bucket_bootstrap_is_deterministic_and_has_expected_width(
    spark, cluster_limits
):
    scores_df = spark.range(3000).selectExpr(
        "-7L AS run_id", "id AS user_id", "pow(id / 3000, 2) AS x"
    )
    ((_, n, mean, low, high),) = result = collect_sorted_rows(
        bootstrap_mean_intervals(scores_df, "x")
    )
    std_error = np.std((np.arange(3000) / 3000) ** 2) / np.sqrt(n)
    assert ((mean - low) / std_error, (high - mean) / std_error) == pytest.approx(
        (1.96, 1.96), abs=0.35
    )
    assert (
        collect_sorted_rows(bootstrap_mean_intervals(scores_df.repartition(3), "x"))
        == result
    )


def test_confidence_intervals_contain_mean_ndcg_per_run(spark, odd_dir, empty_dir):
    means = dict(
        collect_sorted_rows(
            per_user_metrics(spark, odd_dir).groupBy("run_id").avg("ndcg_at_k")
        )
    )
    intervals = collect_sorted_rows(bootstrap_ndcg_intervals(spark, odd_dir))
    assert {run: mean for run, _, mean, _, _ in intervals} == pytest.approx(means)
    assert all(
        low - 1e-12 <= mean <= high + 1e-12 for _, _, mean, low, high in intervals
    )
    assert bootstrap_ndcg_intervals(spark, empty_dir).isEmpty()
