"""Test reports against hand-computed results on small synthetic tables."""

from math import log2

import pytest

from shelfrank.plans import evaluation, profiling, splits
from shelfrank.schemas import SCHEMAS
from tests.made_up_tables import NAN, write_tables
from tests.support import collect_sorted_rows, table

TABLES = {
    "interactions": [
        (None, 10, 1, 5.0, 0),
        (1, 10, 0, 4.0, 1),
        (1, 10, 1, 4.0, 0),
        (1, 10, 1, 2.0, 0),
        (1, 20, 1, 0.0, 0),
        (1, 30, 0, None, 0),
        (2, 10, 0, 3.0, 0),
        (2, 20, 1, NAN, 0),
        (3, 10, 2, 6.0, 0),
    ],
    # Book 10 has two readers, books 20 and 50 have one each, and book 30 is rated but not read.
    "train": [
        (8, 10, 1, 0.0, 0),
        (9, 10, 1, 0.0, 0),
        (9, 20, 1, 0.0, 0),
        (9, 50, 1, 0.0, 0),
        (9, 30, 0, 3.0, 0),
    ],
    "validation_observed": [(5, 20, 0, 0.0, 0)],
    "validation_heldout": [(5, 10, 1, 4.0, 0)],
    "test_observed": [(1, 40, 1, 5.0, 0), (1, 41, 0, 0.0, 0), (1, 42, 0, 0.0, 0)],
    # Books 10 and 30 are relevant to user 1, and book 20 is relevant to user 2.
    "test_heldout": [
        (1, 10, 1, 5.0, 0),
        (1, 30, 1, 4.0, 0),
        (1, 20, 1, 3.0, 0),
        (2, 20, 1, 4.0, 0),
        (2, 10, 0, 5.0, 0),
    ],
    # After deduplication and reranking, run 1 recommends [10, 20, 30] for user 1 and [10, 20] for user 2.
    # Run 2 recommends [40] for user 1, [20] for user 2 and [20, 10] for user 5.
    "run_lists": [
        (1, 1, 10, 1.0, 1),
        (1, 1, 10, 1.0, 1),
        (1, 1, 20, 1.0, 2),
        (1, 1, 30, 1.0, 3),
        (1, 2, 10, 1.0, 1),
        (1, 2, 20, 1.0, 5),
        (1, 2, 10, 1.0, 7),
        (2, 1, 40, 1.0, 1),
        (2, 2, 20, 1.0, 1),
        (2, 5, 20, 1.0, 1),
        (2, 5, 10, 1.0, 2),
    ],
    "candidate_lists": [
        (
            1,
            [
                {"book_id": book, "rating": score}
                for book, score in ((30, 1.0), (40, 9.0), (10, 5.0))
            ],
        ),
        (2, None),
    ],
}

RANK_2_DISCOUNT = 1 / log2(3)
# User 1's NDCG in run 1, with hits at ranks 1 and 3.
TWO_HIT_NDCG = 1.5 / (1 + RANK_2_DISCOUNT)

CASES = {
    profiling.cleaning_funnel: (
        {},
        [
            ("invalid_rating", 2, 1),
            ("kept", 2, 1),
            ("null_id", 1, 1),
            ("repeat_lower", 1, 1),
            ("repeat_same", 1, 0),
            ("unrated", 2, 1),
        ],
    ),
    profiling.signal_coverage: (
        {},
        [
            (False, False, False, 2, 2, 2, 2 / 6),
            (False, True, False, 1, 1, 1, 1 / 6),
            (True, False, False, 2, 2, 1, 2 / 6),
            (True, True, True, 1, 1, 1, 1 / 6),
        ],
    ),
    profiling.activity_histograms: (
        {},
        [
            ("book", 1, 1, 1, 1.0),
            ("book", 2, 2, 5, 5 / 6),
            ("user", 1, 1, 1, 1.0),
            ("user", 2, 2, 5, 5 / 6),
        ],
    ),
    profiling.book_rating_stats: (
        {},
        [
            (10, 3, 1, 1, 2, 3.5, 0.5),
            (20, 2, 2, 0, 0, None, None),
            (30, 1, 0, 0, 0, None, None),
        ],
    ),
    splits.cold_start_report: (
        {},
        [
            ("combined", 3, 1, 0, 2, 2 / 3),
            ("explicit", 3, 1, 1, 1, 1 / 3),
            ("implicit", 3, 1, 1, 1, 1 / 3),
        ],
    ),
    evaluation.list_audit: (
        {"k": 2},
        [(1, 2, 1, 0, 2, 1, 1, 0), (2, 3, 0, 2, 0, 0, 0, 2)],
    ),
    evaluation.list_coverage: (
        {},
        [(1, 2, 3, 2 / 3, 6 / 5, 2.0), (2, 3, 3, 2 / 3, 1.0, 1 / 3)],
    ),
    evaluation.select_best_run: ({}, [(2, RANK_2_DISCOUNT, 1, 0.5, 2)]),
    evaluation.recall_by_book_popularity: (
        {},
        [
            (1, 0, 1, 1, 1.0),
            (1, 1, 1, 1, 1.0),
            (1, 2, 1, 1, 1.0),
            (2, 0, 1, 0, 0.0),
            (2, 1, 1, 1, 1.0),
            (2, 2, 1, 0, 0.0),
        ],
    ),
    evaluation.paired_run_comparison: (
        {},
        [
            (
                1,
                2,
                2,
                (1 - RANK_2_DISCOUNT - TWO_HIT_NDCG) / 2,
                (1 - RANK_2_DISCOUNT + TWO_HIT_NDCG) / 2,
                1,
                1,
            )
        ],
    ),
    evaluation.metrics_at_cutoffs: (
        {"cutoffs": (1, 3)},
        [
            (1, 1, 0.25, 0.5, 0.5, 0.25, 2),
            (
                1,
                3,
                (5 / 6 + 1 / 2) / 2,
                (TWO_HIT_NDCG + RANK_2_DISCOUNT) / 2,
                0.5,
                1.0,
                2,
            ),
            (2, 1, 0.5, 0.5, 0.5, 0.5, 2),
            (2, 3, 0.5, 0.5, 1 / 6, 0.5, 2),
        ],
    ),
    evaluation.metrics_by_history_size: (
        {},
        [
            (1, 0, 1, RANK_2_DISCOUNT, 1.0),
            (1, 2, 1, TWO_HIT_NDCG, 1.0),
            (2, 0, 1, 1.0, 1.0),
            (2, 2, 1, 0.0, 0.0),
        ],
    ),
    evaluation.candidate_depth_sweep: (
        {"depths": (1, 2, 3), "k": 2},
        [(1, 2, 2, 0.0, 0), (2, 2, 2, 0.5, 1), (3, 2, 1, 1.0, 2)],
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    tables = {
        name: table(spark, SCHEMAS[name], rows).toArrow()
        for name, rows in TABLES.items()
    }
    return write_tables(tables, tmp_path_factory.mktemp("tiny"))


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, tiny_dir, job):
    options, expected = CASES[job]
    assert collect_sorted_rows(job(spark, tiny_dir, **options)) == list(
        map(pytest.approx, expected)
    )
