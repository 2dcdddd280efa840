"""Test that estimates stay within their error bounds and are unaffected by duplicate rows."""

import numpy as np
import pytest

from shelfrank.operators import estimates
from shelfrank.plans.profiling import approx_activity_quantiles, approx_dataset_stats
from shelfrank.plans.recommending import approx_popular_books, popular_books
from shelfrank.plans.shared_sql import HAS_IDS
from shelfrank.schemas import SPLITS
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture
def many_rows(spark):
    return spark.range(300_000).selectExpr(
        "id div 3 AS user_id", "id % 7 AS book_id", "1 AS is_read"
    )


def test_counts_are_exact_for_small_tables(spark, odd_dir):
    sources = {
        **{name: name for name in SPLITS},
        "all": f"({' UNION ALL '.join(f'FROM {n}' for n in SPLITS)})",
    }
    exact_query = " UNION ALL ".join(
        f"""SELECT '{name}', count(*), count(DISTINCT user_id), count(DISTINCT book_id),
                   count(DISTINCT (user_id, book_id)) FILTER ({HAS_IDS}) FROM {source}"""
        for name, source in sources.items()
    )
    assert collect_sorted_rows(
        approx_dataset_stats(spark, odd_dir)
    ) == collect_sorted_rows(run_sql(exact_query, odd_dir))


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(many_rows):
    duplicated_df = many_rows.union(many_rows).repartition(5)
    combined, original, duplicated = collect_sorted_rows(
        estimates.approx_distinct_counts({"once": many_rows, "twice": duplicated_df})
    )
    assert (combined[1], original[1], duplicated[1]) == (900_000, 300_000, 600_000)
    assert (
        combined[2:]
        == original[2:]
        == duplicated[2:]
        == pytest.approx((100_000, 7, 300_000), rel=0.05)
    )


def test_approx_reader_counts_are_within_tolerance_and_ignore_duplicates(many_rows):
    reader_counts = collect_sorted_rows(estimates.approx_reader_counts(many_rows))
    assert [n_readers for _, n_readers in reader_counts] == pytest.approx(
        [300_000 / 7] * 7, rel=0.1
    )
    assert (
        collect_sorted_rows(
            estimates.approx_reader_counts(many_rows.union(many_rows).repartition(5))
        )
        == reader_counts
    )


def test_approx_popular_books_is_exact_for_low_reader_counts(spark, odd_dir):
    exact_df = popular_books(spark, {"interactions": f"{odd_dir}/train.parquet"})
    assert collect_sorted_rows(
        approx_popular_books(spark, odd_dir)
    ) == collect_sorted_rows(exact_df)


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_percentiles_are_within_rank_error_bound(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    result = collect_sorted_rows(approx_activity_quantiles(spark, data_dir))
    assert len(result) == 12
    for kind, percentile, n_ids, n_reads in result:
        exact_query = f"SELECT count(*) FILTER (is_read = 1) FROM interactions WHERE {HAS_IDS} GROUP BY {kind}_id"
        counts = np.asarray(run_sql(exact_query, data_dir)[0])
        target_rank = percentile * n_ids / 100
        tolerance = 0.0001 * n_ids + 1
        assert n_ids == len(counts) and n_reads in counts
        assert (
            (counts < n_reads).sum() - tolerance
            <= target_rank
            <= (counts <= n_reads).sum() + tolerance
        )


def test_empty_tables_still_produce_report_rows(spark, empty_dir):
    assert collect_sorted_rows(approx_dataset_stats(spark, empty_dir)) == [
        (name, 0, 0, 0, 0) for name in sorted(["all", *SPLITS])
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(approx_activity_quantiles(spark, empty_dir))
    ] == [(0, None)] * 12
