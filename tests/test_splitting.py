"""Test that random splits and samples are correctly sized, free of leakage, unbiased and deterministic."""

from collections import Counter, defaultdict
from math import sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from shelfrank.operators import splitting
from shelfrank.operators.cleaning import (
    distinct_pairs,
    max_ratings,
    relevant_pairs,
    with_float_rating,
)
from shelfrank.operators.sampling import Cohort, SamplingConfig, sample_rows
from shelfrank.operators.splitting import SplitRules
from shelfrank.plans import preparation, splits
from shelfrank.schemas import SPLITS
from shelfrank.sources.tables import read_splits, read_table
from tests.support import (
    assert_tables_equal,
    read_csv_report,
    collect_sorted_rows,
    settings,
)


def is_within_binomial_tolerance(count, n, probability):
    return (
        abs(count - n * probability)
        <= 5 * sqrt(n * probability * (1 - probability)) + 1
    )


def test_holdout_split_marks_70_percent_of_each_history_as_observed(spark, odd_dir):
    split_df = splits.holdout_split(spark, odd_dir)
    assert_tables_equal(
        split_df.select("user_id", "book_id"),
        distinct_pairs(read_table(spark, odd_dir, "interactions")),
    )
    histories = defaultdict(list)
    for user, _, n_books, portion in collect_sorted_rows(split_df):
        histories[user, n_books].append(portion)
    for (_, n_books), portions in histories.items():
        assert (len(portions), portions.count("observed")) == (
            n_books,
            7 * n_books // 10,
        )


def test_holdout_split_is_invariant_to_partitioning_order_and_duplicates(
    spark, odd_dir, request
):
    interactions_df = read_table(spark, odd_dir, "interactions")
    expected = splitting.holdout_split(interactions_df).toArrow()
    request.getfixturevalue("cluster_limits")
    assert_tables_equal(
        splitting.holdout_split(interactions_df.union(interactions_df).repartition(5)),
        expected,
    )


def test_holdout_probability_is_uniform_across_books(spark):
    interactions_df = spark.range(20_000).selectExpr(
        "id div 10 AS user_id", "id % 10 AS book_id"
    )
    observed_counts_df = (
        splitting.holdout_split(interactions_df)
        .filter("portion = 'observed'")
        .groupBy("book_id")
        .count()
    )
    assert [
        is_within_binomial_tolerance(count, 2000, 0.7)
        for _, count in collect_sorted_rows(observed_counts_df)
    ] == [True] * 10


def test_user_group_sizes_match_split_ratios(spark):
    reads_df = spark.range(50_000).selectExpr(
        "id div 5 AS user_id", "1L AS book_id", "1 AS is_read"
    )
    group_sizes = dict(
        collect_sorted_rows(
            splitting.assign_user_groups(reads_df).groupBy("user_group").count()
        )
    )
    assert sum(group_sizes.values()) == 10_000
    for group, fraction in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
        assert is_within_binomial_tolerance(group_sizes[group], 10_000, fraction)


def test_split_rules_reject_invalid_percentages():
    with pytest.raises(ValueError, match="percentages"):
        SplitRules(validation_percent=60, test_percent=60)


def test_build_splits_writes_exactly_the_rows_of_eligible_users(
    spark, odd_dir, tmp_path, any_limits
):
    rules = SplitRules(min_reads=18, validation_percent=30, test_percent=40)
    assignments = collect_sorted_rows(
        splits.build_splits(spark, odd_dir, output_dir=str(tmp_path), rules=rules)
    )

    eligible_users_df = splits.eligible_users(spark, odd_dir, min_reads=18).select(
        "user_id"
    )
    eligible_rows_df = (
        read_table(spark, odd_dir, "interactions")
        .filter("book_id IS NOT NULL")
        .join(eligible_users_df, "user_id")
    )
    assert_tables_equal(
        spark.read.parquet(*(str(tmp_path / f"{name}.parquet") for name in SPLITS)),
        eligible_rows_df,
    )

    user_groups = dict(
        collect_sorted_rows(splits.split_users(spark, odd_dir, rules=rules))
    )
    pair_counts = Counter(row[:2] for row in collect_sorted_rows(eligible_rows_df))
    expected = [
        (
            user,
            book,
            (
                "train"
                if user_groups[user] == "train"
                else f"{user_groups[user]}_{portion}"
            ),
            pair_counts[user, book],
        )
        for user, book, _, portion in collect_sorted_rows(
            splitting.holdout_split(eligible_rows_df, rules)
        )
    ]
    assert assignments == expected
    assert {split for _, _, split, _ in assignments} == set(SPLITS)
    assert splits.split_leakage_audit(spark, str(tmp_path)).isEmpty()


def test_build_splits_writes_all_five_tables_for_empty_input(
    spark, empty_dir, tmp_path
):
    assert splits.build_splits(spark, empty_dir, output_dir=str(tmp_path)).isEmpty()
    assert [
        split_df.count() for split_df in read_splits(spark, str(tmp_path)).values()
    ] == [0] * 5


def test_duplicate_pairs_are_sampled_independently_regardless_of_file_splits(
    spark, tmp_path
):
    duplicates = pa.table(
        {
            "user_id": [1] * 40_000,
            "book_id": [None] * 39_999 + [2],
            "serial": range(40_000),
        }
    )
    pq.write_table(duplicates, tmp_path / "copies.parquet", row_group_size=5000)

    def collect_sample(fraction):
        return set(
            collect_sorted_rows(
                sample_rows(
                    spark.read.parquet(str(tmp_path / "copies.parquet")), fraction, 37
                )
            )
        )

    small_sample = collect_sample(0.02)
    assert is_within_binomial_tolerance(len(small_sample), 40_000, 0.02)
    assert small_sample < collect_sample(0.1) and len(collect_sample(1.0)) == 40_000
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        assert collect_sample(0.02) == small_sample


def test_training_sample_is_subset_of_input(spark, odd_dir):
    train_df = read_table(spark, odd_dir, "train")
    sample_df = preparation.sample_training_rows(spark, odd_dir)
    assert is_within_binomial_tolerance(sample_df.count(), train_df.count(), 0.02)
    assert sample_df.exceptAll(train_df).isEmpty()


def test_cohort_sampling_is_not_biased_by_activity_or_user_id(spark):
    interactions_df = spark.range(4000).selectExpr(
        "id AS user_id", "explode(sequence(0, IF(id % 2 = 0, 20, 0))) AS book_id"
    )
    sampled_users = [
        user
        for (user,) in collect_sorted_rows(Cohort.draw(interactions_df, 1000, 37).users)
    ]
    assert len(set(sampled_users)) == 1000
    assert is_within_binomial_tolerance(
        sum(user % 2 == 0 for user in sampled_users), 1000, 0.5
    )
    assert is_within_binomial_tolerance(
        sum(user < 2000 for user in sampled_users), 1000, 0.5
    )
    assert sampled_users == [
        user
        for (user,) in collect_sorted_rows(
            Cohort.draw(interactions_df.repartition(7), 1000, 37).users
        )
    ]


def test_cohort_sampling_preserves_full_user_histories(spark, odd_dir, any_limits):
    cohort_df = preparation.sample_user_cohort(spark, odd_dir, size=9)
    sampled_users = sorted({user for user, _, _ in collect_sorted_rows(cohort_df)})
    ratings_df = with_float_rating(
        max_ratings(read_table(spark, odd_dir, "interactions"))
    )
    assert len(sampled_users) == 9
    assert_tables_equal(
        cohort_df, ratings_df.filter(col("user_id").isin(sampled_users))
    )


def test_prepared_splits_share_one_cohort_per_group(spark, odd_dir, tmp_path):
    sampling = SamplingConfig(train_fraction=0.3, cohort_size=5)
    splits.prepare_splits(spark, odd_dir, output_dir=str(tmp_path), sampling=sampling)
    raw_splits = read_splits(spark, odd_dir)
    report = {
        row["split"]: row for row in read_csv_report(tmp_path / "split_report_csv")
    }

    sample_df = preparation.sample_training_rows(spark, odd_dir, fraction=0.3)
    assert_tables_equal(
        spark.table("train").drop("is_relevant"),
        with_float_rating(max_ratings(sample_df)),
    )
    assert (report["train"]["cohort_size"], report["train"]["n_overlap_users"]) == (
        "",
        "",
    )

    for group in ("validation", "test"):
        observed, heldout = f"{group}_observed", f"{group}_heldout"
        in_cohort = col("user_id").isin(
            sorted({row[0] for row in collect_sorted_rows(spark.table(observed))})
        )
        n_overlap = spark.table(heldout).select("user_id").distinct().count()
        for name in (observed, heldout):
            expected_df = with_float_rating(
                max_ratings(raw_splits[name].filter(in_cohort))
            )
            assert_tables_equal(spark.table(name).drop("is_relevant"), expected_df)
            reported_counts = [
                int(report[name][column])
                for column in ("n_rows", "cohort_size", "n_overlap_users")
            ]
            assert reported_counts == [expected_df.count(), 5, n_overlap]
        relevant_df = spark.sql(
            f"SELECT user_id, book_id FROM {heldout} WHERE is_relevant"
        )
        assert_tables_equal(
            relevant_df, relevant_pairs(raw_splits[heldout].filter(in_cohort))
        )
        assert spark.table(observed).filter("is_relevant IS NOT NULL").isEmpty()


def test_missing_column_error_includes_column_name(spark, small_dir, tmp_path):
    table_without_rating = pq.read_table(
        f"{small_dir}/interactions.parquet"
    ).drop_columns("rating")
    pq.write_table(table_without_rating, tmp_path / "interactions.parquet")
    with pytest.raises(ValueError, match="'interactions' lacks the columns .'rating'"):
        splits.eligible_users(spark, str(tmp_path))
