"""Test that large aggregations scale their partition count with row count without changing results."""

import re

from shelfrank.limits import SETTING_PREFIX
from shelfrank.models.coread import CoReadModel
from shelfrank.operators.splitting import training_rows
from shelfrank.operators.spreading import repartition_by_pair
from shelfrank.plans.evaluation import candidate_depth_sweep
from shelfrank.plans.evaluation_sql import CANDIDATE_DEPTH_SWEEP
from shelfrank.plans.profiling import cleaning_funnel, dataset_stats
from shelfrank.plans.profiling_sql import CLEANING_FUNNEL, DATASET_STATS
from shelfrank.plans.recommending_sql import COREAD_RECOMMENDATIONS
from shelfrank.sources.tables import read_splits
from tests.support import assert_tables_equal, get_physical_plan, run_sql, settings

ROWS_PER_TASK_KEY = f"{SETTING_PREFIX}rows_per_task"


def assert_distributed_and_matches_sql(
    result_df, partition_keys, reference_sql, data_dir
):
    keys_pattern = ", ".join(rf"{key}#\d+L" for key in partition_keys)
    assert re.search(
        rf"hashpartitioning\({keys_pattern}, \d+\), REPARTITION_BY_NUM",
        get_physical_plan(result_df),
    )
    assert_tables_equal(result_df, run_sql(reference_sql, data_dir))


def test_partition_count_scales_with_rows_unless_a_pair_is_skewed(spark):
    uniform_df = spark.range(100_000).selectExpr(
        "id div 7 AS user_id", "id % 7 AS book_id"
    )
    skewed_df = uniform_df.selectExpr("greatest(user_id, 5000) AS user_id", "book_id")
    with settings(spark, {ROWS_PER_TASK_KEY: 200}):
        assert ", 500), REPARTITION_BY_NUM" in get_physical_plan(
            repartition_by_pair(uniform_df)
        )
        assert repartition_by_pair(skewed_df) is skewed_df


def test_coread_score_aggregation_repartitions_by_user(spark, small_dir):
    splits = read_splits(spark, small_dir)
    with settings(
        spark, {ROWS_PER_TASK_KEY: 1000, f"{SETTING_PREFIX}rows_per_slice": 20}
    ):
        recs_df = CoReadModel.fit(training_rows(splits, "test")).recommend(
            splits["test_observed"]
        )
        assert_distributed_and_matches_sql(
            recs_df, ["user_id"], COREAD_RECOMMENDATIONS, small_dir
        )


def test_candidate_ranking_repartitions_by_user(spark, odd_dir):
    with settings(spark, {ROWS_PER_TASK_KEY: 200}):
        assert_distributed_and_matches_sql(
            candidate_depth_sweep(spark, odd_dir),
            ["user_id"],
            CANDIDATE_DEPTH_SWEEP,
            odd_dir,
        )


def test_cleaning_funnel_repartitions_by_pair(spark, odd_dir):
    with settings(spark, {ROWS_PER_TASK_KEY: 200}):
        assert_distributed_and_matches_sql(
            cleaning_funnel(spark, odd_dir),
            ["user_id", "book_id"],
            CLEANING_FUNNEL,
            odd_dir,
        )


def test_dataset_stats_repartitions_by_pair(spark, odd_dir):
    with settings(spark, {ROWS_PER_TASK_KEY: 200}):
        assert_distributed_and_matches_sql(
            dataset_stats(spark, odd_dir),
            ["user_id", "book_id"],
            DATASET_STATS,
            odd_dir,
        )
