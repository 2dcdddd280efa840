"""Test that skew handling distributes hot keys across partitions without changing results."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfrank.operators.skew import top_n_per_group, lookup_join, salted_join
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about half the rows have key 0 and some keys are null."""
    return spark.range(6000, numPartitions=4).selectExpr(
        "id", "nullif(IF(id % 2 = 0, 0, id % 101), 5) AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(50).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how, cluster_limits):
    assert_tables_equal(
        salted_join(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(
    spark, skewed, lookup, cluster_limits
):
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        joined_df = lookup_join(skewed, lookup, "key", 50, "left")
        partition_sizes = collect_sorted_rows(
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    assert max(count for _, count in partition_sizes) < 6000 / 5


def test_lookup_join_broadcasts_only_within_size_limit(spark, skewed, lookup):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "SortMergeJoin" not in get_physical_plan(
            lookup_join(skewed, lookup, "key", 50)
        )
        assert "SortMergeJoin" in get_physical_plan(
            lookup_join(skewed, lookup, "key", 10**9)
        )


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    after_shuffle, before_shuffle = get_physical_plan(
        top_n_per_group(skewed, 100, ["key"], ["id"])
    ).split("Exchange")
    assert "WindowGroupLimit" in after_shuffle and "WindowGroupLimit" in before_shuffle
