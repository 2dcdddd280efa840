"""Comparisons and breakdowns of several recommender runs.

``lists`` are the cleaned lists from :func:`shelfrank.operators.ranking.clean_run_lists`, and ``relevant`` the
distinct pairs from :func:`shelfrank.operators.cleaning.relevant_pairs`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from shelfrank.functions.feedback import PAIR_KEYS
from shelfrank.functions.reporting import power_of_two_bucket, total
from shelfrank.operators.cleaning import distinct_pairs
from shelfrank.operators.metrics import (
    select_hits_and_first_rows,
    mean_metrics,
    collect_hit_ranks,
    user_hits,
    with_user_metrics,
)
from shelfrank.operators.reshape import union_with_label
from shelfrank.operators.skew import salted_join
from shelfrank.runtime import checkpointed

RUN_KEY = ("run_id",)
CUTOFFS = (5, 10, 20, 50, 100)

# NDCG values that match to this many decimal places are treated as equal.
NDCG_DECIMALS = 9


def metrics_by_split(
    lists: DataFrame, relevant: Mapping[str, DataFrame], k: int
) -> DataFrame:
    """Compute each run's mean metrics against each split's ground truth, in one pass over the lists."""
    ground_truth = union_with_label(relevant, "split")
    split_flags = ground_truth.groupBy(*PAIR_KEYS).agg(
        *(bool_or(col("split") == name).alias(name) for name in relevant)
    )
    per_split = [
        struct(
            lit(name).alias("split"), collect_hit_ranks(col(name)).alias("hit_ranks")
        )
        for name in relevant
    ]
    hits = (
        select_hits_and_first_rows(lists, split_flags)
        .groupBy(*RUN_KEY, "user_id")
        .agg(array(*per_split).alias("per_split"))
    )
    relevant_counts = ground_truth.groupBy("user_id", "split").agg(
        count("*").alias("n_true")
    )
    hits_with_counts = hits.select(*RUN_KEY, "user_id", inline("per_split")).join(
        relevant_counts, ["user_id", "split"], "left"
    )
    return mean_metrics(with_user_metrics(hits_with_counts, k), [*RUN_KEY, "split"])


def best_run(split_metrics: DataFrame) -> DataFrame:
    """Select the run with the best validation NDCG from :func:`metrics_by_split`, breaking ties by lowest run id."""
    agg_exprs = [
        F.max(when(col("split") == split, col(source))).alias(f"{split}_{name}")
        for split in ("validation", "test")
        for name, source in (("ndcg", "ndcg_at_k"), ("users", "num_eval_users"))
    ]
    runs = split_metrics.groupBy("run_id").agg(*agg_exprs)
    return runs.orderBy(
        F.round("validation_ndcg", NDCG_DECIMALS).desc(), "run_id"
    ).limit(1)


def metrics_at_cutoffs(
    lists: DataFrame, relevant: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute each run's mean metrics at several cutoffs, finding the hits only once."""
    hits = user_hits(lists, relevant, RUN_KEY).withColumn(
        "k", explode(lit(list(cutoffs)))
    )
    return mean_metrics(with_user_metrics(hits, col("k")), ["run_id", "k"])


def metrics_by_history_size(per_user: DataFrame, observed: DataFrame) -> DataFrame:
    """Compute each run's mean NDCG and recall per power-of-two bucket of the users' observed book counts."""
    history_sizes = (
        distinct_pairs(observed).groupBy("user_id").agg(count("*").alias("n_books"))
    )
    bucket = power_of_two_bucket("n_books").alias("history_from")
    means = mean_metrics(
        per_user.join(history_sizes, "user_id", "left"), ["run_id", bucket]
    )
    return means.select(
        "run_id", "history_from", "num_eval_users", "ndcg_at_k", "recall_at_k"
    )


def paired_comparison(per_user: DataFrame) -> DataFrame:
    """Compute the mean NDCG difference and its standard error for each pair of runs, over their common users.

    Each user has one score per run. The differences are partially aggregated in the task that computes them,
    so only one partial result per pair of runs is shuffled.
    """
    scores = sort_array(collect_list(struct("run_id", "ndcg_at_k"))).alias("scores")
    run_a_scores = (
        per_user.groupBy("user_id")
        .agg(scores)
        .select("scores", posexplode("scores").alias("at", "a"))
    )
    run_pairs = run_a_scores.select(
        "a", explode(F.slice("scores", col("at") + 2, size("scores"))).alias("b")
    )
    ndcg_diff = col("b.ndcg_at_k") - col("a.ndcg_at_k")
    tolerance = 10.0**-NDCG_DECIMALS
    return run_pairs.groupBy(
        col("a.run_id").alias("run_a"), col("b.run_id").alias("run_b")
    ).agg(
        count("*").alias("n_users"),
        avg(ndcg_diff).alias("mean_diff"),
        (stddev_samp(ndcg_diff) / sqrt(count("*"))).alias("std_error"),
        count_if(ndcg_diff > tolerance).alias("n_better"),
        count_if(ndcg_diff < -tolerance).alias("n_worse"),
    )


def list_coverage(lists: DataFrame, reader_counts: DataFrame) -> DataFrame:
    """Compute each run's coverage of the catalogue in ``reader_counts``, mean book popularity and list overlap.

    A book that appears in ``n`` lists is shared by ``n * (n - 1)`` ordered pairs of users, which gives the exact
    mean overlap between two lists without pairwise comparisons.
    """
    book_counts = lists.groupBy("run_id", "book_id").agg(
        count("*").cast("double").alias("n"),
        count_if(col("rank_order") == 1).alias("times_first"),
    )
    n, n_users = col("n"), F.sum("times_first")
    runs = (
        book_counts.join(reader_counts, "book_id", "left")
        .groupBy("run_id")
        .agg(
            n_users.alias("n_users"),
            count("*").alias("n_books"),
            count("n_readers").alias("catalogue_coverage"),
            (total(n * col("n_readers")) / F.sum(n)).alias("mean_readers"),
            try_divide(F.sum(n * (n - 1)), n_users * (n_users - 1.0)).alias(
                "mean_shared_books"
            ),
        )
    )
    catalogue_size = reader_counts.select(count_if(col("n_readers") > 0)).scalar()
    return runs.withColumn(
        "catalogue_coverage", try_divide("catalogue_coverage", catalogue_size)
    )


def recall_by_book_popularity(
    lists: DataFrame, relevant: DataFrame, reader_counts: DataFrame
) -> DataFrame:
    """Compute each run's recall over its users' relevant pairs, per power-of-two bucket of book reader counts."""
    bucket = power_of_two_bucket("n_readers").alias("readers_from")
    bucketed = checkpointed(
        salted_join(relevant, reader_counts, "book_id", "left").select(
            *PAIR_KEYS, bucket
        )
    )
    per_bucket = bucketed.groupBy("user_id", "readers_from").agg(
        count("*").alias("n_relevant")
    )
    per_user = per_bucket.groupBy("user_id").agg(
        collect_list(struct("readers_from", "n_relevant")).alias("bands")
    )
    joined = select_hits_and_first_rows(
        lists, bucketed.withColumnRenamed("readers_from", "hit_band")
    ).join(per_user, "user_id")
    counts = (
        joined.select("*", inline("bands"))
        .groupBy("run_id", "readers_from")
        .agg(
            total(when(col("rank_order") == 1, col("n_relevant"))).alias("n_relevant"),
            count_if(col("hit_band") == col("readers_from")).alias("n_hits"),
        )
    )
    return counts.withColumn("hit_share", col("n_hits") / col("n_relevant"))
