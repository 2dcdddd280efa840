"""Exact profiling statistics for an interaction table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from shelfrank.functions.feedback import (
    MIN_RELEVANT_RATING,
    PAIR_KEYS,
    has_ids,
    is_rated,
)
from shelfrank.functions.reporting import power_of_two_bucket, total
from shelfrank.operators.cleaning import distinct_pairs
from shelfrank.operators.graph import compute_degrees
from shelfrank.operators.reshape import unpivot_by_kind, union_with_label
from shelfrank.operators.signals import pair_feedback
from shelfrank.operators.spreading import repartition_by_pair


def dataset_stats(interactions: DataFrame) -> DataFrame:
    """Return one row with the row, user, book and pair counts, and the density of the user-book matrix."""
    counts = (
        repartition_by_pair(interactions)
        .groupBy(*PAIR_KEYS)
        .count()
        .agg(
            total("count").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("book_id").alias("n_books"),
            count_if(has_ids()).alias("n_pairs"),
        )
    )
    n_cells = col("n_users").cast("double") * col("n_books")
    return counts.withColumn("density", try_divide("n_pairs", n_cells))


def signal_coverage(interactions: DataFrame) -> DataFrame:
    """Count pairs, users and books for each combination of read, rated and reviewed in the data."""
    combinations = (
        pair_feedback(repartition_by_pair(interactions))
        .groupBy(
            "was_read", col("rating").isNotNull().alias("was_rated"), "was_reviewed"
        )
        .agg(
            count("*").alias("n_pairs"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("book_id").alias("n_books"),
        )
    )
    # Safe to collect into one row: there are at most eight combinations.
    collected = combinations.agg(
        collect_list(struct("*")).alias("rows"), F.sum("n_pairs").alias("all")
    )
    with_total = collected.select(inline("rows"), "all")
    return with_total.withColumn("pair_share", col("n_pairs") / col("all")).drop("all")


def activity_histograms(interactions: DataFrame) -> DataFrame:
    """Count users and books per power-of-two degree bucket, with the share of pairs at or above each bucket."""
    buckets = (
        compute_degrees(distinct_pairs(repartition_by_pair(interactions)))
        .groupBy("kind", power_of_two_bucket("degree").alias("degree_from"))
        .agg(count("*").alias("n_ids"), F.sum("degree").alias("n_pairs"))
    )
    kind_window = Window.partitionBy("kind")
    cumulative_pairs = F.sum("n_pairs").over(kind_window.orderBy(desc("degree_from")))
    return buckets.withColumn(
        "share_at_or_above", cumulative_pairs / F.sum("n_pairs").over(kind_window)
    )


def book_rating_stats(interactions: DataFrame) -> DataFrame:
    """Compute user, read, review and rating statistics per book, counting each user once."""
    n_liked = count_if(col("rating") >= MIN_RELEVANT_RATING)
    return (
        pair_feedback(repartition_by_pair(interactions))
        .groupBy("book_id")
        .agg(
            count("*").alias("n_users"),
            count_if("was_read").alias("n_readers"),
            count_if("was_reviewed").alias("n_reviewers"),
            count("rating").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
            try_divide(n_liked, count("rating")).alias("liked_share"),
        )
    )


def split_summary(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Count each split's raw rows, cleaned ratings, users and books, and users with observed and held-out ratings."""
    # Null the keys of rows that cleaning drops, so they aggregate to one count per task before the shuffle.
    keys = [when(has_ids() & is_rated(), col(name)).alias(name) for name in PAIR_KEYS]
    pairs = union_with_label(splits, "split").groupBy("split", *keys).count()

    count_exprs = []
    for name in splits:
        in_split = col("split") == name
        count_exprs.append(F.sum(when(in_split, col("count"))).alias(f"{name}_rows"))
        count_exprs.append(count(when(in_split, col("id"))).alias(f"{name}_ratings"))
    per_id = (
        unpivot_by_kind(pairs, "split", "count").groupBy("kind", "id").agg(*count_exprs)
    )

    is_user = col("kind") == "user"
    has_ratings = {name: col(f"{name}_ratings") > 0 for name in splits}
    report = []
    for name in splits:
        prefix, _, suffix = name.partition("_")
        overlap = lit(None).cast("long")
        if suffix:
            overlap = count_if(
                is_user
                & has_ratings[f"{prefix}_observed"]
                & has_ratings[f"{prefix}_heldout"]
            )
        report.append(
            struct(
                lit(name).alias("split"),
                total(when(is_user, col(f"{name}_rows"))).alias("n_raw_rows"),
                total(when(is_user, col(f"{name}_ratings"))).alias("n_ratings"),
                count_if(is_user & has_ratings[name]).alias("n_users"),
                count_if(~is_user & has_ratings[name]).alias("n_books"),
                overlap.alias("n_overlap_users"),
            )
        )
    return per_id.agg(array(*report).alias("report")).select(inline("report"))
