"""Jobs that profile the data before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import cleaning, estimates, profiling
from shelfrank.sources.tables import TablePaths, read_splits, read_table


def dataset_stats(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Compute exact row, user, book and pair counts, and the density of the user-book matrix.

    Returns one row. ``density`` is the fraction of all possible user-book pairs present in the data.
    """
    return profiling.dataset_stats(read_table(spark, data, "interactions"))


def cleaning_funnel(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Count raw rows and read rows by rating-cleaning outcome, to show what is dropped and why.

    A row is labelled ``null_id``, ``unrated`` (null or 0) or ``invalid_rating``, whichever applies first. Of a pair's
    remaining rows, the highest-rated is ``kept``, preferring read rows on ties, and the duplicates are ``repeat_same``
    or ``repeat_lower``. Returns one row per outcome.
    """
    return cleaning.cleaning_funnel(read_table(spark, data, "interactions"))


def signal_coverage(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Measure the overlap of read, rating and review signals, to show what a ratings-only model misses.

    Returns one row per combination of the three signals, with its pair, user and book counts.
    """
    return profiling.signal_coverage(read_table(spark, data, "interactions"))


def activity_histograms(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Compute histograms of pairs per user and per book, to show the long tail and skew of each distribution.

    ``degree_from`` is the power-of-two bucket of a user's or book's pair count.
    ``share_at_or_above`` is the fraction of all pairs in that bucket or a higher one.
    """
    return profiling.activity_histograms(read_table(spark, data, "interactions"))


def book_rating_stats(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Profile each book's reads, reviews and ratings, to find sparsely rated books that models overrate.

    Each user counts once, with their highest rating. ``liked_share`` is the fraction of ratings of 4 or more.
    """
    return profiling.book_rating_stats(read_table(spark, data, "interactions"))


def approx_dataset_stats(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Estimate distinct user, book and pair counts for each split, cheaply enough to run on every load.

    Returns one row per split and one for ``all``. Row counts are exact; distinct counts have a 0.8% standard error.
    """
    return estimates.approx_distinct_counts(read_splits(spark, data))


def approx_activity_quantiles(
    spark: SparkSession,
    data: TablePaths,
    *,
    percentiles: tuple[int, ...] = estimates.PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of reads per user and per book, to choose the eligibility threshold and candidate depth.

    Every read row is counted, and ids with no reads have a count of 0. Returns one row per kind and percentile.
    """
    return estimates.read_count_percentiles(
        read_table(spark, data, "interactions"), percentiles
    )
