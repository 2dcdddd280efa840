"""Jobs that transform raw interactions into model training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.feedback import PAIR_KEYS
from shelfrank.operators import cleaning, graph, id_index, signals
from shelfrank.operators.sampling import Cohort, SamplingConfig, sample_rows
from shelfrank.operators.splitting import MIN_READS
from shelfrank.operators.spreading import repartition_by_pair
from shelfrank.sources.tables import TablePaths, read_table


def clean_ratings(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Filter interactions to explicit ratings from 1 to 5 and deduplicate, keeping each pair's highest rating.

    ``is_read`` is the maximum over the pair's validly rated rows. Pairs without a valid rating are dropped.
    """
    return cleaning.clean_ratings(_read_partitioned_interactions(spark, data))


def implicit_signal(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Build the implicit model's input, where each pair's strength is the sum of its read and reviewed flags."""
    return signals.pair_strengths(
        _read_partitioned_interactions(spark, data), signals.IMPLICIT_WEIGHTS
    ).drop("rating")


def combined_signal(
    spark: SparkSession,
    data: TablePaths,
    *,
    read_weight: float = 1.0,
    review_weight: float = 1.0,
    rating_weight: float = 1.0,
) -> DataFrame:
    """Build the combined model's input: a weighted sum of the read flag, the reviewed flag and ``rating / 5``.

    The three terms may come from different rows of a pair. Pairs with zero strength are dropped.
    """
    weights = signals.SignalWeights(read_weight, review_weight, rating_weight)
    return signals.pair_strengths(
        _read_partitioned_interactions(spark, data), weights
    ).select(*PAIR_KEYS, "strength")


def compact_id_index(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Map user and book ids to contiguous 0-based indices in id order, for tools that require 32-bit ids.

    Returns ``kind`` (user or book), the original ``id`` and its ``compact_id``.
    """
    return id_index.build_compact_id_index(read_table(spark, data, "interactions"))


def dense_core(
    spark: SparkSession, data: TablePaths, *, min_reads: int = MIN_READS
) -> DataFrame:
    """Compute the k-core: the largest set of read pairs where every user and book has degree at least ``min_reads``.

    This removes low-activity users and books from the training set. Each pair includes its user and book degrees.
    """
    return graph.compute_k_core(
        cleaning.distinct_read_pairs(_read_partitioned_interactions(spark, data)),
        min_reads,
    )


def sample_training_rows(
    spark: SparkSession,
    data: TablePaths,
    *,
    fraction: float = SamplingConfig.train_fraction,
    seed: int = SamplingConfig.train_seed,
) -> DataFrame:
    """Sample the raw training rows used by the explicit-feedback experiment.

    Rows are not cleaned or modified, and duplicate rows are sampled independently.
    """
    return sample_rows(read_table(spark, data, "train"), fraction, seed)


def sample_user_cohort(
    spark: SparkSession,
    data: TablePaths,
    *,
    size: int = SamplingConfig.cohort_size,
    seed: int = SamplingConfig.validation_seed,
) -> DataFrame:
    """Uniformly sample a cohort of users with ratings and return their full rating histories."""
    rated = cleaning.rated_rows(read_table(spark, data, "interactions"))
    histories = Cohort.draw(rated, size, seed).restrict(rated)
    return cleaning.with_float_rating(cleaning.max_ratings(histories))


def _read_partitioned_interactions(spark: SparkSession, data: TablePaths) -> DataFrame:
    return repartition_by_pair(read_table(spark, data, "interactions"))
