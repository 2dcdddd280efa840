"""Repartition large aggregations and sorts by row count, so that per-task memory does not grow with the table.

Spark partitions scans by compressed size and shuffles by a fixed setting. Neither bounds the number of keys per task.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.functions.feedback import PAIR_KEYS
from shelfrank.limits import MAX_TASKS, Limits

# Skew detection: the rows sampled per task, and the row count above which a pair is skewed, in units of rows_per_task.
_SAMPLES_PER_TASK = 100
_SKEW_THRESHOLD_TASKS = 10


def repartition_if_large(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a step that processes ``n_rows`` rows, unless they fit in a single task."""
    spark = df.sparkSession
    n_tasks = ceil(n_rows / Limits.of(spark).rows_per_task)
    if n_tasks <= 1:
        return df
    return df.repartition(
        min(max(n_tasks, spark.sparkContext.defaultParallelism), MAX_TASKS), *keys
    )


def repartition_by_pair(interactions: DataFrame) -> DataFrame:
    """Repartition a large table for aggregation by user and book. The input should be cheap to count.

    Most pairs occur once, so map-side aggregation uses task memory without reducing the shuffle. Repartitioning is
    skipped, preserving map-side aggregation, if the duplicates of a single pair would overload a task.
    """
    n_rows = interactions.count()
    rows_per_task = Limits.of(interactions.sparkSession).rows_per_task
    if n_rows > _SKEW_THRESHOLD_TASKS * rows_per_task:
        fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
        sample_counts = (
            interactions.select(*PAIR_KEYS)
            .sample(fraction=fraction, seed=0)
            .groupBy(*PAIR_KEYS)
            .count()
        )
        if not sample_counts.filter(
            col("count") > _SKEW_THRESHOLD_TASKS * rows_per_task * fraction
        ).isEmpty():
            return interactions
    return repartition_if_large(interactions, n_rows, *PAIR_KEYS)
