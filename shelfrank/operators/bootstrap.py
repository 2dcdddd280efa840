"""Bootstrap confidence intervals for the mean of a per-user metric.

Each replicate samples exactly as many users as the run has, with replacement. Users are hashed into buckets
of bounded size; a multinomial draw allocates a replicate's samples across the buckets, and each bucket is
resampled independently. This matches the classical bootstrap even for very few users, where the usual
Poisson weights give intervals that are too wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, percentile, sort_array

from shelfrank.functions.draws import hash_bucket
from shelfrank.limits import Limits
from shelfrank.operators.metrics import exact_mean
from shelfrank.runtime import checkpointed

REPLICATES = 2000


def bootstrap_mean_intervals(
    per_user: DataFrame,
    metric: str,
    replicates: int = REPLICATES,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return the user count, the mean of ``metric`` and its percentile confidence interval for each ``run_id``."""
    scores = checkpointed(per_user.select("run_id", "user_id", metric))
    n_buckets = scores.count() // Limits.of(scores.sparkSession).rows_per_slice + 1
    buckets = scores.groupBy(
        "run_id", hash_bucket(n_buckets, "user_id").alias("bucket")
    )

    def allocate_samples(bucket_sizes: pd.DataFrame) -> pd.DataFrame:
        bucket_sizes = bucket_sizes.sort_values("bucket")
        n_users = bucket_sizes["count"].sum()
        rng = _make_rng(seed, bucket_sizes["run_id"].iat[0], n_buckets)
        sample_sizes = rng.multinomial(
            n_users, bucket_sizes["count"] / n_users, replicates
        )
        return bucket_sizes[["run_id", "bucket"]].assign(shares=list(sample_sizes.T))

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                rng = _make_rng(seed, row.run_id, row.bucket)
                sums = [
                    rng.choice(row.scores, sample_size).sum()
                    for sample_size in row.shares
                ]
                yield pd.DataFrame(
                    {
                        "run_id": row.run_id,
                        "replicate": range(replicates),
                        "n": row.shares,
                        "sum": sums,
                    }
                )

    allocations = buckets.count().groupBy("run_id")
    allocations = allocations.applyInPandas(
        allocate_samples, "run_id bigint, bucket int, shares array<bigint>"
    )
    bucket_scores = buckets.agg(sort_array(collect_list(metric)).alias("scores")).join(
        allocations, ["run_id", "bucket"]
    )
    partial_sums = bucket_scores.mapInPandas(
        resample, "run_id bigint, replicate bigint, n bigint, sum double"
    )
    means = partial_sums.groupBy("run_id", "replicate").agg(
        (F.sum("sum") / F.sum("n")).alias("mean")
    )

    tail = (1 - confidence) / 2
    intervals = means.groupBy("run_id").agg(
        percentile("mean", tail).alias("ci_low"),
        percentile("mean", 1 - tail).alias("ci_high"),
    )
    observed = scores.groupBy("run_id").agg(
        count("*").alias("num_eval_users"), exact_mean(metric).alias(metric)
    )
    return observed.join(intervals, "run_id")


def _make_rng(*keys: int) -> np.random.Generator:
    return np.random.default_rng([int(key) % 2**64 for key in keys])
