"""Range partitioning on document id, used to parallelise processing that depends on id order."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, from_json, get, lit, struct, when
from pyspark.sql.types import ArrayType

from shelfrank.limits import MAX_TASKS, Limits

_RANGES_PER_PARTITION = 4
_SAMPLED_KEYS_PER_RANGE = 20


def range_partition_id(docs_df: DataFrame, *tiebreak_cols: str) -> Column:
    """Return each row's range partition id, ordered by ``doc_id`` (nulls first) and then by ``tiebreak_cols``.

    The tiebreakers are integer columns that spread rows with a duplicate or null id across several ranges.
    Bounds come from a sample of fixed size per range, so each range holds a similar number of rows of ``docs_df``.
    Unlike those of ``repartitionByRange``, the bounds are stable across jobs and task retries.
    """
    keys_df = docs_df.select("doc_id", *tiebreak_cols)
    spark = docs_df.sparkSession
    n_rows = max(keys_df.count(), 1)
    min_ranges = _RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    n_ranges = min(
        max(min_ranges, n_rows // Limits.of(spark).rows_per_slice), MAX_TASKS
    )
    sampled_keys = keys_df.sample(
        min(1.0, _SAMPLED_KEYS_PER_RANGE * n_ranges / n_rows), seed=0
    ).toArrow()
    sorted_keys = sampled_keys.sort_by(
        [(name, "ascending") for name in keys_df.columns], null_placement="at_start"
    )
    bounds = sorted_keys.to_pylist()[_SAMPLED_KEYS_PER_RANGE::_SAMPLED_KEYS_PER_RANGE]
    if not bounds:
        return lit(0)
    # A single string literal needs only one JVM call, and Spark constant-folds it into an array.
    bounds_array = from_json(lit(json.dumps(bounds)), ArrayType(keys_df.schema))
    return _bisect_right(struct(*keys_df.columns), bounds_array, len(bounds))


def _bisect_right(key: Column, bounds: Column, n_bounds: int) -> Column:
    """Count the ascending ``bounds`` that are <= ``key``, using binary search."""
    steps = lit([2**power for power in reversed(range(n_bounds.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: acc
        + when(get(bounds, acc + step - 1) <= key, step).otherwise(0),
    )
