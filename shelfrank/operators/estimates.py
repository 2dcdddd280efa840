"""Approximate statistics that shuffle small sketches instead of user-book pairs.

Distinct counts use theta sketches. They retain the smallest hashes seen, so an estimate depends only on the
set of values, not on order, duplicates or partitioning, and is exact at low cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from shelfrank.functions.feedback import PAIR_KEYS, has_ids, is_read
from shelfrank.functions.reporting import total
from shelfrank.operators.reshape import (
    KINDS,
    unpivot_by_kind,
    union_with_label,
    with_placeholders,
)

PERCENTILES = (10, 25, 50, 75, 90, 99)

# log2 of the number of hashes a sketch retains. The standard errors are 0.8 and 1.6 percent respectively.
_TABLE_SKETCH_SIZE = 14
_BOOK_SKETCH_SIZE = 12

# Pre-aggregate the scan tasks' sketches into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 512


def approx_distinct_counts(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows exactly and estimate distinct users, books and pairs per split and for ``all``, in one scan."""
    sketch_inputs = {
        "approx_users": col("user_id"),
        "approx_books": col("book_id"),
        "approx_pairs": when(has_ids(), xxhash64(*PAIR_KEYS)),
    }
    sketches = (
        union_with_label(splits, "split")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("split", "merge_group")
        .agg(
            count("*").alias("n_rows"),
            *(
                theta_sketch_agg(value, _TABLE_SKETCH_SIZE).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(c, _TABLE_SKETCH_SIZE)).alias(c)
        for c in sketch_inputs
    ]
    report = with_placeholders(sketches, "split", splits).rollup("split")
    return report.agg(total("n_rows").alias("n_rows"), *estimates).fillna(
        {"split": "all"}
    )


def read_count_percentiles(
    interactions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of read rows per user and per book, with a rank error of at most 0.01 percent."""
    per_id = unpivot_by_kind(interactions.filter(has_ids()), "is_read").groupBy(
        "kind", "id"
    )
    read_counts = with_placeholders(
        per_id.agg(count_if(is_read()).alias("reads")), "kind", KINDS
    )
    per_kind = read_counts.groupBy("kind").agg(
        count("reads").alias("n_ids"),
        percentile_approx(
            "reads", [percentile / 100 for percentile in percentiles]
        ).alias("values"),
    )
    per_percentile = per_kind.select(
        "*", posexplode(lit(list(percentiles))).alias("at", "percentile")
    )
    return per_percentile.select(
        "kind", "percentile", "n_ids", get("values", "at").alias("n_reads")
    )


def approx_reader_counts(interactions: DataFrame) -> DataFrame:
    """Estimate the number of distinct readers, ``approx_readers``, of each book that has been read."""
    estimate = theta_sketch_estimate(theta_sketch_agg("user_id", _BOOK_SKETCH_SIZE))
    return (
        interactions.filter(has_ids() & is_read())
        .groupBy("book_id")
        .agg(estimate.alias("approx_readers"))
    )
