"""Tiled scoring for catalogues of any size: each task scores one block of users against one shard of books."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from shelfrank.functions.draws import hash_bucket, explode_buckets
from shelfrank.functions.vectors import vector_row_bytes
from shelfrank.limits import MAX_TASKS, Limits
from shelfrank.operators.skew import lookup_join
from shelfrank.sources.sinks import from_records

# Bounds on the number of user-book scores per task: about 0.1 to 20 seconds of work.
_MIN_TASK_SCORES = 10**7
_MAX_TASK_SCORES = 2 * 10**9


def shard_count(spark: SparkSession, n_books: int, rank: int) -> int:
    """Return the number of shards, with headroom so that a slightly oversized shard still fits the broadcast limit."""
    limits = Limits.of(spark)
    return max(
        1,
        ceil(
            n_books
            / max(
                0.8 * limits.broadcast_bytes / vector_row_bytes(rank),
                limits.rows_per_slice,
            )
        ),
    )


def task_count(spark: SparkSession, n_scores: int) -> int:
    """Return a scoring stage's task count based on compute cost. Spark would use the input size, which is small."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(n_scores / _MIN_TASK_SCORES)
    )
    return min(max(target_parallelism, ceil(n_scores / _MAX_TASK_SCORES), 1), MAX_TASKS)


def score_tiles(
    users: DataFrame,
    books: DataFrame,
    n_blocks: Mapping[int, int],
    score_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    spread_by: tuple[str, ...] = ("user_id",),
) -> DataFrame:
    """For each ``shard``, split its ``users`` into blocks and apply ``score_fn`` to each block and the shard's ``books``.

    ``n_blocks`` maps each shard to its block count. Shards missing from it are dropped before the shuffle.
    """
    tile_offsets = accumulate(n_blocks.values(), initial=0)
    records = [
        dict(shard=shard, n_blocks=n, first_tile=offset)
        for (shard, n), offset in zip(n_blocks.items(), tile_offsets)
    ]
    layout = from_records(
        users.sparkSession, records, "shard int, n_blocks int, first_tile int"
    )

    def group_by_tile(df: DataFrame, block: Column) -> GroupedData:
        with_block = lookup_join(df, layout, "shard", len(records)).withColumn(
            "block", block
        )
        # Both sides may derive from the same DataFrame. Re-aliasing avoids ambiguous column references.
        tiled = with_block.select(*df.columns, col("first_tile") + col("block")).toDF(
            *df.columns, "tile"
        )
        return tiled.repartitionById(
            min(sum(n_blocks.values()), MAX_TASKS), "tile"
        ).groupBy("tile")

    left = group_by_tile(users, hash_bucket(col("n_blocks"), *spread_by))
    right = group_by_tile(books, explode_buckets(col("n_blocks")))
    return left.cogroup(right).applyInArrow(score_fn, schema)


def with_seen(
    users: DataFrame, seen: DataFrame | None, join_keys: list[str]
) -> DataFrame:
    """Add a ``seen`` array of book ids. For pairs from one shard, it is no larger than the shard a task already holds."""
    if seen is None:
        return users.withColumn("seen", lit(None).cast("array<bigint>"))
    return users.join(
        seen.groupBy(*join_keys)
        .agg(collect_set("book_id").alias("seen"))
        .hint("merge"),
        join_keys,
        "left",
    )
