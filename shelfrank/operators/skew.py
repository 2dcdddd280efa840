"""Joins and per-group limits that handle data skew, where one user or book has a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    row_number,
    spark_partition_id,
    when,
)

from shelfrank.functions.draws import hash_bucket, explode_buckets
from shelfrank.limits import Limits
from shelfrank.operators.reshape import KINDS
from shelfrank.operators.spreading import repartition_if_large

# Estimated size of a row with a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 64

# Salt only this many of the most frequent keys, to bound the size of the hot-key broadcast. Any other key
# stays unsalted and accounts for less than 1/100,000 of the table.
MAX_SALTED_KEYS = 100_000


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return keys with too many rows for one task, and the number of salt buckets (``n_slices``) for each."""
    rows_per_slice = Limits.of(rows.sparkSession).rows_per_slice
    hot_keys = rows.groupBy(key).count().filter(col("count") > rows_per_slice)
    top_keys = hot_keys.orderBy(desc("count"), key).limit(MAX_SALTED_KEYS)
    return top_keys.select(
        key, ceil(col("count") / rows_per_slice).cast("int").alias("n_slices")
    )


def with_slice_count(rows: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Add ``n_slices`` from :func:`find_hot_keys` to every row, defaulting to 1 for other keys."""
    return rows.join(broadcast(hot_keys), key, "left").fillna({"n_slices": 1})


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sized_by: DataFrame | None = None,
    work_rows: int = 0,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` of any size with one row per key, salting hot keys to spread them across tasks.

    ``how`` must be an inner join or any type of left join. Pass ``sized_by`` to detect hot keys on a table that is
    cheaper to scan than ``rows``; it affects only load balancing. For a wide lookup, ``work_rows`` determines the
    partition count: it is the result size expressed as an equivalent number of narrow rows.
    """
    hot_keys = find_hot_keys(rows if sized_by is None else sized_by, key)
    n_slices = col("n_slices")
    # Hash the partition id to spread exact duplicates. Unlike a random salt, it is stable across task retries.
    salt = when(
        n_slices > 1, hash_bucket(n_slices, spark_partition_id(), *rows.columns)
    ).otherwise(0)
    salted = (
        with_slice_count(rows, hot_keys, key).withColumn("salt", salt).drop("n_slices")
    )
    replicated = (
        with_slice_count(lookup, hot_keys, key)
        .withColumn("salt", explode_buckets(n_slices))
        .drop("n_slices")
    )
    salted = repartition_if_large(salted, work_rows, key, "salt")
    return salted.join(replicated.hint("merge"), [key, "salt"], how).drop("salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_rows: int,
    how: str = "inner",
    row_bytes: int = NARROW_ROW_BYTES,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join for a small lookup and a salted join otherwise.

    ``lookup_rows`` must be a guaranteed upper bound on the lookup's row count.
    """
    if Limits.of(rows.sparkSession).can_broadcast(lookup_rows, row_bytes):
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how, sized_by)


def join_users_and_books(
    pairs: DataFrame,
    users: DataFrame,
    books: DataFrame,
    max_row_counts: Sequence[int],
    how: str = "inner",
    row_bytes: int = NARROW_ROW_BYTES,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join pairs to user and book lookup tables, prefixing the joined columns with ``user_`` and ``book_``.

    ``max_row_counts`` gives upper bounds on the row counts of ``users`` and ``books``, in that order.
    """
    joined = pairs
    for kind, lookup, max_rows in zip(KINDS, (users, books), max_row_counts):
        key = f"{kind}_id"
        prefixed = lookup.withColumnsRenamed(
            {name: f"{kind}_{name}" for name in lookup.columns if name != key}
        )
        joined = lookup_join(
            joined,
            prefixed,
            key,
            max_rows,
            how,
            row_bytes,
            pairs if sized_by is None else sized_by,
        )
    return joined


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a table of narrow rows is small. Runs a count, so ``df`` should be stored or cached."""
    is_small = Limits.of(df.sparkSession).can_broadcast(df.count(), NARROW_ROW_BYTES)
    return broadcast(df) if is_small else df


def top_n_per_group(
    rows: DataFrame,
    n: int,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str = "rank_order",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every map task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group is never shuffled in full to one task.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)
