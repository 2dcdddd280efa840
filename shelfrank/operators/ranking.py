"""Build ranked recommendation lists from scored books.

Lists have two formats. *Flat* lists have one row per recommended book: ``user_id``, ``book_id``,
``predicted_rating`` and a 1-based ``rank_order``. *Nested* lists have one row per user, whose
``recommendations`` contain ``book_id`` and ``rating``, best first. Ties are broken by ascending book id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    desc,
    isnan,
    posexplode,
    size,
    sort_array,
    struct,
)

from shelfrank.functions.feedback import PAIR_KEYS
from shelfrank.operators.cleaning import distinct_pairs
from shelfrank.operators.skew import broadcast_if_small, top_n_per_group
from shelfrank.operators.spreading import repartition_if_large
from shelfrank.runtime import checkpointed

# Final list length, number of candidates retrieved before removing seen books, and number of users per report.
LIST_LENGTH = 100
CANDIDATE_DEPTH = 500
REPORT_USERS = 20

LIST_COLUMNS = (*PAIR_KEYS, "predicted_rating", "rank_order")


def flatten(nested: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode nested lists into one row per entry, ranked by array position, with ``passthrough_cols`` last."""
    entries = nested.select(
        "user_id", posexplode("recommendations").alias("at", "entry"), *passthrough_cols
    )
    return entries.select(
        "user_id",
        col("entry.book_id").alias("book_id"),
        col("entry.rating").alias("predicted_rating"),
        (col("at") + 1).alias("rank_order"),
        *passthrough_cols,
    )


def nest_lists(lists: DataFrame) -> DataFrame:
    """Nest flat lists that are already truncated to a fixed length. The inverse of :func:`flatten`."""
    entry = struct("book_id", col("predicted_rating").alias("rating"))
    return lists.groupBy("user_id").agg(
        collect_in_rank_order(entry).alias("recommendations")
    )


def collect_in_rank_order(value: Column) -> Column:
    """Aggregate a group's values into an array, ordered by ``rank_order`` and then by value."""
    return sort_array(collect_list(struct("rank_order", value.alias("value"))))["value"]


def count_entries(nested: DataFrame) -> int:
    """Count the entries across all nested lists."""
    return nested.agg(F.sum(array_size("recommendations.book_id"))).first()[0] or 0


def clean_candidate_scores(
    nested: DataFrame, n_entries: int | None = None
) -> DataFrame:
    """Flatten external candidate lists, drop entries missing a book or score, and keep each pair's highest score.

    Pass ``n_entries`` to skip the call to :func:`count_entries`.
    """
    score = col("predicted_rating")
    n_entries = count_entries(nested) if n_entries is None else n_entries
    # Repartition while each list is still one row, so grouping a small input needs no further shuffle.
    entries = flatten(nested.repartition("user_id"))
    valid_entries = entries.filter(
        col("book_id").isNotNull() & score.isNotNull() & ~isnan(score)
    )
    return (
        repartition_if_large(valid_entries, n_entries, *PAIR_KEYS)
        .groupBy(*PAIR_KEYS)
        .agg(F.max(score).alias("predicted_rating"))
    )


def top_k_per_user(
    scores: DataFrame, k: int, rank_col: str = "rank_order"
) -> DataFrame:
    """Return each user's ``k`` highest-scoring books, with a 1-based rank in ``rank_col``."""
    return top_n_per_group(
        scores, k, ["user_id"], [desc("predicted_rating"), "book_id"], rank_col
    )


def top_k_unseen(scores: DataFrame, seen: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return flat lists of each user's ``k`` highest-scoring books, excluding the pairs in ``seen``."""
    return top_k_per_user(
        scores.join(distinct_pairs(seen), PAIR_KEYS, "left_anti"), k
    ).select(*LIST_COLUMNS)


def top_books(counts: DataFrame, count_col: str, n: int) -> DataFrame:
    """Return the overall top ``n`` books by ``count_col``, with ``rank_order`` as the first column."""
    top_n = counts.orderBy(desc(count_col), "book_id").limit(n)
    sorted_books = sort_array(
        collect_list(struct(-col(count_col), "book_id", count_col))
    )
    entries = top_n.agg(sorted_books.alias("chart")).select(
        posexplode("chart").alias("at", "entry")
    )
    return entries.select(
        (col("at") + 1).alias("rank_order"), "entry.book_id", f"entry.{count_col}"
    )


def clean_run_lists(run_lists: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Deduplicate each list, keeping each book's best rank, then re-rank from 1 and truncate to ``k``."""
    return top_n_per_group(
        _deduplicate_by_min_rank(run_lists),
        k,
        ["run_id", "user_id"],
        ["rank_order", "book_id"],
    )


def collect_prediction_lists(run_lists: DataFrame) -> DataFrame:
    """Collect each list's distinct books into the array ``pred_items`` in rank order, without truncating."""
    lists = _deduplicate_by_min_rank(run_lists).groupBy("run_id", "user_id")
    lists = lists.agg(collect_in_rank_order(col("book_id")).alias("pred_items"))
    return lists.withColumn("n_items", size("pred_items").cast("long"))


def filter_first_users(
    lists: DataFrame, n: int = REPORT_USERS, by: Sequence[str] = ()
) -> DataFrame:
    """Return all rows for the ``n`` users with the smallest ids, overall or per ``by`` group."""
    users = lists.select(*by, "user_id").distinct()
    first_users = (
        top_n_per_group(users, n, by, ["user_id"])
        if by
        else users.orderBy("user_id").limit(n)
    )
    return lists.join(
        broadcast_if_small(checkpointed(first_users)), [*by, "user_id"], "left_semi"
    )


def _deduplicate_by_min_rank(run_lists: DataFrame) -> DataFrame:
    return run_lists.groupBy("run_id", *PAIR_KEYS).agg(
        F.min("rank_order").alias("rank_order")
    )
