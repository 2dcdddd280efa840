"""Ranking metrics with binary relevance.

For a user with ``n_true`` relevant books, of which the list contains ``h`` at ranks ``r1 < ... < rh``:

* precision is ``h / k``, even for a list shorter than ``k``;
* recall is ``h / n_true``;
* average precision is ``sum(j / rj) / n_true``, even when ``n_true`` exceeds ``k``;
* NDCG is ``sum(1 / log2(rj + 1))`` divided by the same sum for ranks 1 to ``min(n_true, k)``.

All four are computed from the hit ranks and ``n_true``. Hits are found by joining on user and book, so a user's
relevant books are never collected into one row and no array is longer than ``k``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from shelfrank.functions.feedback import PAIR_KEYS
from shelfrank.operators.ranking import LIST_LENGTH

METRICS_SCHEMA = "mean_ap double, ndcg_at_k double, precision_at_k double, recall_at_k double, num_eval_users bigint"
METRIC_SUMS_SCHEMA = METRICS_SCHEMA.replace("double", "decimal(30, 18)")

_EXACT_DECIMAL_TYPE = "decimal(20, 18)"
_MEAN_SOURCE_COLUMNS = {
    "mean_ap": "average_precision",
    **{name: name for name in ("ndcg_at_k", "precision_at_k", "recall_at_k")},
}


def collect_relevant_books(relevant: DataFrame) -> DataFrame:
    """Collect each user's relevant books into the sorted array ``true_items``, for tools that expect sets."""
    item_sets = relevant.groupBy("user_id").agg(
        sort_array(collect_list("book_id")).alias("true_items")
    )
    return item_sets.withColumn("n_true", size("true_items").cast("long"))


def count_relevant_books(relevant: DataFrame) -> DataFrame:
    """Count each user's relevant books as ``n_true``."""
    return relevant.groupBy("user_id").agg(F.count("*").alias("n_true"))


def select_hits_and_first_rows(lists: DataFrame, relevant: DataFrame) -> DataFrame:
    """Select rows matching a relevant pair, flagged ``is_hit``, plus each list's first row so no list is dropped."""
    flagged = lists.join(relevant.withColumn("is_hit", lit(True)), PAIR_KEYS, "left")
    return flagged.filter(col("is_hit") | (col("rank_order") == 1))


def collect_hit_ranks(is_hit: Column) -> Column:
    """Aggregate the rows of one list into a sorted array of its hit ranks."""
    return sort_array(collect_list(when(is_hit, col("rank_order"))))


def user_hits(
    lists: DataFrame,
    relevant: DataFrame,
    by: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per list with sorted ``hit_ranks`` and ``n_true`` (null for users without relevant books).

    ``lists`` are flat and ranked from 1, ``relevant`` contains distinct pairs, and ``by`` names the columns
    that distinguish a user's lists. ``sizes`` is an optional precomputed result of :func:`count_relevant_books`.
    """
    hits = (
        select_hits_and_first_rows(lists, relevant)
        .groupBy(*by, "user_id")
        .agg(collect_hit_ranks(col("is_hit")).alias("hit_ranks"))
    )
    return hits.join(
        count_relevant_books(relevant) if sizes is None else sizes, "user_id", "left"
    )


def with_user_metrics(hits: DataFrame, k: Column | int = LIST_LENGTH) -> DataFrame:
    """Add ``n_hits`` and the four metrics at ``k`` to :func:`user_hits` output; all are null if ``n_true`` is null."""
    k, n_true = lit(k), col("n_true")
    ranks = when(n_true.isNotNull(), F.filter("hit_ranks", lambda rank: rank <= k))
    n_hits = array_size("hit_ranks").cast("long")
    precisions = transform("hit_ranks", lambda rank, hit_idx: (hit_idx + 1) / rank)
    return hits.withColumn("hit_ranks", ranks).withColumns(
        {
            "n_hits": n_hits,
            "precision_at_k": n_hits / k,
            "recall_at_k": n_hits / n_true,
            "average_precision": aggregate(precisions, lit(0.0), lambda acc, p: acc + p)
            / n_true,
            "ndcg_at_k": _dcg(col("hit_ranks"))
            / _dcg(sequence(lit(1), least(n_true, k))),
        }
    )


def user_metrics(
    lists: DataFrame, relevant: DataFrame, k: int = LIST_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the metrics for each list whose user has at least one relevant book."""
    hits = user_hits(lists, relevant, by).filter(col("n_true").isNotNull())
    return with_user_metrics(
        hits.select(*by, "user_id", "n_true", "hit_ranks"), k
    ).drop("hit_ranks")


def metric_sums(per_user: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Sum the metrics over users with relevant books, and count those users.

    Decimal addition is order-independent, so reruns are bit-identical, identical models tie exactly, and a user's
    contribution can be subtracted without rounding error.
    """
    sums = (
        F.sum(col(source).cast(_EXACT_DECIMAL_TYPE)).alias(name)
        for name, source in _MEAN_SOURCE_COLUMNS.items()
    )
    return per_user.groupBy(*by).agg(*sums, F.count("n_true").alias("num_eval_users"))


def means_from_sums(sums: DataFrame) -> DataFrame:
    """Convert :func:`metric_sums` output to means, which are 0 if there are no users."""
    return sums.withColumns(
        {
            name: _safe_mean(col(name), col("num_eval_users"))
            for name in _MEAN_SOURCE_COLUMNS
        }
    )


def mean_metrics(per_user: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Compute unweighted means over users with relevant books; all are 0 for a group with no such users."""
    return means_from_sums(metric_sums(per_user, by))


def evaluate(
    lists: DataFrame, relevant: DataFrame, k: int = LIST_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate flat lists against relevant pairs, returning one row of mean metrics overall or per ``by`` group."""
    return mean_metrics(with_user_metrics(user_hits(lists, relevant, by), k), by)


def exact_mean(metric: str) -> Column:
    """Average values in [0, 1] using decimal sums as in :func:`metric_sums`, returning 0 if there are none."""
    return _safe_mean(F.sum(col(metric).cast(_EXACT_DECIMAL_TYPE)), F.count(metric))


def _safe_mean(metric_sum: Column, count: Column) -> Column:
    return coalesce(try_divide(metric_sum.cast("double"), count), lit(0.0))


def _dcg(ranks: Column) -> Column:
    return aggregate(ranks, lit(0.0), lambda acc, rank: acc + 1 / log2(rank + 1))
