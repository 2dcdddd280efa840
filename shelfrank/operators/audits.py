"""Data quality checks for splits, recommendation lists and candidates, to run before relying on their metrics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    try_divide,
)

from shelfrank.functions.feedback import (
    PAIR_KEYS,
    has_ids,
    is_read,
    is_reviewed,
    valid_rating,
)
from shelfrank.functions.reporting import total
from shelfrank.operators.cleaning import distinct_pairs
from shelfrank.operators.ranking import (
    LIST_LENGTH,
    top_k_per_user,
    count_entries,
    clean_candidate_scores,
)
from shelfrank.operators.reshape import (
    KINDS,
    unpivot_by_kind,
    count_tables,
    union_with_label,
    filter_by_kind,
    with_placeholders,
)
from shelfrank.operators.skew import join_users_and_books
from shelfrank.operators.splitting import TRAINING_TABLES
from shelfrank.operators.spreading import repartition_if_large
from shelfrank.runtime import checkpointed

DEPTHS = (100, 200, 500)


def audit_split_leakage(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Return evaluation users who lack observed or held-out rows, have leaked held-out books or are in multiple groups."""
    labelled_pairs = union_with_label(
        {name: df.select(*PAIR_KEYS) for name, df in splits.items()}, "table"
    )
    per_pair = labelled_pairs.filter(has_ids()).groupBy(*PAIR_KEYS)
    per_pair = per_pair.agg(
        *(bool_or(col("table") == name).alias(name) for name in splits)
    )

    group_stats = []
    for group, training_tables in TRAINING_TABLES.items():
        observed, heldout = f"{group}_observed", f"{group}_heldout"
        other_tables = [name for name in splits if name not in (observed, heldout)]
        group_stats.append(
            struct(
                lit(group).alias("split"),
                "user_id",
                count_if(observed).alias("n_observed"),
                count_if(heldout).alias("n_heldout"),
                count_if(col(heldout) & _any_true(training_tables)).alias("n_leaked"),
                bool_or(_any_true(other_tables)).alias("in_other_group"),
            )
        )
    per_user = (
        per_pair.groupBy("user_id")
        .agg(array(*group_stats).alias("groups"))
        .select(inline("groups"))
    )
    eval_users = per_user.filter("n_observed > 0 OR n_heldout > 0")
    return eval_users.filter(
        "n_observed = 0 OR n_heldout = 0 OR n_leaked > 0 OR in_other_group"
    )


def audit_cold_start(training: DataFrame, relevant: DataFrame) -> DataFrame:
    """For each model type, count the relevant pairs whose user or book is missing from its training data."""
    feedback = training.filter(has_ids()).select(
        *PAIR_KEYS,
        valid_rating().isNotNull().alias("rated"),
        (is_read() | is_reviewed()).alias("used"),
    )
    known_ids = unpivot_by_kind(feedback, "rated", "used").groupBy("kind", "id")
    known_ids = checkpointed(
        known_ids.agg(bool_or("rated").alias("rated"), bool_or("used").alias("used"))
    )
    users = filter_by_kind(known_ids, "user")
    books = filter_by_kind(known_ids, "book")
    flagged = join_users_and_books(
        relevant, users, books, count_tables(users, books), "left"
    ).fillna(False)

    report = []
    for model, signals in (
        ("explicit", ["rated"]),
        ("implicit", ["used"]),
        ("combined", ["rated", "used"]),
    ):
        is_known_user, is_known_book = (
            _any_true(f"{kind}_{signal}" for signal in signals) for kind in KINDS
        )
        n_reachable = count_if(is_known_user & is_known_book)
        report.append(
            struct(
                lit(model).alias("model"),
                count("*").alias("n_relevant"),
                count_if(~is_known_user).alias("n_unknown_user"),
                count_if(is_known_user & ~is_known_book).alias("n_unknown_book"),
                n_reachable.alias("n_reachable"),
                try_divide(n_reachable, count("*")).alias("reachable_share"),
            )
        )
    return flagged.agg(array(*report).alias("report")).select(inline("report"))


def audit_recommendation_lists(
    run_lists: DataFrame, seen: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """For each run, count the users whose list has the wrong length, invalid ranks, duplicates or seen books."""
    list_keys = ["run_id", "user_id"]
    entries = run_lists.groupBy(*list_keys, "book_id", "rank_order").count()
    book_counts = entries.groupBy(*list_keys, "book_id").agg(
        count("*").alias("n"), F.sum("count").alias("n_rows")
    )
    book_stats = (
        book_counts.join(_with_flag(distinct_pairs(seen), "is_seen"), PAIR_KEYS, "left")
        .groupBy(*list_keys)
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_books"),
            count("is_seen").alias("n_seen"),
        )
    )
    # Count distinct ranks with 64-bit bitmaps, so a 100-entry list shuffles two rows instead of 100.
    rank_bitmaps = run_lists.groupBy(*list_keys, shiftright("rank_order", 6)).agg(
        expr("bit_count(bit_or(shiftleft(1L, rank_order & 63)))").alias("n_ranks"),
        F.min("rank_order").alias("first_rank"),
        F.max("rank_order").alias("last_rank"),
    )
    rank_stats = rank_bitmaps.groupBy(*list_keys).agg(
        F.sum("n_ranks").alias("n_ranks"),
        F.min("first_rank").alias("first_rank"),
        F.max("last_rank").alias("last_rank"),
    )
    per_list = book_stats.join(rank_stats, list_keys)
    n = col("n")
    return per_list.groupBy("run_id").agg(
        count("*").alias("n_users"),
        F.sum(col("n_rows") - n).alias("n_repeated_rows"),
        count_if(n < k).alias("n_short"),
        count_if(n > k).alias("n_long"),
        count_if(expr("n_ranks < n OR first_rank != 1 OR last_rank != n")).alias(
            "n_bad_ranks"
        ),
        count_if(col("n_books") < n).alias("n_book_twice"),
        count_if(col("n_seen") > 0).alias("n_with_seen"),
    )


def depth_sweep(
    candidates: DataFrame,
    seen: DataFrame,
    relevant: DataFrame,
    depths: Sequence[int] = DEPTHS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Report list lengths and hits when nested candidates are truncated to the top ``depth`` before the seen filter.

    Each shallower list is a prefix of the deepest one, so the candidates are ranked once for all depths.
    """
    n_entries = count_entries(candidates)
    scores = (
        clean_candidate_scores(candidates, n_entries)
        .join(_with_flag(distinct_pairs(seen), "is_seen"), PAIR_KEYS, "left")
        .join(_with_flag(relevant, "is_hit"), PAIR_KEYS, "left")
    )
    retrieved = top_k_per_user(
        repartition_if_large(scores, n_entries, "user_id"), max(depths), "position"
    )
    top_unseen = top_k_per_user(retrieved.filter("is_seen IS NULL"), k)
    entries_by_depth = top_unseen.withColumn(
        "depth", explode(lit(list(depths)))
    ).filter("position <= depth")
    per_list = entries_by_depth.groupBy("user_id", "depth").agg(
        count("*").alias("n"), count("is_hit").alias("hits")
    )
    per_depth = with_placeholders(per_list, "depth", depths).groupBy("depth")
    per_depth = per_depth.agg(
        count_if(col("n") == k).alias("n_full"),
        total("n").alias("n_listed"),
        total("hits").alias("n_hits"),
    )
    return per_depth.withColumn(
        "n_users", candidates.select(count("*")).scalar()
    ).select(
        "depth",
        "n_users",
        (col("n_users") - col("n_full")).alias("n_short_lists"),
        try_divide("n_listed", "n_users").alias("mean_list_length"),
        "n_hits",
    )


def _with_flag(pairs: DataFrame, flag: str) -> DataFrame:
    return pairs.withColumn(flag, lit(True))


def _any_true(columns: Iterable[str]) -> Column:
    return reduce(or_, map(col, columns))
