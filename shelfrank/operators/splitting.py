"""Split users into train, validation and test groups, and their histories into observed and held-out portions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    row_number,
    when,
    zeroifnull,
)

from shelfrank.functions.draws import to_unit_interval, seeded_hash
from shelfrank.functions.feedback import PAIR_KEYS, has_ids, is_read
from shelfrank.operators.cleaning import distinct_pairs, max_ratings
from shelfrank.operators.reshape import union_with_label, union_all
from shelfrank.operators.skew import find_hot_keys, lookup_join, with_slice_count
from shelfrank.runtime import checkpointed
from shelfrank.schemas import SPLITS

MIN_READS = 5

# Training tables for each evaluation group. The group's own observed portion is included, since its users
# would otherwise be unknown to the model. Held-out portions are never included.
TRAINING_TABLES = {
    "validation": ("train", "validation_observed"),
    "test": ("train", "validation_observed", "test_observed"),
}
EVALUATED_GROUPS = tuple(TRAINING_TABLES)


@dataclass(frozen=True)
class SplitRules:
    """Configuration for splitting users and histories. Users not in validation or test are assigned to train."""

    min_reads: int = MIN_READS
    validation_percent: int = 10
    test_percent: int = 10
    observed_percent: int = 70
    seed: int = 42

    def __post_init__(self) -> None:
        eval_percents = (self.validation_percent, self.test_percent)
        if (
            min(eval_percents) < 0
            or sum(eval_percents) > 100
            or not 0 < self.observed_percent < 100
        ):
            raise ValueError(f"These percentages don't describe a split: {self}")

    def user_group(self) -> Column:
        """Assign a row's user to train, validation or test using a seeded hash of ``user_id``."""
        percentile = to_unit_interval(seeded_hash(self.seed, "group", "user_id")) * 100
        return (
            when(percentile < self.validation_percent, "validation")
            .when(percentile < self.validation_percent + self.test_percent, "test")
            .otherwise("train")
        )

    def book_draw(self) -> Column:
        """Return a seeded hash that orders each user's books pseudorandomly. Hashes never collide within a user."""
        return seeded_hash(self.seed, "holdout", *PAIR_KEYS)

    def n_observed(self) -> Column:
        """Return how many of a user's ``n_books`` belong to the observed portion."""
        return expr(f"n_books * {self.observed_percent:d} div 100")


def eligible_users(interactions: DataFrame, min_reads: int = MIN_READS) -> DataFrame:
    """Return users with at least ``min_reads`` read rows (including duplicates), along with their history sizes."""
    per_pair = interactions.filter(has_ids()).groupBy(*PAIR_KEYS)
    per_pair = per_pair.agg(count_if(is_read()).alias("reads"), count("*").alias("n"))
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("reads").alias("n_read_rows"),
        F.sum("n").alias("n_rows"),
        count("*").alias("n_books"),
    )
    return per_user.filter(col("n_read_rows") >= min_reads)


def assign_user_groups(
    interactions: DataFrame, rules: SplitRules = SplitRules()
) -> DataFrame:
    """Assign each eligible user a ``user_group``: train, validation or test."""
    read_counts = interactions.filter(has_ids() & is_read()).groupBy("user_id").count()
    eligible = read_counts.filter(col("count") >= rules.min_reads)
    return eligible.select("user_id", rules.user_group().alias("user_group"))


def holdout_split(
    interactions: DataFrame, rules: SplitRules = SplitRules()
) -> DataFrame:
    """Label each pair's ``portion`` so that exactly ``rules.n_observed()`` books per user are observed."""
    portion = when(col("place") <= rules.n_observed(), "observed").otherwise("heldout")
    return _shuffle_histories(interactions, rules).select(
        *PAIR_KEYS, "n_books", portion.alias("portion")
    )


def build_splits(
    interactions: DataFrame, rules: SplitRules = SplitRules()
) -> dict[str, DataFrame]:
    """Assign the rows of eligible users, unchanged, to the five split tables.

    A per-user threshold, the hash of the first held-out book, determines whether a row is observed or held out.
    This keeps a pair's rows in one split without grouping them, and avoids a shuffle if the users can be broadcast.
    """
    valid_rows = interactions.filter(has_ids())
    group = rules.user_group()
    is_evaluated = group != "train"
    # A single column-pruned scan provides both user eligibility and, for evaluated users only, their books.
    read_counts = valid_rows.groupBy(
        "user_id", when(is_evaluated, col("book_id")).alias("book_id")
    )
    read_counts = checkpointed(read_counts.agg(count_if(is_read()).alias("n_reads")))
    eligible = (
        read_counts.groupBy("user_id")
        .agg(F.sum("n_reads").alias("n"))
        .filter(col("n") >= max(rules.min_reads, 1))
    )
    first_heldout = _shuffle_histories(read_counts, rules).filter(
        col("place") == rules.n_observed() + 1
    )
    thresholds = first_heldout.select("user_id", col("draw").alias("cut"))
    users = checkpointed(eligible.select("user_id").join(thresholds, "user_id", "left"))
    n_users = users.count()

    def filter_eligible_rows(condition: Column) -> DataFrame:
        return lookup_join(
            valid_rows.filter(condition), users.filter(condition), "user_id", n_users
        )

    portion = when(rules.book_draw() < col("cut"), "observed").otherwise("heldout")
    eval_rows = checkpointed(
        filter_eligible_rows(is_evaluated)
        .withColumn("split", concat_ws("_", group, portion))
        .drop("cut")
    )
    splits = {name: eval_rows.filter(col("split") == name) for name in SPLITS}
    splits["train"] = filter_eligible_rows(~is_evaluated)
    return {name: split.select(*interactions.columns) for name, split in splits.items()}


def training_rows(splits: Mapping[str, DataFrame], group: str) -> DataFrame:
    """Union the training tables for a model that will be evaluated on ``group``."""
    return union_all(splits[name] for name in TRAINING_TABLES[group])


def training_ratings(splits: Mapping[str, DataFrame], group: str) -> DataFrame:
    """Return the ratings in :func:`training_rows`, cleaned per table, with the table name in ``source``."""
    return union_with_label(
        {name: max_ratings(splits[name]) for name in TRAINING_TABLES[group]}, "source"
    )


def _shuffle_histories(interactions: DataFrame, rules: SplitRules) -> DataFrame:
    """Return each pair with its hash (``draw``), 1-based per-user hash rank (``place``) and the user's ``n_books``.

    To handle skew, large histories are range-partitioned into slices by hash. Slices are ranked in separate
    tasks, then the ranks are offset by the cumulative size of the preceding slices.
    """
    hot_keys = find_hot_keys(interactions.filter(has_ids()), "user_id")
    pairs = distinct_pairs(interactions).withColumn("draw", rules.book_draw())
    slice_id = floor(to_unit_interval(col("draw")) * col("n_slices")).alias("slice")

    user_window = Window.partitionBy("user_id")
    slice_sizes = (
        pairs.join(broadcast(hot_keys), "user_id").groupBy("user_id", slice_id).count()
    )
    offsets = slice_sizes.select(
        "user_id",
        "slice",
        (F.sum("count").over(user_window.orderBy("slice")) - col("count")).alias(
            "in_earlier_slices"
        ),
        (F.sum("count").over(user_window) - col("count")).alias("in_other_slices"),
    )

    sliced = with_slice_count(pairs, hot_keys, "user_id").select(
        *PAIR_KEYS, "draw", slice_id
    )
    slice_window = Window.partitionBy("user_id", "slice").orderBy("draw")
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = sliced.withColumns(
        {
            "place": row_number().over(slice_window),
            "n": count("*").over(unbounded_window),
        }
    )
    return ranked.join(offsets, ["user_id", "slice"], "left").select(
        *PAIR_KEYS,
        "draw",
        (col("place") + zeroifnull("in_earlier_slices")).alias("place"),
        (col("n") + zeroifnull("in_other_slices")).alias("n_books"),
    )
