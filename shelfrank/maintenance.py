"""Persisted tables that batch jobs update incrementally with new interactions, avoiding a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfrank.functions.feedback import PAIR_KEYS
from shelfrank.operators.cleaning import distinct_pairs, max_ratings, with_float_rating
from shelfrank.operators.ranking import (
    LIST_LENGTH,
    flatten,
    nest_lists,
    top_k_unseen,
    clean_candidate_scores,
)
from shelfrank.operators.sampling import Cohort
from shelfrank.runtime import checkpointed
from shelfrank.schemas import NESTED_LISTS_SCHEMA
from shelfrank.sources.keyed_table import KeyedTable


class StoredRatings:
    """The highest valid rating per user-book pair. ``merge_action`` records the change since the initial load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "user_id bigint, book_id bigint, rating double, merge_action string"
        self.table = KeyedTable(spark, path, schema, PAIR_KEYS)

    def load(self, interactions: DataFrame) -> None:
        """Initialise the table from historical interactions, unless it is already loaded."""
        self.table.create(
            max_ratings(interactions).withColumn("merge_action", lit("unchanged"))
        )

    def merge(self, interactions: DataFrame) -> None:
        """Upsert ratings that are new or higher than the stored value. The merge is idempotent."""
        incoming = checkpointed(max_ratings(interactions))
        existing = self.table.lookup(incoming).withColumnRenamed(
            "rating", "stored_rating"
        )
        changes = incoming.join(existing, PAIR_KEYS, "left").filter(
            "stored_rating IS NULL OR rating > stored_rating"
        )
        in_initial_load = col("merge_action").isin("unchanged", "updated")
        self.table.upsert(
            changes.withColumn(
                "merge_action", when(in_initial_load, "updated").otherwise("inserted")
            )
        )

    def read(self) -> DataFrame:
        """Return the current ratings, one row per user-book pair."""
        return with_float_rating(self.table.read())


class StoredLists:
    """Each user's top ``k`` unseen candidates, plus a table of all user-book pairs reported as seen by refreshes.

    Each list is stored as a single row, so an upsert replaces the whole list.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = LIST_LENGTH) -> None:
        self.table = KeyedTable(
            spark, path, f"{NESTED_LISTS_SCHEMA}, refreshed boolean", ["user_id"]
        )
        self.seen_since = KeyedTable(
            spark, f"{path}/seen", "user_id bigint, book_id bigint", PAIR_KEYS
        )
        self._k = k

    def load(self, candidates: DataFrame, seen: DataFrame) -> None:
        """Write the initial lists, unless the table is already loaded."""
        self.table.create(
            self._lists(candidates, seen).withColumn("refreshed", lit(False))
        )

    def refresh(
        self, candidates: DataFrame, previously_seen: DataFrame, newly_seen: DataFrame
    ) -> None:
        """Rebuild only the lists that contain a newly seen book, excluding all books the user has seen so far.

        The seen pairs are persisted first, so an interrupted refresh is safe to retry.
        """
        new_pairs = checkpointed(distinct_pairs(newly_seen))
        self.seen_since.upsert(new_pairs)
        current_lists = flatten(self.table.lookup(Cohort.of(new_pairs).users))
        stale = Cohort.of(current_lists.join(new_pairs, PAIR_KEYS, "left_semi"))
        if not stale.size:
            return
        seen = previously_seen.select(*PAIR_KEYS).unionByName(
            self.seen_since.lookup(stale.users)
        )
        rebuilt_lists = self._lists(stale.restrict(candidates), stale.restrict(seen))
        # Users with no remaining candidates get a null list, which still overwrites the stale one.
        self.table.upsert(
            stale.users.join(rebuilt_lists, "user_id", "left").withColumn(
                "refreshed", lit(True)
            )
        )

    def read(self) -> DataFrame:
        """Return the flattened lists, with ``refreshed`` set for users whose list has been rebuilt."""
        return flatten(self.table.read(), "refreshed")

    def _lists(self, candidates: DataFrame, seen: DataFrame) -> DataFrame:
        return nest_lists(
            top_k_unseen(clean_candidate_scores(candidates), seen, self._k)
        )
