"""Live tables of user activity: latest interactions, training signal, eligibility and weekly book rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    sort_array,
    struct,
)

from shelfrank.functions.feedback import PAIR_KEYS, has_ids, is_read
from shelfrank.functions.reporting import utc_week_start
from shelfrank.operators.ranking import LIST_LENGTH
from shelfrank.operators.signals import (
    COMBINED_WEIGHTS,
    merge_feedback,
    row_feedback,
    with_strength,
)
from shelfrank.operators.skew import top_n_per_group
from shelfrank.operators.splitting import MIN_READS
from shelfrank.streaming.live_table import LiveTable, deduplicate_stream


class LatestInteractions(LiveTable):
    """The latest event per user-book pair by ``event_time``, then ``event_id``. Stale late events are ignored."""

    schema = (
        "user_id bigint, book_id bigint, event_id bigint, is_read int, rating double, is_reviewed int, "
        "event_time timestamp"
    )
    key = PAIR_KEYS

    def arrivals(self, events: DataFrame) -> DataFrame:
        return events.filter(has_ids()).drop("arrived_at")

    def combine(self, rows: DataFrame) -> DataFrame:
        latest = F.max(
            struct("event_time", "event_id", "is_read", "rating", "is_reviewed")
        )
        return (
            rows.groupBy(*PAIR_KEYS)
            .agg(latest.alias("latest"))
            .select(*PAIR_KEYS, "latest.*")
        )


class CombinedSignal(LiveTable):
    """The combined signal strength per user-book pair, stored as three components that can increase independently."""

    schema = "user_id bigint, book_id bigint, was_read boolean, was_reviewed boolean, rating double"
    key = PAIR_KEYS

    def load(self, history: DataFrame) -> None:
        """Bootstrap the table from historical interactions if it does not exist."""
        self.table.create(self.combine(self.arrivals(history)))

    def arrivals(self, events: DataFrame) -> DataFrame:
        return with_strength(row_feedback(events), COMBINED_WEIGHTS).drop("strength")

    def combine(self, rows: DataFrame) -> DataFrame:
        return merge_feedback(rows)

    def read(self) -> DataFrame:
        return with_strength(self.table.read(), COMBINED_WEIGHTS).select(
            *PAIR_KEYS, "strength"
        )


class EligibleUsers(LiveTable):
    """Each user's read event count and first ``min_reads`` timestamps, the last of which marks eligibility."""

    schema = "user_id bigint, n_reads bigint, first_reads array<timestamp>"
    key = ("user_id",)

    def __init__(
        self, spark: SparkSession, output_dir: str, min_reads: int = MIN_READS
    ) -> None:
        super().__init__(spark, output_dir)
        self._min_reads = min_reads

    def arrivals(self, events: DataFrame) -> DataFrame:
        return deduplicate_stream(
            events.filter(has_ids() & is_read()).select(
                "event_id", "user_id", "event_time"
            )
        )

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        read_events = self.staged(batch_df)
        read_counts = read_events.groupBy("user_id").agg(count("*").alias("n_reads"))
        earliest_reads = top_n_per_group(
            read_events, self._min_reads, ["user_id"], ["event_time"]
        )
        read_times = earliest_reads.select(
            "user_id", array("event_time").alias("first_reads")
        )
        return read_counts.unionByName(read_times, allowMissingColumns=True)

    def combine(self, rows: DataFrame) -> DataFrame:
        first_reads = F.slice(
            sort_array(flatten(collect_list("first_reads"))), 1, self._min_reads
        )
        return rows.groupBy("user_id").agg(
            F.sum("n_reads").alias("n_reads"), first_reads.alias("first_reads")
        )

    def read(self) -> DataFrame:
        eligible_users = self.table.read().filter(col("n_reads") >= self._min_reads)
        return eligible_users.select(
            "user_id", "n_reads", array_max("first_reads").alias("eligible_at")
        )


class WeeklyPopularBooks(LiveTable):
    """Top books per UTC week by distinct readers. All counts are stored, as late events can raise any book's rank."""

    schema = "week_start date, book_id bigint, n_readers bigint"
    key = ("week_start", "book_id")

    def __init__(
        self, spark: SparkSession, output_dir: str, n_books: int = LIST_LENGTH
    ) -> None:
        super().__init__(spark, output_dir)
        self._n_books = n_books

    def arrivals(self, events: DataFrame) -> DataFrame:
        reads = events.filter(has_ids() & is_read()).select(
            utc_week_start("event_time").alias("week_start"), *PAIR_KEYS
        )
        return deduplicate_stream(reads).select(*self.key, lit(1).alias("n_readers"))

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(F.sum("n_readers").alias("n_readers"))

    def read(self) -> DataFrame:
        top_books = top_n_per_group(
            self.table.read(),
            self._n_books,
            ["week_start"],
            [desc("n_readers"), "book_id"],
        )
        return top_books.select("week_start", "rank_order", "book_id", "n_readers")
