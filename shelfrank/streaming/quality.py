"""Live tables that monitor model quality on new events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    sqrt,
    try_divide,
)

from shelfrank.functions.feedback import PAIR_KEYS, has_ids, is_relevant
from shelfrank.functions.reporting import utc_date
from shelfrank.models.factors import FactorModel
from shelfrank.operators.cleaning import distinct_users, rated_rows
from shelfrank.operators.metrics import (
    METRIC_SUMS_SCHEMA,
    means_from_sums,
    metric_sums,
    user_hits,
    with_user_metrics,
)
from shelfrank.operators.ranking import (
    LIST_LENGTH,
    collect_in_rank_order,
    clean_run_lists,
)
from shelfrank.operators.run_analysis import RUN_KEY
from shelfrank.operators.skew import find_hot_keys, salted_join
from shelfrank.operators.spreading import repartition_if_large
from shelfrank.runtime import checkpointed
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.streaming.live_table import LiveTable, deduplicate_stream

# List cleaning holds each entry in two hash tables and two sorts, using roughly the memory of this many narrow rows.
_ROWS_PER_ENTRY = 8


class DailyRatingError(LiveTable):
    """A model's prediction error on new ratings per UTC day, stored as sums so that late events can be added."""

    schema = "event_day date, n_rated bigint, n_scored bigint, squared_error double, absolute_error double"
    key = ("event_day",)

    def __init__(
        self, spark: SparkSession, output_dir: str, model: FactorModel
    ) -> None:
        super().__init__(spark, output_dir)
        self._model = model

    def arrivals(self, events: DataFrame) -> DataFrame:
        day = utc_date("event_time").alias("event_day")
        return deduplicate_stream(
            rated_rows(events).select("event_id", *PAIR_KEYS, "rating", day)
        )

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        error = col("predicted_rating") - col("rating")
        return self._model.predict(self.staged(batch_df), keep_cold=True).select(
            "event_day",
            lit(1).alias("n_rated"),
            error.isNotNull().cast("int").alias("n_scored"),
            (error * error).alias("squared_error"),
            F.abs(error).alias("absolute_error"),
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        return _sum_by_key("event_day", rows)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "event_day",
            "n_rated",
            "n_scored",
            sqrt(try_divide("squared_error", "n_scored")).alias("rmse"),
            try_divide("absolute_error", "n_scored").alias("mae"),
        )


class LiveRankingMetrics(LiveTable):
    """Ranking metrics for stored runs, using relevant interactions from the event stream as ground truth.

    The table holds hit ranks and the relevant book count per user and run; ``<output_dir>/metrics`` holds metric
    sums per run. Each batch reads only the buckets for its users and applies the resulting deltas to the sums.
    """

    schema = "run_id bigint, user_id bigint, hit_ranks array<int>, n_true bigint"
    key = ("user_id", "run_id")

    def __init__(
        self, spark: SparkSession, output_dir: str, k: int = LIST_LENGTH
    ) -> None:
        super().__init__(spark, output_dir)
        self._k = k
        list_schema = "run_id bigint, user_id bigint, books array<bigint>"
        self._lists = KeyedTable(
            spark, f"{output_dir}/ranked_books", list_schema, self.key
        )
        # Backward compatibility: streams started by an earlier release persisted their lists in this schema.
        flat_schema = "run_id bigint, user_id bigint, book_id bigint, rank_order int"
        self._flat_lists = KeyedTable(
            spark, f"{output_dir}/lists", flat_schema, (*PAIR_KEYS, *RUN_KEY)
        )
        sums_schema = f"run_id bigint, {METRIC_SUMS_SCHEMA}"
        self._sums = KeyedTable(
            spark,
            f"{output_dir}/metrics",
            sums_schema,
            RUN_KEY,
            partial(_sum_by_key, "run_id"),
        )

    def load(self, run_lists: DataFrame) -> None:
        """Snapshot the lists to evaluate and set each run's metric sums to zero, unless already initialized."""
        if not self._lists.exists():
            raw_lists = (
                self._flat_lists.read() if self._flat_lists.exists() else run_lists
            )
            cleaned = clean_run_lists(_partition_by_user(raw_lists, self._k), self._k)
            self._lists.create(
                cleaned.groupBy(*self.key).agg(
                    collect_in_rank_order(col("book_id")).alias("books")
                )
            )
        runs = self._lists.read().select("run_id").distinct()
        self._sums.create(
            runs.unionByName(self._sums.read(), allowMissingColumns=True).fillna(0)
        )

    def arrivals(self, events: DataFrame) -> DataFrame:
        return deduplicate_stream(
            events.filter(has_ids() & is_relevant()).select(*PAIR_KEYS)
        )

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        new_relevant_pairs = self.staged(batch_df)
        lists = self._lists.lookup(distinct_users(new_relevant_pairs))
        return user_hits(
            _select_scoring_entries(lists, new_relevant_pairs),
            new_relevant_pairs,
            RUN_KEY,
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        hit_ranks = sort_array(flatten(collect_list("hit_ranks")))
        return rows.groupBy(*self.key).agg(
            hit_ranks.alias("hit_ranks"), F.sum("n_true").alias("n_true")
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the metric sums before the hits, so a retry always computes deltas from the pre-batch table."""
        batch_hits = self.staged(rows, "added")
        if not self._sums.has_batch(batch_id):
            existing_hits = self.staged(self.table.lookup(batch_hits), "before")
            old_sums, new_sums = (
                metric_sums(with_user_metrics(hits, self._k), RUN_KEY)
                for hits in (
                    existing_hits,
                    self.combine(existing_hits.unionByName(batch_hits)),
                )
            )
            retractions = old_sums.withColumns(
                {name: -col(name) for name in old_sums.drop(*RUN_KEY).columns}
            )
            self._sums.upsert(
                _sum_by_key("run_id", new_sums.unionByName(retractions)), batch_id
            )
        super().store(batch_hits, batch_id)

    def read(self) -> DataFrame:
        return means_from_sums(self._sums.read())


def _partition_by_user(run_lists: DataFrame, k: int) -> DataFrame:
    """Partition raw lists by user once for all cleaning steps. Lists too large for one task are truncated first."""
    entries = run_lists.select(*RUN_KEY, *PAIR_KEYS, "rank_order")
    hot_users = checkpointed(find_hot_keys(entries, "user_id"))
    if not hot_users.isEmpty():
        skewed_df, non_skewed_df = (
            entries.join(broadcast(hot_users), "user_id", how)
            for how in ("left_semi", "left_anti")
        )
        entries = non_skewed_df.unionByName(clean_run_lists(skewed_df, k))
    return repartition_if_large(entries, run_lists.count() * _ROWS_PER_ENTRY, "user_id")


def _select_scoring_entries(lists: DataFrame, relevant_pairs: DataFrame) -> DataFrame:
    """Return a row for each ``books`` entry that the metrics need: the top-ranked book and any relevant books."""
    rank = array_position("books", col("book_id")).cast("int").alias("rank_order")
    lower_ranked_hits = (
        salted_join(relevant_pairs, lists, "user_id")
        .select(*RUN_KEY, *PAIR_KEYS, rank)
        .filter("rank_order > 1")
    )
    return lower_ranked_hits.union(
        lists.select(*RUN_KEY, "user_id", col("books")[0], lit(1))
    )


def _sum_by_key(key: str, rows: DataFrame) -> DataFrame:
    return rows.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in rows.drop(key).columns)
    )
