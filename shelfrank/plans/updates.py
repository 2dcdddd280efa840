"""Jobs that merge new events into a stored table. Reruns with the same ``output_dir`` skip the initial load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.maintenance import StoredLists, StoredRatings
from shelfrank.operators.ranking import LIST_LENGTH
from shelfrank.runtime import resolve_output_dir
from shelfrank.sources.tables import TablePaths, read_table


def upsert_clean_ratings(
    spark: SparkSession, data: TablePaths, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert events into the stored clean ratings, avoiding a rebuild from the full history.

    Keeps the higher rating regardless of event time. Returns the table, with ``merge_action`` marking each
    user-book pair as inserted, updated or unchanged.
    """
    ratings = StoredRatings(
        spark, f"{resolve_output_dir(spark, output_dir)}/clean_ratings"
    )
    ratings.load(read_table(spark, data, "interactions"))
    ratings.merge(read_table(spark, data, "interaction_events"))
    return ratings.read()


def refresh_recommendations(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Remove seen books from stored recommendations, rebuilding only for users with a new event on a recommended book.

    Events from earlier runs still count as seen. Returns all stored lists, with ``refreshed`` flagging rebuilt ones.
    """
    candidates = read_table(spark, data, "candidate_lists")
    observed = read_table(spark, data, "test_observed")
    recommendations = StoredLists(
        spark, f"{resolve_output_dir(spark, output_dir)}/lists", k
    )
    recommendations.load(candidates, observed)
    recommendations.refresh(
        candidates, observed, read_table(spark, data, "interaction_events")
    )
    return recommendations.read()
