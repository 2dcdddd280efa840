"""Streaming jobs. Each processes all available files and returns its output table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. Results are independent of arrival order,
late data, redelivery, batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models.factors import FactorModel
from shelfrank.operators.ranking import LIST_LENGTH
from shelfrank.operators.splitting import MIN_READS
from shelfrank.runtime import resolve_output_dir
from shelfrank.sources.tables import (
    TablePaths,
    read_table,
    stream_table,
    stream_text_lines,
)
from shelfrank.streaming.activity import (
    CombinedSignal,
    EligibleUsers,
    LatestInteractions,
    WeeklyPopularBooks,
)
from shelfrank.streaming.ingest import ingest_available_lines
from shelfrank.streaming.quality import DailyRatingError, LiveRankingMetrics

_EVENTS_TABLE = "interaction_events"


def stream_ingest_csv(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Parse incoming CSV lines into a typed table and quarantine malformed lines.

    Reads the files in the ``csv_path`` directory if given, otherwise the ``interaction_lines`` table.
    """
    lines = (
        stream_text_lines(spark, csv_path)
        if csv_path
        else stream_table(spark, data, "interaction_lines")
    )
    return ingest_available_lines(lines, resolve_output_dir(spark, output_dir))


def stream_latest_interactions(
    spark: SparkSession, data: TablePaths, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current state of every user-book pair for downstream batch jobs.

    The state is the pair's latest event, unchanged. Timestamp ties are broken by the larger ``event_id``.
    """
    latest = LatestInteractions(spark, resolve_output_dir(spark, output_dir))
    return latest.catch_up(stream_table(spark, data, _EVENTS_TABLE))


def stream_combined_signal(
    spark: SparkSession, data: TablePaths, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the combined model's training signal, bootstrapped from historical interactions."""
    signal = CombinedSignal(spark, resolve_output_dir(spark, output_dir))
    signal.load(read_table(spark, data, "interactions"))
    return signal.catch_up(stream_table(spark, data, _EVENTS_TABLE))


def stream_eligible_users(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    min_reads: int = MIN_READS,
) -> DataFrame:
    """Detect when each user has enough read events to be eligible for evaluation.

    ``eligible_at`` is the time of the read event that reached ``min_reads``. A late event can move it earlier.
    """
    eligible_users = EligibleUsers(
        spark, resolve_output_dir(spark, output_dir), min_reads
    )
    return eligible_users.catch_up(stream_table(spark, data, _EVENTS_TABLE))


def stream_weekly_popular_books(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    n_books: int = LIST_LENGTH,
) -> DataFrame:
    """Maintain a ranking of each week's most-read books as an up-to-date popularity baseline.

    Weeks start on Monday in UTC, and each user is counted once per book and week.
    """
    popular_books = WeeklyPopularBooks(
        spark, resolve_output_dir(spark, output_dir), n_books
    )
    return popular_books.catch_up(stream_table(spark, data, _EVENTS_TABLE))


def stream_rating_error(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    rank: int | None = None,
) -> DataFrame:
    """Monitor a saved model's daily error and unscored cold-start events to detect when it needs retraining.

    Returns one row per UTC day with the counts of rated and scored events, and the RMSE and MAE of those scored.
    """
    errors = DailyRatingError(
        spark,
        resolve_output_dir(spark, output_dir),
        FactorModel.load(spark, data, rank),
    )
    return errors.catch_up(stream_table(spark, data, _EVENTS_TABLE))


def stream_ranking_metrics(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Evaluate the stored runs using relevant interactions from the event stream as ground truth."""
    metrics = LiveRankingMetrics(spark, resolve_output_dir(spark, output_dir), k)
    metrics.load(read_table(spark, data, "run_lists"))
    return metrics.catch_up(stream_table(spark, data, _EVENTS_TABLE))
