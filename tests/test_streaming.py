"""Live tables end up as if all events had come at once, whatever happens to the stream."""

import random
import re
import shutil
from unittest.mock import Mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.limits import SETTING_PREFIX
from shelfrank.operators.metrics import user_hits
from shelfrank.operators.ranking import clean_run_lists
from shelfrank.schemas import SCHEMAS
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.sources.tables import read_table, stream_table, table_path
from shelfrank.streaming import jobs, jobs_sql
from shelfrank.streaming.activity import EligibleUsers, WeeklyPopularBooks
from shelfrank.streaming.quality import LiveRankingMetrics
from tests.made_up_tables import BULK_USER
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    table,
)

REFERENCE_SQL_BY_JOB = {
    jobs.stream_latest_interactions: jobs_sql.LATEST_INTERACTIONS,
    jobs.stream_combined_signal: jobs_sql.CURRENT_COMBINED_SIGNAL,
    jobs.stream_eligible_users: jobs_sql.ELIGIBILITY_TIMES,
    jobs.stream_weekly_popular_books: jobs_sql.WEEKLY_POPULAR_BOOKS,
    jobs.stream_rating_error: jobs_sql.DAILY_RATING_ERROR,
    jobs.stream_ranking_metrics: jobs_sql.RANKING_METRICS_ON_EVENTS,
}


class EventFeed:
    """The odd events in random order, delivered to a folder one third at a time."""

    def __init__(self, odd_dir, folder):
        events = pq.read_table(table_path(odd_dir, "interaction_events"))
        order = random.Random(2).sample(range(len(events)), len(events))
        self._parts = [events.take(order[start::3]) for start in range(3)]
        self._folder = folder
        self.data = {name: table_path(odd_dir, name) for name in SCHEMAS} | {
            "interaction_events": str(folder)
        }
        folder.mkdir()

    def deliver(self):
        pq.write_table(self._parts.pop(), self._folder / ".arriving")
        (self._folder / ".arriving").rename(
            self._folder / f"part-{len(self._parts)}.parquet"
        )


@pytest.fixture
def feed(odd_dir, tmp_path):
    return EventFeed(odd_dir, tmp_path / "feed")


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_disorder_restarts_and_a_crash_change_nothing(
    spark, job, feed, odd_dir, tmp_path, monkeypatch
):
    upsert = KeyedTable.upsert

    def store_then_crash(*arguments):
        upsert(*arguments)
        raise InterruptedError(
            "The batch is stored, but Spark has not recorded that yet."
        )

    def deliver_and_run():
        feed.deliver()
        return job(spark, feed.data, output_dir=str(tmp_path / "out"))

    deliver_and_run()
    with monkeypatch.context() as broken, pytest.raises(StreamingQueryException):
        broken.setattr(KeyedTable, "upsert", store_then_crash)
        deliver_and_run()
    assert_tables_equal(deliver_and_run(), run_sql(REFERENCE_SQL_BY_JOB[job], odd_dir))


@pytest.mark.parametrize("surviving", ["table", "progress"])
def test_a_table_and_a_checkpoint_that_do_not_belong_together_are_refused(
    spark, feed, tmp_path, surviving
):
    feed.deliver()
    jobs.stream_latest_interactions(spark, feed.data, output_dir=str(tmp_path / "out"))
    shutil.copytree(tmp_path / "out" / surviving, tmp_path / "damaged" / surviving)
    with pytest.raises(RuntimeError, match="events would be lost"):
        jobs.stream_latest_interactions(
            spark, feed.data, output_dir=str(tmp_path / "damaged")
        )


def test_a_batch_of_one_user_reads_only_that_users_buckets(
    spark, feed, odd_dir, tmp_path, monkeypatch
):
    events = pq.read_table(table_path(odd_dir, "interaction_events"))
    is_one_user = pc.field("user_id") == BULK_USER
    lookup = KeyedTable.lookup
    files = []

    def recording_lookup(*arguments):
        found = lookup(*arguments)
        files.extend(found.inputFiles())
        return found

    monkeypatch.setattr(KeyedTable, "lookup", recording_lookup)
    for name, chosen in (("others", ~is_one_user), ("one", is_one_user)):
        files.clear()
        pq.write_table(events.filter(chosen), tmp_path / "feed" / f"{name}.parquet")
        metrics = jobs.stream_ranking_metrics(
            spark, feed.data, output_dir=str(tmp_path / "out")
        )
    assert len(set(re.findall(r"bucket=\d+", " ".join(files)))) == 1
    assert_tables_equal(metrics, run_sql(jobs_sql.RANKING_METRICS_ON_EVENTS, odd_dir))


def test_lists_are_repaired_in_one_shuffle_and_only_heads_and_hits_are_unnested(
    spark, tmp_path, monkeypatch
):
    create, plans = KeyedTable.create, []
    monkeypatch.setattr(
        KeyedTable,
        "create",
        lambda stored, rows: plans.append(get_physical_plan(rows))
        or create(stored, rows),
    )
    monkeypatch.setattr(
        "shelfrank.streaming.quality.user_hits", scoring := Mock(wraps=user_hits)
    )
    entries = (
        "0L AS run_id",
        "id div 100 AS user_id",
        "id % 100 AS book_id",
        "int(id % 100) AS rank_order",
    )
    metrics = LiveRankingMetrics(spark, str(tmp_path))
    with settings(spark, {f"{SETTING_PREFIX}rows_per_task": 1000}):
        metrics.load(spark.range(1000).selectExpr(*entries))
    metrics.contributions(
        table(spark, "user_id bigint, book_id bigint", [(3, 0), (3, 41), (4, 500)])
    )
    assert plans[0].count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(scoring.call_args.args[0]) == [
        (0, 3, 0, 1),
        (0, 3, 41, 42),
        (0, 4, 0, 1),
    ]


def test_odd_and_huge_lists_have_the_hits_of_their_flat_rows(
    spark, any_limits, tmp_path
):
    odd = [
        (0, 1, None, 1),
        (0, 1, 5, 2),
        (0, 1, 5, 2),
        (0, 1, 5, 9),
        (0, 1, 4, 2),
        (0, 1, 6, None),
        (0, 1, 7, 3),
    ]
    keyless = [(None, 1, 5, 1), (1, None, 5, 1), (2, 1, None, 1)]
    huge = [(0, 2, n % 70, -n) for n in range(400)]
    lists = table(
        spark,
        "run_id bigint, user_id bigint, book_id bigint, rank_order int",
        odd + keyless + huge,
    )
    relevant = table(
        spark,
        "user_id bigint, book_id bigint",
        [(1, 5), (1, 7), *((2, 2 * n) for n in range(200))],
    )
    metrics = LiveRankingMetrics(spark, str(tmp_path), k=4)
    with settings(spark, {f"{SETTING_PREFIX}rows_per_task": 500}):
        metrics.load(lists)
    expected = user_hits(clean_run_lists(lists, 4), relevant, ["run_id"]).filter(
        "n_true > 0"
    )
    assert_tables_equal(metrics.contributions(relevant), expected)


def test_lists_that_were_fixed_as_flat_rows_stay_fixed(spark, odd_dir, tmp_path):
    run_lists = read_table(spark, odd_dir, "run_lists")
    schema = "run_id bigint, user_id bigint, book_id bigint, rank_order int"
    KeyedTable(
        spark, f"{tmp_path}/lists", schema, ["user_id", "book_id", "run_id"]
    ).create(clean_run_lists(run_lists))
    metrics = LiveRankingMetrics(spark, str(tmp_path))
    metrics.load(run_lists.limit(0))
    result = metrics.catch_up(stream_table(spark, odd_dir, "interaction_events"))
    assert_tables_equal(result, run_sql(jobs_sql.RANKING_METRICS_ON_EVENTS, odd_dir))


def test_a_stream_carries_on_across_a_new_snapshot(spark, feed, odd_dir, tmp_path):
    for _ in range(3):
        feed.deliver()
    events = stream_table(spark, feed.data, "interaction_events", files_per_batch=1)
    with settings(spark, {f"{SETTING_PREFIX}upserts_per_snapshot": 2}):
        charts = WeeklyPopularBooks(spark, str(tmp_path / "out")).catch_up(events)
    assert (tmp_path / "out" / "table" / "snapshots" / "version=2").is_dir()
    assert_tables_equal(charts, run_sql(jobs_sql.WEEKLY_POPULAR_BOOKS, odd_dir))


def test_a_running_stream_can_be_read_between_batches_and_leaves_the_session_as_it_was(
    spark, feed, odd_dir, tmp_path
):
    before = spark.conf.getAll
    eligible = EligibleUsers(spark, str(tmp_path / "out"))
    query = eligible.start(
        stream_table(spark, feed.data, "interaction_events"),
        processingTime="100 milliseconds",
    )
    sizes = []
    try:
        for _ in range(3):
            feed.deliver()
            query.processAllAvailable()
            sizes.append(eligible.read().count())
    finally:
        query.stop()
    assert sizes[0] < sizes[1] < sizes[2]
    assert_tables_equal(eligible.read(), run_sql(jobs_sql.ELIGIBILITY_TIMES, odd_dir))
    assert spark.conf.getAll == before
