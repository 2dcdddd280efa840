"""Test failure recovery and idempotency for keyed tables and the batch jobs that update them."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from shelfrank.limits import SETTING_PREFIX
from shelfrank.maintenance import StoredLists, StoredRatings
from shelfrank.plans import updates
from shelfrank.schemas import NESTED_LISTS_SCHEMA, SCHEMAS
from shelfrank.sources.keyed_table import KeyedTable
from tests.support import collect_sorted_rows, settings, table

SCHEMA = "id bigint, value string"
USER_BOOK_SCHEMA = "user_id bigint, book_id bigint"


@pytest.fixture(autouse=True)
def frequent_snapshots(spark):
    with settings(spark, {f"{SETTING_PREFIX}upserts_per_snapshot": 3}):
        yield


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])


def test_read_returns_latest_row_per_key_across_snapshots(spark, stored, tmp_path):
    assert not stored.exists() and collect_sorted_rows(stored.read()) == []
    stored.create(table(spark, SCHEMA, [(0, "first"), (9, "untouched")]))
    initial_df = stored.read()
    expected = {9: "untouched"}
    for step in range(1, 5):
        changes = {0: f"change {step}", step: "new"}
        stored.upsert(table(spark, SCHEMA, changes.items()))
        expected |= changes
        assert collect_sorted_rows(stored.read()) == sorted(expected.items())
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "version=0",
        "version=3",
    ]
    assert collect_sorted_rows(initial_df) == [(0, "first"), (9, "untouched")]


def test_single_key_lookup_and_compaction_touch_only_one_bucket(
    spark, stored, tmp_path
):
    stored.create(spark.range(500).withColumn("value", lit("old")))
    for step in range(3):
        stored.upsert(table(spark, SCHEMA, [(7, f"change {step}")]))
    with settings(spark, {f"{SETTING_PREFIX}table_buckets": 5}):
        matched_df = KeyedTable(spark, stored.path, SCHEMA, ["id"]).lookup(
            table(spark, "id int", [(7,)])
        )

    (compacted_bucket,) = tmp_path.glob("snapshots/version=3/bucket=*")
    assert collect_sorted_rows(matched_df) == [(7, "change 2")]
    assert all(f"{compacted_bucket}/" in file for file in matched_df.inputFiles())
    assert (
        len({re.search(r"bucket=\d+", file)[0] for file in stored.read().inputFiles()})
        == 16
    )
    assert [folder.rpartition("/")[2] for folder in stored.expired_folders()] == [
        compacted_bucket.name
    ] * 4
    assert stored.read().count() == 500


def test_aggregate_table_counts_each_batch_once_across_snapshots(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    totals_table = KeyedTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], sum_by_id
    )
    for batch_id in range(7):
        assert not totals_table.has_batch(batch_id)
        totals_table.upsert(
            table(spark, totals_table.schema, [(-1, 10), (batch_id, 1)]), batch_id
        )
        assert totals_table.has_batch(batch_id)
        assert collect_sorted_rows(totals_table.read()) == [
            (-1, 10 * (batch_id + 1)),
            *((key, 1) for key in range(batch_id + 1)),
        ]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, stored):
    stored.create(table(spark, SCHEMA, [(1, "old")]))
    fail_on_last_row = when(col("id") < 7, "lost").otherwise(raise_error("stop"))
    with pytest.raises(SparkRuntimeException):
        stored.upsert(spark.range(8).withColumn("value", fail_on_last_row))
    assert collect_sorted_rows(stored.read()) == [(1, "old")]
    stored.upsert(table(spark, SCHEMA, [(1, "new")]))
    assert collect_sorted_rows(stored.read()) == [(1, "new")]


@pytest.mark.parametrize(
    "job", [updates.upsert_clean_ratings, updates.refresh_recommendations]
)
def test_update_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_result = collect_sorted_rows(job(spark, odd_dir, output_dir=str(tmp_path)))
    assert (
        collect_sorted_rows(job(spark, odd_dir, output_dir=str(tmp_path)))
        == first_result
    )


def test_incremental_refreshes_match_single_refresh(spark, medium_dir, tmp_path):
    events = pq.read_table(f"{medium_dir}/interaction_events.parquet")
    table_paths = {name: f"{medium_dir}/{name}.parquet" for name in SCHEMAS}
    for batch_id, batch in enumerate(
        (events[: len(events) // 2], events[len(events) // 2 :])
    ):
        pq.write_table(batch, path := tmp_path / f"events-{batch_id}.parquet")
        recs_df = updates.refresh_recommendations(
            spark, table_paths | {"interaction_events": path}, output_dir=str(tmp_path)
        )
    assert not {row[:2] for row in collect_sorted_rows(recs_df)} & set(
        collect_sorted_rows(events.select(["user_id", "book_id"]))
    )
    assert collect_sorted_rows(recs_df) == collect_sorted_rows(
        updates.refresh_recommendations(spark, medium_dir)
    )


def test_incremental_merges_track_change_type_relative_to_initial_load(spark, tmp_path):
    stored_ratings = StoredRatings(spark, str(tmp_path))
    schema = f"{USER_BOOK_SCHEMA}, rating double"
    stored_ratings.load(table(spark, schema, [(1, 1, 2.0), (1, 2, 3.0)]))
    stored_ratings.merge(table(spark, schema, [(1, 1, 3.0), (1, 2, 3.0), (1, 3, 1.0)]))
    stored_ratings.merge(table(spark, schema, [(1, 1, 4.0), (1, 2, 1.0), (1, 3, 5.0)]))
    assert collect_sorted_rows(stored_ratings.read()) == [
        (1, 1, 4.0, "updated"),
        (1, 2, 3.0, "unchanged"),
        (1, 3, 5.0, "inserted"),
    ]


def test_refresh_rebuilds_only_stale_lists_and_allows_empty_results(spark, tmp_path):
    scored_books = [{"book_id": book, "rating": 9.0 - book} for book in (1, 2, 3)]
    candidates_df = table(
        spark,
        NESTED_LISTS_SCHEMA,
        [(1, scored_books), (2, scored_books), (3, scored_books[:1])],
    )
    empty_df = table(spark, USER_BOOK_SCHEMA, [])
    stored_lists = StoredLists(spark, str(tmp_path), k=2)
    stored_lists.load(candidates_df, empty_df)
    stored_lists.refresh(
        candidates_df,
        empty_df,
        table(spark, USER_BOOK_SCHEMA, [(1, 1), (2, 3), (3, 1)]),
    )
    assert collect_sorted_rows(stored_lists.read().drop("predicted_rating")) == [
        (1, 2, 1, True),
        (1, 3, 2, True),
        (2, 1, 1, False),
        (2, 2, 2, False),
    ]
