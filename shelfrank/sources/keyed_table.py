"""A Parquet table that supports upserts and lookups by key without a full scan or rewrite."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from shelfrank.functions.draws import hash_bucket
from shelfrank.limits import Limits
from shelfrank.operators.skew import broadcast_if_small, top_n_per_group
from shelfrank.sources.files import read_text_file, write_text_atomic
from shelfrank.sources.numbered_parts import NumberedParts

BucketLocations = list[tuple[int, int]]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Each hash bucket holds a snapshot and subsequent changes.

    Every write goes to a new versioned directory that becomes visible only after Spark marks it complete, so an
    interrupted write leaves the table unchanged. Upsert cost scales with the input rows, lookups read only the
    matching buckets, and only frequently updated buckets are compacted. Concurrent writers are not supported.

    Attributes:
        schema: the table schema as a DDL string.
        key: the non-null primary key columns. The first is the bucketing column.
        combine: aggregates rows to one per key, for example by summing, which allows incremental updates
            without reading the table. If omitted, the latest row for each key replaces earlier ones.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest_version() >= 0

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot if the table does not exist."""
        if not self.exists():
            self._snapshots.write(df, 0, self._bucket)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has been committed."""
        return self._latest_version() > batch_id

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update rows by key. ``df`` must have one row per key.

        Streaming writers pass ``batch_id`` so that :meth:`has_batch` can detect a replay after a restart.
        """
        version = (self._latest_version() if batch_id is None else batch_id) + 1
        self._changes.write(df, version, self._bucket)
        threshold = Limits.of(self.spark).upserts_per_snapshot
        change_counts = Counter(b for _, b in self._live_places()[1])
        if buckets_to_compact := {
            bucket for bucket, n in change_counts.items() if n >= threshold
        }:
            self._snapshots.write(self._read(buckets_to_compact), version, self._bucket)

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes don't affect the result."""
        return self._read(None)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, a materialized DataFrame with the first key column or the full key."""
        buckets = {
            bucket for (bucket,) in keys.select(self._bucket).distinct().collect()
        }
        join_keys = [name for name in self.key if name in keys.columns]
        return self._read(buckets).join(
            broadcast_if_small(keys.select(join_keys)), join_keys, "left_semi"
        )

    def expired_folders(self) -> list[str]:
        """List directories superseded by newer snapshots. They are safe to delete once earlier readers finish."""
        return [
            parts.folder(*location)
            for parts, active in zip(
                (self._snapshots, self._changes), self._live_places()
            )
            for location in sorted(set(parts.completed_buckets()) - set(active))
        ]

    def _read(self, buckets: Container[int] | None) -> DataFrame:
        snapshots, changes = (
            [loc for loc in active if buckets is None or loc[1] in buckets]
            for active in self._live_places()
        )
        snapshot_df = self._snapshots.read_buckets(snapshots)
        changes_df = self._changes.read_buckets(changes)
        n_change_versions = len({version for version, _ in changes})
        if snapshots and changes:
            changed_keys = broadcast_if_small(changes_df.select(*self.key))
            if self.combine:
                changes_df = changes_df.unionByName(
                    snapshot_df.join(changed_keys, list(self.key), "left_semi")
                )
            snapshot_df = snapshot_df.join(changed_keys, list(self.key), "left_anti")
        if self.combine and bool(snapshots) + n_change_versions > 1:
            changes_df = self.combine(changes_df.drop("version"))
        elif n_change_versions > 1:
            changes_df = top_n_per_group(
                changes_df, 1, self.key, [desc("version")], "age"
            ).drop("age")
        return snapshot_df.drop("version").unionByName(changes_df.drop("version"))

    @cached_property
    def _bucket(self) -> Column:
        """The bucket expression. The bucket count is persisted on first use and overrides later session settings."""
        bucket_count_path = f"{self.path}/_buckets"
        if read_text_file(self.spark, bucket_count_path) is None:
            write_text_atomic(
                self.spark, bucket_count_path, str(Limits.of(self.spark).table_buckets)
            )
        return hash_bucket(
            int(read_text_file(self.spark, bucket_count_path)),
            col(self.key[0]).cast("string"),
        )

    @property
    def _snapshots(self) -> NumberedParts:
        return NumberedParts(
            self.spark, f"{self.path}/snapshots", self.schema, "version"
        )

    @property
    def _changes(self) -> NumberedParts:
        return NumberedParts(self.spark, f"{self.path}/changes", self.schema, "version")

    def _live_places(self) -> tuple[BucketLocations, BucketLocations]:
        """Return the ``(version, bucket)`` locations of each bucket's latest snapshot and of subsequent changes."""
        latest_versions = {
            bucket: version for version, bucket in self._snapshots.completed_buckets()
        }
        changes = [
            (version, b)
            for version, b in self._changes.completed_buckets()
            if version > latest_versions.get(b, -1)
        ]
        return [
            (version, bucket) for bucket, version in latest_versions.items()
        ], changes

    def _latest_version(self) -> int:
        return max(self._snapshots.completed() + self._changes.completed(), default=-1)
