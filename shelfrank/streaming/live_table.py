"""Base class and helpers for tables maintained by a streaming query."""

from __future__ import annotations

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from shelfrank.runtime import is_single_machine, new_shared_path
from shelfrank.sources.files import glob_files, read_text_file, write_text_atomic
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.sources.sinks import write_parquet

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_stream_start_lock = threading.Lock()


class LiveTable(ABC):
    """A keyed table in ``<output_dir>/table``, updated by a stream checkpointed in ``<output_dir>/progress``.

    Each micro-batch upserts its aggregated rows without reading existing ones. Writes are versioned by batch id,
    so replays after a restart are idempotent. Restarting with the same directory resumes from the checkpoint, and
    other jobs may read the table at any time. Batch ids are unique only within one query, so the table records
    its query id and rejects any other query.
    """

    schema: ClassVar[str]
    key: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = KeyedTable(
            spark, f"{output_dir}/table", self.schema, self.key, self.combine
        )
        self._progress = f"{output_dir}/progress"
        self._owner_note = f"{output_dir}/table/_stream_id"

    @abstractmethod
    def arrivals(self, events: DataFrame) -> DataFrame:
        """Transform the events into the input stream for this table."""

    @abstractmethod
    def combine(self, rows: DataFrame) -> DataFrame:
        """Aggregate table rows to one per key. The aggregation must be commutative and associative."""

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        """Convert a micro-batch of :meth:`arrivals` to rows to merge into the table. See :meth:`staged`."""
        return batch_df

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`arrivals` idempotently."""
        if read_text_file(self.table.spark, self._owner_note) is None:
            write_text_atomic(self.table.spark, self._owner_note, self._stream_id())
        if self.table.has_batch(batch_id):
            # A replayed batch must still be evaluated for Spark to rebuild its streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(self.combine(self.contributions(batch_df)), batch_id)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch's aggregated rows into the table."""
        self.table.upsert(rows, batch_id)

    def staged(self, batch_df: DataFrame, name: str = "batch") -> DataFrame:
        """Materialize the batch for reuse, because each evaluation of the original writes to the state store."""
        return write_parquet(batch_df, f"{self._scratch}/{name}")

    def start(self, events: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start a streaming query on ``events`` with the given trigger, such as ``processingTime="1 minute"``."""
        self._check_progress_matches_table()
        writer = (
            self.arrivals(events)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )
        with _default_state_store_settings(events.sparkSession):
            return writer.trigger(**trigger).start(checkpointLocation=self._progress)

    def catch_up(self, events: DataFrame) -> DataFrame:
        """Process all available events, stop the query, and return the result of :meth:`read`."""
        self.start(events, availableNow=True).awaitTermination()
        return self.read()

    def _check_progress_matches_table(self) -> None:
        stored_query_id = read_text_file(self.table.spark, self._owner_note)
        has_committed = bool(
            glob_files(self.table.spark, f"{self._progress}/commits/[0-9]*")
        )
        if (stored_query_id or has_committed) and stored_query_id != self._stream_id():
            raise RuntimeError(
                f"{self.table.path} was not filled by the stream whose progress is in {self._progress}, so events "
                "would be lost. Restore the missing folder, or start again with a new output folder."
            )

    def _stream_id(self) -> str | None:
        """Read the query id from the checkpoint. Spark assigns it on first start and keeps it across restarts."""
        metadata = read_text_file(self.table.spark, f"{self._progress}/metadata")
        return metadata and json.loads(metadata)["id"]

    @cached_property
    def _scratch(self) -> str:
        return new_shared_path(self.table.spark)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation merges them
    before the shuffle. Rows in a batch share a timestamp, so a row is new if its min and max timestamps match. This
    assumes that no two batches start in the same millisecond, which holds unless the clock is set back.
    """
    grouped = stream.withColumn("batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@contextmanager
def _default_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A streaming query copies them when it starts.

    Arbitrarily late events are accepted, so there is no watermark and state is unbounded. RocksDB keeps state on
    disk, and changelog checkpointing saves only each batch's changes.
    """
    defaults = {
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_single_machine(spark):
        # Spark never coalesces state partitions, and each of the default 200 has its own state store.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _stream_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
