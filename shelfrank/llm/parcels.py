"""Shuffle billions of small records by packing each block's records into one row of typed arrays per shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.blocks import block_slices, list_offsets, find_run_offsets

# Fibonacci hashing: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RECORDS_PER_STEP = 2**20
# Small enough for the hashes to stay in the CPU cache between operations.
_HASHES_PER_STEP = 2**15
_SQL_TYPES = {"int32": "int", "int64": "bigint", "bool": "boolean"}


@dataclass(frozen=True)
class ShardPartitioner:
    """Hash-partitions records of a structured dtype into shards by their ``key`` fields."""

    record: np.dtype
    key: tuple[str, ...]
    n_shards: int

    @property
    def schema(self) -> str:
        """The DDL schema of a packed row: ``shard`` and one array column per record field."""
        array_columns = (
            f"{name} array<{_SQL_TYPES[self.record[name].name]}>"
            for name in self.record.names
        )
        return ", ".join(["shard int", *array_columns])

    def shards(self, records: np.ndarray | dict[str, np.ndarray]) -> np.ndarray:
        """Return the shard id of each record."""
        shards = np.zeros(len(records[self.key[0]]), np.int64)
        for start in range(0, len(shards), _HASHES_PER_STEP):
            chunk = slice(start, start + _HASHES_PER_STEP)
            hashes = shards[chunk].view(np.uint64)
            for name in self.key:
                hashes += records[name][chunk].astype(np.uint64)
                hashes *= _HASH_MULTIPLIER
            hashes >>= 32
            hashes *= np.uint64(self.n_shards)
            hashes >>= 32
        return shards

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per shard, preserving their order within each shard."""
        sorted_keys = np.sort(self.shards(records) << 32 | np.arange(len(records)))
        shards, records = sorted_keys >> 32, records.take(sorted_keys & 2**32 - 1)
        offsets = find_run_offsets(shards)
        arrays = {
            name: pa.ListArray.from_arrays(offsets, records[name].copy())
            for name in self.record.names
        }
        return pa.record_batch(
            {"shard": shards[offsets[:-1]].astype(np.int32), **arrays}
        )

    def unpack(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(shard, records)`` in bounded chunks from consecutive packed rows with the same ``shard``."""
        names = self.record.names
        for batch in batches:
            sizes = np.diff(list_offsets(batch[names[0]]))
            for start, stop in pairwise(
                find_run_offsets(batch["shard"].to_numpy()).tolist()
            ):
                for chunk in block_slices(
                    sizes[start:stop].astype(np.int64), _RECORDS_PER_STEP
                ):
                    columns = [
                        np.asarray(batch[name][start:stop][chunk].flatten())
                        for name in names
                    ]
                    yield batch["shard"][start].as_py(), np.rec.fromarrays(
                        columns, dtype=self.record
                    )


def rebalance_by_shard(packed_rows: DataFrame) -> DataFrame:
    """Co-locate packed rows by shard, while allowing Spark to split a skewed shard across several tasks."""
    return packed_rows.hint("rebalance", "shard").sortWithinPartitions("shard")
