"""A compact n-gram trie (Pibiri and Venturini, SIGIR 2017), stored as a single memory-mapped file.

Nodes in each level are sorted by parent and then by word id. Each id is offset by the previous parent's last value,
so the whole level is a monotonic sequence, as are the pointers to each parent's first child. Both are Elias-Fano
encoded. A child lookup is a successor search for its id plus that base offset.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from shelfrank.llm.blocks import find_run_offsets
from shelfrank.llm.elias_fano import EliasFano

# Quantisation step: log10 values between -16 and 16 are stored in 16 bits, accurate to half a step.
LOG_STEP = 2**-11
NOT_FOUND = -1


@dataclass(frozen=True)
class Level:
    """The trie nodes at one depth. All first-level nodes have parent 0.

    Attributes:
        pointers: the index of each parent's first child, followed by the total node count.
        ids: a leading 0, then for each node its id plus 1 plus the value preceding its parent's first child.
        codes: the quantised log probabilities, with one row per value type and one column per node.
    """

    pointers: EliasFano
    ids: EliasFano
    codes: np.ndarray

    @classmethod
    def of(
        cls, pointers: np.ndarray, ids: np.ndarray, *log_values: np.ndarray
    ) -> Level:
        """Encode a level. Every parent must have a child, and ids must be ascending within each parent."""
        last_values = (
            ids[pointers[1:] - 1] + 1
            if len(ids)
            else np.zeros(len(pointers) - 1, np.int64)
        )
        bases = np.repeat(np.cumsum(last_values) - last_values, np.diff(pointers))
        codes = np.zeros((len(log_values), len(ids)), np.int16)
        for row, values in zip(codes, log_values):
            row[:] = np.clip(np.rint(values / LOG_STEP), -(2**15), 2**15 - 1)
        return cls(
            EliasFano.of(pointers), EliasFano.of(np.append(0, bases + ids + 1)), codes
        )

    def find(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each id's node under its parent, or ``NOT_FOUND``. Queries that share a parent should be adjacent."""
        query_indices = np.flatnonzero(parents != NOT_FOUND)
        nodes = np.full(len(parents), NOT_FOUND)
        run_offsets = find_run_offsets(parents[query_indices])
        run_parents = parents[query_indices[run_offsets[:-1]]]
        run_lengths = np.diff(run_offsets)
        base = self.ids.at(self.pointers.at(run_parents))
        end = self.pointers.at(run_parents + 1)
        positions, is_equal = self.ids.successor(
            np.repeat(base, run_lengths) + ids[query_indices] + 1
        )
        nodes[query_indices] = np.where(
            is_equal & (positions <= np.repeat(end, run_lengths)),
            positions - 1,
            NOT_FOUND,
        )
        return nodes

    def log_values(self, nodes: np.ndarray) -> np.ndarray:
        """Return the dequantised log10 values of existing nodes, with one row per value type."""
        return self.codes.take(nodes, axis=1) * LOG_STEP


def write_trie(levels: Sequence[Level], uri: str) -> None:
    """Write the levels to an Arrow file atomically, even if two attempts run concurrently."""
    file_system, path = resolve_uri(uri)
    batches = [_level_to_batch(level) for level in levels]
    temp_path = f"{path}.{uuid.uuid4().hex}"
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batches[0].schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
    file_system.move(temp_path, path)


def open_trie(uri: str) -> list[Level]:
    """Open a trie, memory-mapping it from a local file system or downloading it from remote storage."""
    file_system, path = resolve_uri(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    ) as source:
        reader = pa.ipc.open_file(source)
        return [
            _level_from_batch(reader.get_batch(depth))
            for depth in range(reader.num_record_batches)
        ]


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use within a task."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _level_to_batch(level: Level) -> pa.RecordBatch:
    arrays = {"codes": level.codes.ravel(), "shape": np.array(level.codes.shape)}
    for name, sequence in (("pointers", level.pointers), ("ids", level.ids)):
        arrays |= {
            f"{name}.{field}": np.atleast_1d(value)
            for field, value in vars(sequence).items()
        }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )


def _level_from_batch(batch: pa.RecordBatch) -> Level:
    arrays = {name: batch[name].values.to_numpy() for name in batch.column_names}
    pointers, ids = (
        EliasFano(
            arrays[f"{name}.low_bits"].item(),
            arrays[f"{name}.lows"],
            arrays[f"{name}.highs"],
        )
        for name in ("pointers", "ids")
    )
    return Level(pointers, ids, arrays["codes"].reshape(arrays["shape"]))
