"""Process text within a task as size-bounded Arrow arrays with zero-copy NumPy access."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelfrank.llm.columns import sanitise_text

# Approximate amount of text a task processes at a time. Texts are never split, so a long one can exceed this.
BLOCK_BYTES = 8 * 2**20
# Processing a block uses many times its size in memory, much of which a reused worker retains. Row-wise operations
# get no shuffle savings from large blocks, so they divide the block size by this factor.
_PARTS_PER_BLOCK = 4


def block_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into balanced contiguous slices, each totalling at most ``max_size`` excluding its last item."""
    n_blocks = int(sizes.sum()) // max_size + 1
    block_ids = (np.cumsum(sizes) - sizes) * n_blocks // (sizes.sum() + 1)
    return (
        slice(start, stop)
        for start, stop in pairwise(find_run_offsets(block_ids).tolist())
    )


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def map_text_column(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one block at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in _iter_text_blocks(texts, BLOCK_BYTES // _PARTS_PER_BLOCK):
                yield func(texts[block])

    return arrow_udf(process_batches, return_type)(sanitise_text())


def map_blocks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    *columns: Column | str,
) -> DataFrame:
    """Apply ``func`` to each block of ``text`` and any additional ``columns`` using ``mapInArrow``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _iter_text_blocks(batch["text"], BLOCK_BYTES):
                yield from func(batch[block])

    return docs.select(sanitise_text().alias("text"), *columns).mapInArrow(
        process_batches, schema
    )


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their offsets, rebased to start at 0."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a string or binary Arrow array from bytes and offsets. This is the inverse of :func:`byte_view`."""
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets relative to ``lists.flatten()``."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def _iter_text_blocks(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield block slices, releasing unused Arrow pool memory after each one so that NumPy can use it."""
    for block in block_slices(pc.binary_length(texts).to_numpy(), max_bytes):
        yield block
        pa.default_memory_pool().release_unused()
