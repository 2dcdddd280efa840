"""Hamming-distance search without false negatives, using covering LSH (Pagh, SODA 2016).

Each bit position gets a non-zero label of ``radius + 1`` bits. Hash table ``v`` uses the positions whose label has an
odd dot product with ``v``. The labels of at most ``radius`` differing positions cannot span the whole label space, so
some ``v`` is orthogonal to all of them, and the two fingerprints collide in that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, lit, size, xxhash64

from shelfrank.llm.blocks import list_offsets
from shelfrank.operators.components import LINKS_SCHEMA, UnionFind
from shelfrank.operators.skew import lookup_join
from shelfrank.runtime import checkpointed
from shelfrank.sources.sinks import from_records

BITS = 64
# A radius of r requires 2 ** (r + 1) - 1 hash tables.
MAX_RADIUS = 6


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit supersets of ``base_mask`` such that any ``radius`` other bits are all unset in some mask."""
    # Assign unit vectors first, so that even a few free bits span the label space and every mask gains a bit.
    labels = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(BITS) if not base_mask >> bit & 1]
    labelled_bits = [(labels[i % len(labels)], bit) for i, bit in enumerate(free_bits)]
    masks = (
        base_mask
        | sum(
            1 << bit for label, bit in labelled_bits if (label & table).bit_count() % 2
        )
        for table in labels
    )
    return [(mask + 2 ** (BITS - 1)) % 2**BITS - 2 ** (BITS - 1) for mask in masks]


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges (``node``, ``parent``) for the exact components of fingerprints within Hamming distance ``radius``.

    ``fingerprints_df`` must be materialised and have distinct ``fingerprint`` values. Each task compares the
    members of a bucket and returns a spanning forest instead of all matching pairs.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_size < 2**radius:
        raise ValueError(
            f"The radius must lie within 0 to {MAX_RADIUS}, and a bucket must hold 2 ** radius values."
        )
    entries_df = _assign_lsh_buckets(fingerprints_df, radius, bucket_size)
    buckets_df = entries_df.groupBy("bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    candidates_df = buckets_df.filter(size("members") > 1).select("members")
    return candidates_df.mapInArrow(partial(_link_bucket_members, radius), LINKS_SCHEMA)


def _assign_lsh_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Assign fingerprints to buckets of at most ``bucket_size`` rows, so every pair within ``radius`` shares a bucket.

    Members of an oversized bucket agree on its masked bits, so a covering family over the remaining bits splits it
    without false negatives. Each split roughly halves the free bits, which bound the number of distinct members.
    """
    finished_dfs = []
    entries_df = fingerprints_df.select(
        "fingerprint", explode(lit(covering_masks(radius))).alias("mask")
    )
    while True:
        mask = col("mask").cast("bigint")
        entries_df = entries_df.withColumn(
            "bucket", xxhash64(mask, col("fingerprint").bitwiseAND(mask))
        )
        oversized_df = checkpointed(
            entries_df.groupBy("mask", "bucket")
            .count()
            .filter(col("count") > bucket_size)
        )
        counts_by_mask = dict(oversized_df.groupBy("mask").count().collect())
        if not counts_by_mask:
            return reduce(DataFrame.unionByName, finished_dfs, entries_df).select(
                "bucket", "fingerprint"
            )
        join_oversized = partial(
            lookup_join,
            entries_df,
            oversized_df.select("bucket"),
            "bucket",
            sum(counts_by_mask.values()),
        )
        finished_dfs.append(join_oversized("left_anti"))
        records = [
            {"mask": old, "finer": new}
            for old in counts_by_mask
            for new in covering_masks(radius, old)
        ]
        mask_lookup_df = from_records(
            entries_df.sparkSession, records, "mask bigint, finer bigint"
        )
        refined_df = lookup_join(
            join_oversized("left_semi"), mask_lookup_df, "mask", len(records)
        )
        entries_df = checkpointed(
            refined_df.select("fingerprint", col("finer").alias("mask")).distinct()
        )


def _link_bucket_members(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest per batch, comparing members ``offset`` positions apart in all its buckets at once."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bounds = list_offsets(batch["members"])
        bucket_end = np.repeat(bounds[1:], np.diff(bounds))
        bits = members.view(np.uint64)
        union_find = UnionFind(members)
        indices = np.arange(len(members))
        for offset in count(1):
            indices = indices[indices + offset < bucket_end[indices]]
            if not indices.size:
                break
            matches = indices[
                np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
            ]
            union_find.join(matches, matches + offset)
        yield union_find.links()
