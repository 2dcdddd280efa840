"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) and covering LSH.

Grouping reads each text once and never shuffles it. Fingerprints are deduplicated before the search.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from shelfrank.llm.blocks import map_text_column
from shelfrank.llm.covering_lsh import BITS, find_near_duplicate_edges
from shelfrank.operators.components import connected_components
from shelfrank.operators.skew import broadcast_if_small, lookup_join
from shelfrank.runtime import checkpointed, stored

SHINGLE_SEED = 42
# Shingles hashed per batch. Small enough for the per-bit counts to fit in 16 bits.
_SHINGLES_PER_STEP = 2**15


@dataclass(frozen=True)
class SimHash:
    """Settings for near-duplicate detection.

    Attributes:
        shingle_words: the number of words per shingle.
        max_distance: the maximum Hamming distance between two matching fingerprints.
        bucket_size: the number of fingerprints that one task compares pairwise. Larger buckets are split without
            losing matches, so this does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    bucket_size: int = 2048


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle counts. Text shorter than
    a shingle is treated as one shingle, and text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    bit_weights = np.zeros(BITS, np.int64)
    while (batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")).size:
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_weights += 2 * bit_counts.astype(np.int64) - batch.size
    return int(np.packbits(bit_weights > 0).view("<i8")[0])


def near_duplicate_groups(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Return one row per input row with its group, a connected component of near-duplicate fingerprints.

    The columns are ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the group's smallest id),
    ``group_size`` and ``is_first``, which marks the group's canonical document. Texts without words are matched
    like any other. Rows with a null or duplicate id are grouped too; ``component_id`` is null only if no member
    has an id, ``text_hash`` breaks ties between equal ids, and identical rows get identical results.
    """

    def hash_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text, method.shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )

    rows = stored(
        docs.select(
            "doc_id",
            _text_hash(),
            map_text_column(hash_block, "bigint").alias("fingerprint"),
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_hash")
    distinct = stored(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
    )

    roots = connected_components(
        find_near_duplicate_edges(distinct, method.max_distance, method.bucket_size)
    )
    with_root = lookup_join(
        distinct,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        roots.count(),
        "left",
    )
    with_root = with_root.withColumn("root", coalesce("parent", "fingerprint"))
    groups = with_root.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("group_size")
    )
    groups = checkpointed(groups.filter(col("group_size") > 1))
    members = checkpointed(
        lookup_join(
            with_root.select("fingerprint", "root"), groups, "root", groups.count()
        )
    )

    canonical_key = coalesce("first", sort_key)
    return lookup_join(rows, members, "fingerprint", members.count(), "left").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, the one with the smallest id."""
    grouped = near_duplicate_groups(docs, method).filter(col("group_size") > 1)
    key_counts = grouped.groupBy("doc_id", "text_hash", "is_first").count()
    duplicate_keys = checkpointed(
        key_counts.filter(~col("is_first") | (col("count") > 1))
    )

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        same_id = col("docs.doc_id").eqNullSafe(col("keys.doc_id"))
        same_text = _text_hash("docs.text") == col("keys.text_hash")
        return docs.alias("docs").join(
            broadcast_if_small(keys).alias("keys"), same_id & same_text, how
        )

    # The anti join removes a canonical document only if it has exact duplicates, so add one copy back.
    canonical_docs = filter_by_keys(
        duplicate_keys.filter("is_first"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_keys(duplicate_keys, "left_anti").union(canonical_docs)


def _text_hash(text_col: str = "text") -> Column:
    return xxhash64(text_col).alias("text_hash")
