"""Test shard assignment against a cumulative sum of sizes over the sorted documents."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from shelfrank.llm.id_ranges import range_partition_id
from shelfrank.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, corpus
from tests.support import get_physical_plan, collect_sorted_rows, table


def reference_shards(rows, n_shards):
    doc_sizes = sorted(
        (doc_id is not None, doc_id or 0, len((text or "").encode()) + 16)
        for doc_id, text in rows
    )
    total_bytes = sum(size for *_, size in doc_sizes)
    offset = 0
    shard_counts = Counter()
    assignments = []
    for has_id, doc_id, size in doc_sizes:
        shard = (2 * offset + size) * n_shards // (2 * total_bytes)
        assignments.append(
            (doc_id if has_id else None, size, shard, shard_counts[shard])
        )
        offset += size
        shard_counts[shard] += 1
    return assignments


@pytest.mark.parametrize("n_shards", [1, 40, 5000])
def test_shards_match_cumulative_sum_reference(spark, cluster_limits, n_shards):
    rng = random.Random(0)
    rows = [
        (rng.randrange(-(2**63), 2**63), "é" * rng.randrange(300)) for _ in range(2000)
    ]
    rows += [
        (7, "huge " * 20_000),
        *((None, text) for text in EDGE_CASE_TEXTS),
        *rows[:50],
        *[(8, "copy")] * 300,
    ]
    sharded_df = assign_shards(
        table(spark, DOCUMENTS_SCHEMA, rows).repartition(5), n_shards
    )
    assert collect_sorted_rows(sharded_df.drop("text")) == reference_shards(
        rows, n_shards
    )


@pytest.mark.parametrize("shared_id", [None, 7])
def test_skewed_id_is_spread_across_range_partitions(spark, shared_id):
    rows = [(shared_id if i % 3 else i, "x" * (i % 50) + str(i)) for i in range(3000)]
    docs = table(spark, DOCUMENTS_SCHEMA, rows).repartition(5)
    assert collect_sorted_rows(
        assign_shards(docs, 40).drop("text")
    ) == reference_shards(rows, 40)

    keys = docs.select("doc_id", xxhash64("text").alias("checksum"))
    range_counts = keys.groupBy(
        range_partition_id(keys, "checksum").alias("range_id")
    ).count()
    assert (
        max(n_rows for _, n_rows in collect_sorted_rows(range_counts)) < len(rows) / 6
    )
    assert "from_json" not in get_physical_plan(range_counts)


def test_written_shards_are_balanced_and_sorted(spark, tmp_path):
    write_shards(corpus(spark, ["equal size"] * 300), str(tmp_path / "shards"), 3)
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        doc_ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert doc_ids == list(range(100 * shard, 100 * shard + 100))
