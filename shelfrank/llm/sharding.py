"""Split documents into contiguous shards of near-equal size, using a global prefix sum of document sizes.

Documents are range-partitioned into roughly equal row counts. Per-range totals give each range its starting byte and
row offsets, and a window function adds the running totals within the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from shelfrank.llm.id_ranges import range_partition_id
from shelfrank.runtime import stored
from shelfrank.sources.sinks import from_records

# Bytes per record in a shard in addition to its text: an id and a length.
RECORD_OVERHEAD_BYTES = 16


def assign_shards(
    docs: DataFrame, n_shards: int, overhead: int = RECORD_OVERHEAD_BYTES
) -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``n_shards - 1``) and ``slot``, the row's zero-based position in its shard.

    A document's size is its text's UTF-8 bytes plus ``overhead``. Sizes are accumulated in id order, the total is split
    into equal byte ranges, and each document is assigned by its midpoint. A shard thus deviates from the target size by
    at most one document's size, and is empty only if there are few documents or one exceeds the target size.

    Every row is assigned, including duplicates. Null ids sort first; rows with equal ids are ordered by text
    size and checksum, which also spreads them across tasks. Null text counts as zero bytes.
    """
    if n_shards < 1 or overhead < 1:
        raise ValueError("n_shards and overhead must be at least 1.")
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + overhead
    sort_keys = {"doc_id": col("doc_id"), "size": size, "checksum": xxhash64("text")}
    sizes = stored(docs.select(*sort_keys.values()).toDF(*sort_keys))
    range_id = range_partition_id(sizes, "size", "checksum")
    range_offsets, total_bytes = _compute_range_offsets(
        sizes.withColumn("range_id", range_id)
    )

    def add_shard_and_position(rows: DataFrame) -> DataFrame:
        range_window = Window.partitionBy("range_id").orderBy(*sort_keys)
        cumulative_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        end_offset = col("bytes_before") + F.sum("size").over(cumulative_window)
        twice_midpoint = (2 * end_offset - col("size")).cast("decimal(20, 0)")
        shard = call_function(
            "div", twice_midpoint * n_shards, lit(2 * total_bytes)
        ).cast("int")
        global_position = col("rows_before") + row_number().over(range_window)
        # An inner join would add a null filter that evaluates the range lookup a second time.
        with_offsets = rows.withColumn("range_id", range_id).join(
            broadcast(range_offsets), "range_id", "left"
        )
        return with_offsets.withColumns({"shard": shard, "place": global_position})

    shard_starts = (
        add_shard_and_position(sizes)
        .groupBy("shard")
        .agg(F.min("place").alias("first_place"))
    )
    # Give the input columns numbered aliases to avoid name collisions with the intermediate columns.
    input_aliases = {f"column_{index}": name for index, name in enumerate(docs.columns)}
    rows = docs.select("*", *sort_keys.values()).toDF(*input_aliases, *sort_keys)
    assigned = add_shard_and_position(rows).join(broadcast(shard_starts), "shard")
    added_cols = ("size", "shard", "slot")
    input_cols = [
        col(alias).alias(name)
        for alias, name in input_aliases.items()
        if name.lower() not in added_cols
    ]
    return assigned.withColumn("slot", col("place") - col("first_place")).select(
        *input_cols, *added_cols
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write documents as Parquet partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_docs = (
        assign_shards(docs, n_shards)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _compute_range_offsets(sizes: DataFrame) -> tuple[DataFrame, int]:
    """Return each range's byte and row offsets, and the total byte count. There are at most ``MAX_TASKS`` ranges."""
    offsets, n_bytes, n_rows = [], 0, 0
    totals = sizes.groupBy("range_id").agg(F.sum("size"), count("*"))
    for range_id, range_bytes, range_rows in sorted(totals.collect()):
        offsets.append(
            {"range_id": range_id, "bytes_before": n_bytes, "rows_before": n_rows}
        )
        n_bytes = n_bytes + range_bytes
        n_rows = n_rows + range_rows
    return (
        from_records(
            sizes.sparkSession,
            offsets,
            "range_id int, bytes_before bigint, rows_before bigint",
        ),
        n_bytes,
    )
