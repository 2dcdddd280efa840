"""Test that text columns are processed in blocks of bounded size."""

import pyarrow as pa
from pyspark.sql.functions import col, rpad

from shelfrank.llm.blocks import map_text_column


def test_large_batch_is_processed_in_two_megabyte_blocks(spark):
    docs = spark.range(700, numPartitions=1).select(
        rpad(col("id").cast("string"), 10_000, "x").alias("text")
    )
    block_size = map_text_column(
        lambda texts: pa.array([len(texts)] * len(texts)), "bigint"
    )
    sizes = [size for (size,) in docs.select(block_size).collect()]
    assert len(sizes) == 700 and max(sizes) <= 210
