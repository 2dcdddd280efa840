"""Output writers. Each overwrites existing output and returns the written data, read back from storage."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.runtime import parallel_map
from shelfrank.sources.tables import table_path

log = logging.getLogger(__name__)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame of any size as Snappy-compressed Parquet."""
    df.write.parquet(path, mode="overwrite", compression="snappy")
    log.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write named tables in parallel to ``output_dir``, which another job can use as its ``data`` argument."""
    spark = next(iter(tables.values())).sparkSession
    written = parallel_map(
        spark,
        lambda name: write_parquet(tables[name], table_path(output_dir, name)),
        tables,
    )
    return dict(zip(tables, written))


def write_csv_report(
    df: DataFrame, path: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write a report of bounded size as a single CSV file with a header, and read it back in file order."""
    single_partition_df = df.repartition(1)
    if order_by:
        single_partition_df = single_partition_df.sortWithinPartitions(*order_by)
    single_partition_df.write.csv(path, mode="overwrite", header=True)
    log.info("Wrote %s", path)
    # multiLine makes the file non-splittable, which preserves row order.
    return df.sparkSession.read.csv(path, schema=df.schema, header=True, multiLine=True)


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of records, such as one per trial. Missing fields are null."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [record.get(name) for record in records] for name in struct_type.names
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
