"""Path resolution, schema enforcement, and batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from shelfrank.functions.feedback import PAIR_KEYS
from shelfrank.runtime import parallel_map
from shelfrank.schemas import INTERACTION_TYPES, SCHEMAS, SPLITS
from shelfrank.sources.files import glob_files

# A job's input locations: a directory containing ``<table>.parquet``, or a mapping from table name to path.
TablePaths = str | Mapping[str, str]

# Maximum files per micro-batch, which limits how much of a backlog is reprocessed after a restart.
FILES_PER_BATCH = 1000


def table_path(data: TablePaths, name: str) -> str:
    """Return the path of the named table."""
    if not isinstance(data, Mapping):
        return f"{str(data).rstrip('/')}/{name}.parquet"
    if name not in data:
        raise ValueError(f"No path was given for the table '{name}'.")
    return str(data[name])


def read_table(spark: SparkSession, data: TablePaths, name: str) -> DataFrame:
    """Read a table with any stored column types, including strings, and cast it with :func:`cast_to_schema`."""
    return cast_to_schema(spark.read.parquet(table_path(data, name)), name)


def read_splits(
    spark: SparkSession, data: TablePaths, names: tuple[str, ...] = SPLITS
) -> dict[str, DataFrame]:
    """Read several tables, by default the five splits, keyed by name."""
    return dict(
        zip(
            names,
            parallel_map(spark, lambda name: read_table(spark, data, name), names),
        )
    )


def cast_to_schema(raw_df: DataFrame, name: str) -> DataFrame:
    """Select the columns in the schema of table ``name`` and cast them to their declared types.

    Malformed flags and ratings become null, whereas malformed ids fail under Spark's ANSI casts.
    Only ``is_reviewed`` is optional; any other missing column raises ``ValueError``.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    input_columns = {column.lower() for column in raw_df.columns}
    if missing := sorted(set(schema.names) - input_columns - {"is_reviewed"}):
        raise ValueError(f"The table '{name}' lacks the columns {missing}.")

    def build_cast_expr(field: StructField) -> str:
        cast = (
            "try_cast"
            if field.name in INTERACTION_TYPES and field.name not in PAIR_KEYS
            else "cast"
        )
        source = field.name if field.name in input_columns else "NULL"
        return f"{cast}({source} AS {field.dataType.simpleString()}) AS {field.name}"

    return raw_df.selectExpr(*map(build_cast_expr, schema))


def stream_table(
    spark: SparkSession,
    data: TablePaths,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream of incoming Parquet files."""
    path = table_path(data, name)
    if glob_files(spark, path):
        # The streaming file source accepts a directory directly, but a single file requires a glob pattern.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name]).parquet(path)
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV files as one row per line, with ``file_name`` and ``line``."""
    return _select_file_name_and_line(spark.read.text(path, lineSep="\n"))


def stream_text_lines(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw CSV files from a directory as one row per line, with ``file_name`` and ``line``."""
    return _select_file_name_and_line(
        file_stream_reader(spark, files_per_batch).text(path, lineSep="\n")
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader that also accepts files older than the default one-week ``maxFileAge``."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _select_file_name_and_line(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("line")
    )
