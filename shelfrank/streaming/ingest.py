"""Streaming ingestion of CSV lines."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.csv_lines import (
    classify_lines,
    select_valid_rows,
    select_rejected_lines,
)
from shelfrank.sources.tables import file_stream_reader, table_path

_CLASSIFIED_TABLE = "classified_lines"


def start_ingest(
    lines: DataFrame, output_dir: str, **trigger: Any
) -> list[StreamingQuery]:
    """Append valid rows to the ``interactions`` table in ``output_dir``, and rejected lines to ``quarantine``.

    One query classifies each line once and writes ``classified_lines``, which two downstream queries read. Spark's
    file sink logs the files of each committed batch, and readers see only those. This gives exactly-once output,
    including across restarts.
    """
    return [
        _start_append_stream(
            classify_lines(lines), output_dir, _CLASSIFIED_TABLE, trigger
        ),
        *_start_output_streams(lines, output_dir, trigger),
    ]


def ingest_available_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Ingest all available lines, stop the queries, and return the valid rows."""
    trigger = {"availableNow": True}
    _await_queries(
        [
            _start_append_stream(
                classify_lines(lines), output_dir, _CLASSIFIED_TABLE, trigger
            )
        ]
    )
    _await_queries(_start_output_streams(lines, output_dir, trigger))
    schema = select_valid_rows(classify_lines(lines), "file_name").schema
    return lines.sparkSession.read.schema(schema).parquet(
        table_path(output_dir, "interactions")
    )


def _start_output_streams(
    lines: DataFrame, output_dir: str, trigger: dict[str, Any]
) -> list[StreamingQuery]:
    reader = file_stream_reader(lines.sparkSession).schema(classify_lines(lines).schema)
    classified_df = reader.parquet(table_path(output_dir, _CLASSIFIED_TABLE))
    outputs = {
        "interactions": select_valid_rows(classified_df, "file_name"),
        "quarantine": select_rejected_lines(classified_df),
    }
    return [
        _start_append_stream(df, output_dir, name, trigger)
        for name, df in outputs.items()
    ]


def _start_append_stream(
    df: DataFrame, output_dir: str, name: str, trigger: dict[str, Any]
) -> StreamingQuery:
    writer = df.writeStream.trigger(**trigger)
    return writer.start(
        table_path(output_dir, name),
        "parquet",
        checkpointLocation=f"{output_dir}/progress/{name}",
    )


def _await_queries(queries: list[StreamingQuery]) -> None:
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
