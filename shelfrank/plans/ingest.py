"""Jobs that validate and convert the raw CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import csv_lines
from shelfrank.operators.profiling import dataset_stats
from shelfrank.runtime import cached, resolve_output_dir, run_concurrently
from shelfrank.sources.sinks import write_csv_report, write_parquet
from shelfrank.sources.tables import TablePaths, read_table, read_text_lines, table_path


def csv_file_report(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Count each export file's valid, skipped and rejected lines, to detect malformed files before conversion.

    Blank lines and headers are skipped. Returns one row per file, with the id of its first rejected line.
    """
    return csv_lines.build_file_report(read_table(spark, data, "interaction_lines"))


def ingest_interactions_csv(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Convert the CSV export to the typed table ``interactions``, and return it.

    Lines are read from ``csv_path`` if given, otherwise from the ``interaction_lines`` table. Malformed lines are
    written unchanged to the ``quarantine`` table, and statistics for the new table to ``ingest_report_csv``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    raw_lines = (
        read_text_lines(spark, csv_path)
        if csv_path
        else read_table(spark, data, "interaction_lines")
    )
    lines = csv_lines.classify_lines(raw_lines)
    with cached(lines):
        interactions = write_parquet(
            csv_lines.select_valid_rows(lines), table_path(output_root, "interactions")
        )
        run_concurrently(
            spark,
            lambda: write_parquet(
                csv_lines.select_rejected_lines(lines),
                table_path(output_root, "quarantine"),
            ),
            lambda: write_csv_report(
                dataset_stats(interactions), f"{output_root}/ingest_report_csv"
            ),
        )
    return interactions
