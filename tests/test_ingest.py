"""Test batch and streaming CSV ingestion."""

from shelfrank.operators.csv_lines import line_status
from shelfrank.plans.ingest import ingest_interactions_csv
from shelfrank.sources.tables import stream_text_lines
from shelfrank.streaming.ingest import ingest_available_lines
from tests.made_up_tables import CSV_LINES
from tests.support import read_csv_report, collect_sorted_rows, table


def test_assigns_expected_status_to_each_line(spark):
    lines_df = table(spark, "line string, expected string", CSV_LINES).withColumn(
        "status", line_status()
    )
    assert collect_sorted_rows(lines_df.filter("status != expected")) == []


def test_rejected_lines_are_quarantined_unchanged_and_rerun_overwrites_output(
    spark, small_dir, odd_dir, tmp_path
):
    ingest_interactions_csv(spark, small_dir, output_dir=str(tmp_path))
    ingest_interactions_csv(spark, odd_dir, output_dir=str(tmp_path))

    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine.parquet")).select(
        "line"
    )
    assert collect_sorted_rows(quarantined_df) == sorted(
        (line,) for line, status in CSV_LINES if status == "rejected"
    )
    (report,) = read_csv_report(tmp_path / "ingest_report_csv")
    assert (report["n_rows"], report["n_users"], report["n_books"]) == ("8", "3", "2")


def test_reads_raw_csv_files_directly(spark, tmp_path):
    # Synthetic export with CRLF line endings and one deliberately malformed line.
    (tmp_path / "export.csv").write_bytes(
        b"user_id,book_id,is_read,rating,is_reviewed\r\n1,2,1,4,0\r\n3,\r4\r\n5,6,,,"
    )
    ingested_df = ingest_interactions_csv(
        spark, {}, output_dir=str(tmp_path / "out"), csv_path=str(tmp_path / "*.csv")
    )
    assert collect_sorted_rows(ingested_df) == [
        (1, 2, 1, 4.0, 0),
        (5, 6, None, None, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine.parquet"))
    ) == [("export.csv", "3,\r4\r")]


def test_restarted_stream_ingests_each_line_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()

    def write_and_ingest(*file_names):
        for name in file_names:
            (input_dir / name).write_text("1,2,1,4,0\n1,2,1,4,0\nbroken\n")
        return ingest_available_lines(
            stream_text_lines(spark, str(input_dir), files_per_batch=1), str(output_dir)
        )

    write_and_ingest("b.csv")
    ingested_df = write_and_ingest("a.csv", "c.csv")
    assert collect_sorted_rows(ingested_df) == [
        (name, 1, 2, 1, 4.0, 0)
        for name in ("a.csv", "b.csv", "c.csv")
        for _ in range(2)
    ]
    assert spark.read.parquet(str(output_dir / "quarantine.parquet")).count() == 3
