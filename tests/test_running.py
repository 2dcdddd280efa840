"""Test the CLI and runtime helpers."""

from types import SimpleNamespace

import pytest

from shelfrank import cli
from shelfrank.runtime import (
    CHECKPOINT_SETTING,
    parallel_map,
    resolve_output_dir,
    get_shared_dir,
)
from tests.support import read_csv_report, collect_sorted_rows


def test_every_job_has_help_text(capsys):
    for name, job in cli.discover_jobs().items():
        with pytest.raises(SystemExit):
            cli.parse_arguments([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_cli_writes_result_when_job_does_not_write_output(spark, small_dir, tmp_path):
    command = [
        "approx_activity_quantiles",
        "--data",
        small_dir,
        "--output-dir",
        str(tmp_path),
    ]
    cli.run_job(spark, cli.parse_arguments([*command, "--percentiles", "5", "95"]))
    output_df = spark.read.parquet(str(tmp_path / "approx_activity_quantiles.parquet"))
    assert [row[:2] for row in collect_sorted_rows(output_df)] == [
        ("book", 5),
        ("book", 95),
        ("user", 5),
        ("user", 95),
    ]


def test_cli_passes_table_overrides_and_nested_options_to_job(
    spark, medium_dir, empty_dir, tmp_path
):
    table_args = [
        "--data",
        medium_dir,
        "--table",
        "train",
        f"{empty_dir}/train.parquet",
    ]
    options = ["--output-dir", str(tmp_path), "--sampling.cohort-size", "3"]
    cli.run_job(spark, cli.parse_arguments(["prepare_splits", *table_args, *options]))
    report = {
        row["split"]: row for row in read_csv_report(tmp_path / "split_report_csv")
    }
    assert (report["train"]["n_rows"], report["test_observed"]["n_users"]) == ("0", "3")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="interactions"):
        cli.run_job(
            spark, cli.parse_arguments(["dataset_stats", "--output-dir", str(tmp_path)])
        )


def make_fake_cluster_session(conf):
    """Return a stub SparkSession with a YARN master. Paths in ``conf`` are placeholders."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_shared_directory_without_local_fallback():
    assert resolve_output_dir(
        make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}), None
    ).startswith("hdfs:///shared/s")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_fake_cluster_session({}))


def test_parallel_map_preserves_order_and_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = parallel_map(
            spark,
            lambda n: (n, context.getLocalProperty("spark.jobGroup.id")),
            range(6),
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(n, "nightly") for n in range(6)]
