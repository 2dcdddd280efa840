"""Jobs that build the five splits, prepare them for the explicit model and validate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfrank.experiments.prepared_splits import PreparedSplits
from shelfrank.functions.feedback import PAIR_KEYS
from shelfrank.operators import audits, profiling, splitting
from shelfrank.operators.cleaning import relevant_pairs, with_float_rating
from shelfrank.operators.reshape import union_with_label
from shelfrank.operators.sampling import SamplingConfig
from shelfrank.operators.splitting import MIN_READS, TRAINING_TABLES, SplitRules
from shelfrank.runtime import resolve_output_dir
from shelfrank.sources.sinks import write_csv_report, write_tables
from shelfrank.sources.tables import TablePaths, read_splits, read_table


def eligible_users(
    spark: SparkSession, data: TablePaths, *, min_reads: int = MIN_READS
) -> DataFrame:
    """Find the users with enough read interactions to be included in evaluation.

    Duplicate rows are counted. Returns each eligible user's counts of read rows, total rows and distinct books.
    """
    return splitting.eligible_users(read_table(spark, data, "interactions"), min_reads)


def split_users(
    spark: SparkSession, data: TablePaths, *, rules: SplitRules = SplitRules()
) -> DataFrame:
    """Assign each eligible user to train, validation or test. Assignments are stable as the data grows."""
    return splitting.assign_user_groups(read_table(spark, data, "interactions"), rules)


def holdout_split(
    spark: SparkSession, data: TablePaths, *, rules: SplitRules = SplitRules()
) -> DataFrame:
    """Randomly split each user's books into an observed and a held-out set.

    The observed count is the exact fraction rounded down, so a user's only book is held out. Returns one row per
    user-book pair.
    """
    return splitting.holdout_split(read_table(spark, data, "interactions"), rules)


def build_splits(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    rules: SplitRules = SplitRules(),
) -> DataFrame:
    """Write the five split tables used by the experiments, and return row counts per user-book pair and split.

    Eligible users are assigned to train, validation or test, and validation and test histories are split into
    observed and held-out books. Rows are written unchanged, and all rows for a pair go to the same split.
    """
    splits = splitting.build_splits(read_table(spark, data, "interactions"), rules)
    saved_splits = write_tables(splits, resolve_output_dir(spark, output_dir))
    return (
        union_with_label(saved_splits, "split")
        .groupBy(*PAIR_KEYS, "split")
        .agg(count("*").alias("n_rows"))
    )


def prepare_splits(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Sample and clean the splits for the explicit model.

    Registers each prepared split as a SQL view of the same name and writes the split sizes to ``split_report_csv``.
    """
    prepared = PreparedSplits.of(read_splits(spark, data), sampling)
    prepared.register_views()
    write_csv_report(
        prepared.report(),
        f"{resolve_output_dir(spark, output_dir)}/split_report_csv",
        ["split"],
    )
    return prepared.rows


def training_sets(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Build the training ratings for the final fit, flagging those available for tuning. Reads no held-out data.

    Each ``source`` table is cleaned separately, so a pair present in two of them produces two rows.
    """
    ratings = splitting.training_ratings(
        read_splits(spark, data, TRAINING_TABLES["test"]), "test"
    )
    in_tuning_set = col("source").isin(*TRAINING_TABLES["validation"])
    return with_float_rating(ratings).withColumn("in_tuning_set", in_tuning_set)


def split_summary(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Report each split's size after cleaning, and the number of users with both observed and held-out ratings."""
    return profiling.split_summary(read_splits(spark, data))


def split_leakage_audit(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Return the validation and test users who fail the split integrity checks. Valid splits produce no rows.

    A user fails if they have no observed or no held-out rows, if any of their held-out books also appear in the
    training data (``n_leaked``), or if they also appear in another group.
    """
    return audits.audit_split_leakage(read_splits(spark, data))


def cold_start_report(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Count the relevant test pairs that each model type cannot recommend due to cold start, which caps its recall.

    A user or book is unknown to a model if it is absent from its training rows. Returns one row each for the explicit,
    implicit and combined models; a pair whose user and book are both unknown is counted as an unknown user.
    """
    training = splitting.training_rows(
        read_splits(spark, data, TRAINING_TABLES["test"]), "test"
    )
    return audits.audit_cold_start(
        training, relevant_pairs(read_table(spark, data, "test_heldout"))
    )
