"""Jobs that evaluate, compare and audit delivered recommendation lists and saved models.

A held-out book is relevant if a single row marks it as read by the user and rated at least 4. The metrics are
defined in :mod:`shelfrank.operators.metrics`. Delivered lists are cleaned before evaluation: books are
deduplicated, keeping the best rank, and ranks are renumbered from 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from shelfrank.models.catalogue_ranks import catalogue_ranks
from shelfrank.models.factors import FactorModel
from shelfrank.models.popularity import PopularityModel
from shelfrank.operators import audits, bootstrap, metrics, ranking, run_analysis
from shelfrank.operators.cleaning import distinct_users, relevant_pairs
from shelfrank.operators.ranking import CANDIDATE_DEPTH, LIST_LENGTH, REPORT_USERS
from shelfrank.operators.reshape import union_all
from shelfrank.operators.sampling import Cohort
from shelfrank.operators.splitting import EVALUATED_GROUPS
from shelfrank.runtime import resolve_output_dir
from shelfrank.sources.sinks import write_csv_report
from shelfrank.sources.tables import TablePaths, read_table


def relevant_book_sets(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Export the ground truth: each test user's set of relevant held-out books."""
    return metrics.collect_relevant_books(_read_relevant_pairs(spark, data))


def prediction_lists(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Export each run's rows as one ordered list of books per user."""
    return ranking.collect_prediction_lists(read_table(spark, data, "run_lists"))


def per_user_metrics(
    spark: SparkSession, data: TablePaths, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision, recall, average precision and NDCG for each test user's list in every run.

    Returns one row per run and user. Users without a relevant book are omitted rather than scored as zero.
    """
    return metrics.user_metrics(
        *_read_test_lists_and_truth(spark, data, k), k, run_analysis.RUN_KEY
    )


def ranking_metrics(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Write each run's mean validation and test metrics to ``ranking_metrics_csv``.

    A run with no recommendations for a split's users still gets a row for that split, filled with zeros.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/ranking_metrics_csv"
    return write_csv_report(
        _compute_metrics_by_split(spark, data, k), path, ["run_id", "split"]
    )


def select_best_run(
    spark: SparkSession, data: TablePaths, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Select the run with the best validation NDCG and report its test NDCG, which does not affect the selection.

    Ties are broken by earliest run. Returns one row, or raises ``ValueError`` if there are no runs.
    """
    if read_table(spark, data, "run_lists").isEmpty():
        raise ValueError("There is no run to choose from: run_lists is empty.")
    return run_analysis.best_run(_compute_metrics_by_split(spark, data, k))


def metrics_at_cutoffs(
    spark: SparkSession,
    data: TablePaths,
    *,
    cutoffs: tuple[int, ...] = run_analysis.CUTOFFS,
) -> DataFrame:
    """Compute each run's test metrics at every top-k cutoff."""
    return run_analysis.metrics_at_cutoffs(
        _lists(spark, data, max(cutoffs)), _read_relevant_pairs(spark, data), cutoffs
    )


def metrics_by_history_size(
    spark: SparkSession, data: TablePaths, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Break down each run's test metrics by history size, to check whether quality drops for low-activity users.

    ``history_from`` is the power-of-two bucket of a user's observed book count, or 0 for users with none.
    """
    observed = read_table(spark, data, "test_observed")
    return run_analysis.metrics_by_history_size(
        per_user_metrics(spark, data, k=k), observed
    )


def paired_run_comparison(
    spark: SparkSession, data: TablePaths, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Compare each pair of runs on their shared test users, to distinguish a real NDCG gain from noise.

    ``mean_diff`` is the gain of the later ``run_b`` over ``run_a``. ``n_better`` and ``n_worse`` count the users
    whose NDCG improves and regresses.
    """
    return run_analysis.paired_comparison(per_user_metrics(spark, data, k=k))


def bootstrap_ndcg_intervals(
    spark: SparkSession,
    data: TablePaths,
    *,
    k: int = LIST_LENGTH,
    replicates: int = bootstrap.REPLICATES,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each run's test NDCG by resampling its users."""
    return bootstrap.bootstrap_mean_intervals(
        per_user_metrics(spark, data, k=k), "ndcg_at_k", replicates, confidence, seed
    )


def list_coverage(
    spark: SparkSession, data: TablePaths, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Measure how personalised each run is: catalogue coverage, popularity and overlap of its lists.

    The catalogue is the set of books with a reader in ``train``. ``mean_readers`` is the mean reader count over all
    list entries, and ``mean_shared_books`` is the mean number of books that two users' lists have in common.
    """
    return run_analysis.list_coverage(_lists(spark, data, k), _readers(spark, data))


def recall_by_book_popularity(
    spark: SparkSession, data: TablePaths, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Break down each run's recall by book popularity, to compare popular and long-tail books.

    ``readers_from`` is the power-of-two bucket of a book's reader count in ``train``, or 0 for unread books. A run
    is evaluated only on the users it has recommendations for.
    """
    return run_analysis.recall_by_book_popularity(
        *_read_test_lists_and_truth(spark, data, k), _readers(spark, data)
    )


def list_audit(
    spark: SparkSession, data: TablePaths, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Validate each run's raw lists: length ``k``, consecutive ranks, no duplicate books and no seen books.

    Returns one row per run, with its duplicate row count and the number of users whose list violates each rule.
    """
    seen = union_all(
        read_table(spark, data, f"{group}_observed") for group in EVALUATED_GROUPS
    )
    return audits.audit_recommendation_lists(
        read_table(spark, data, "run_lists"), seen, k
    )


def report_first_users(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    n_users: int = REPORT_USERS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Write the lists of each run's first ``n_users`` users to ``first_users_csv`` for manual review.

    Returns the report with line numbers.
    """
    run_lists = read_table(spark, data, "run_lists")
    preview = (
        ranking.filter_first_users(run_lists, n_users, run_analysis.RUN_KEY)
        .filter(col("rank_order") <= k)
        .distinct()
    )
    sort_cols = ["run_id", "user_id", "rank_order", "book_id", "predicted_rating"]
    report = write_csv_report(
        preview, f"{resolve_output_dir(spark, output_dir)}/first_users_csv", sort_cols
    )
    return report.select(
        (monotonically_increasing_id() + 1).cast("int").alias("line_no"), "*"
    )


def candidate_depth_sweep(
    spark: SparkSession,
    data: TablePaths,
    *,
    depths: tuple[int, ...] = audits.DEPTHS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Measure how the number of candidates retrieved before filtering out seen books affects list length and hits.

    Returns one row per depth. A null or empty candidate list counts as a list of length 0.
    """
    candidates = read_table(spark, data, "candidate_lists")
    seen = read_table(spark, data, "test_observed")
    return audits.depth_sweep(
        candidates, seen, _read_relevant_pairs(spark, data), depths, k
    )


def evaluate_saved_model(
    spark: SparkSession,
    data: TablePaths,
    *,
    k: int = LIST_LENGTH,
    depth: int = CANDIDATE_DEPTH,
    rank: int | None = None,
) -> DataFrame:
    """Generate and evaluate the saved model's recommendations for the test users in one pass."""
    seen = read_table(spark, data, "test_observed")
    recommendations = FactorModel.load(spark, data, rank).recommend(
        distinct_users(seen), seen, k, depth
    )
    return metrics.evaluate(recommendations, _read_relevant_pairs(spark, data), k)


def heldout_book_ranks(
    spark: SparkSession, data: TablePaths, *, rank: int | None = None
) -> DataFrame:
    """Rank each relevant test book among all of the user's unseen books using the saved model, with no cutoff.

    This distinguishes models even when their top-100 metrics are near zero. ``share_ahead`` is 0 at best and
    averages 0.5 for a random ranking.
    """
    model = FactorModel.load(spark, data, rank)
    return catalogue_ranks(
        model,
        _read_relevant_pairs(spark, data),
        read_table(spark, data, "test_observed"),
    )


def _lists(spark: SparkSession, data: TablePaths, k: int) -> DataFrame:
    return ranking.clean_run_lists(read_table(spark, data, "run_lists"), k)


def _read_relevant_pairs(
    spark: SparkSession, data: TablePaths, group: str = "test"
) -> DataFrame:
    return relevant_pairs(read_table(spark, data, f"{group}_heldout"))


def _read_test_lists_and_truth(
    spark: SparkSession, data: TablePaths, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned recommendation lists and the test ground truth.

    Users with no relevant test books are filtered out first, to avoid cleaning lists that can't be evaluated.
    """
    relevant = _read_relevant_pairs(spark, data)
    return (
        ranking.clean_run_lists(
            Cohort.of(relevant).restrict(read_table(spark, data, "run_lists")), k
        ),
        relevant,
    )


def _readers(spark: SparkSession, data: TablePaths) -> DataFrame:
    return PopularityModel.fit(read_table(spark, data, "train")).readers


def _compute_metrics_by_split(
    spark: SparkSession, data: TablePaths, k: int
) -> DataFrame:
    relevant = {
        group: _read_relevant_pairs(spark, data, group) for group in EVALUATED_GROUPS
    }
    return run_analysis.metrics_by_split(_lists(spark, data, k), relevant, k)
