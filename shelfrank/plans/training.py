"""Jobs that train and apply factor models. A saved model's directory can be passed as ``data`` to a scoring job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from shelfrank.functions.feedback import has_ids
from shelfrank.models import least_squares
from shelfrank.models.als import (
    EXPLICIT_SETTINGS,
    IMPLICIT_SETTINGS,
    AlsSettings,
    AlsTrainer,
    fit_als,
)
from shelfrank.models.convergence import convergence_curve
from shelfrank.models.factors import FactorModel, load_vectors, read_saved_rank
from shelfrank.models.normal_equations import Ridge
from shelfrank.operators.cleaning import (
    distinct_users,
    max_ratings,
    rated_rows,
    with_float_rating,
)
from shelfrank.operators.graph import compute_degrees
from shelfrank.operators.ranking import CANDIDATE_DEPTH, LIST_LENGTH
from shelfrank.operators.signals import (
    COMBINED_WEIGHTS,
    IMPLICIT_WEIGHTS,
    SignalWeights,
    pair_strengths,
)
from shelfrank.operators.splitting import (
    TRAINING_TABLES,
    training_ratings,
    training_rows,
)
from shelfrank.runtime import resolve_output_dir
from shelfrank.sources.sinks import write_parquet
from shelfrank.sources.tables import TablePaths, read_splits, read_table, table_path


def train_explicit_als(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Fit and save an explicit ALS model on the training ratings; return each vector with its rating count."""
    trainer = AlsTrainer(max_ratings(read_table(spark, data, "train")))
    return _fit_and_save(
        trainer, settings, resolve_output_dir(spark, output_dir), "n_ratings"
    )


def train_implicit_als(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    settings: AlsSettings = IMPLICIT_SETTINGS,
) -> DataFrame:
    """Fit and save an implicit ALS model on reads and reviews; return each vector with its training pair count."""
    trainer = AlsTrainer(
        pair_strengths(read_table(spark, data, "train"), IMPLICIT_WEIGHTS), "strength"
    )
    return _fit_and_save(
        trainer, settings, resolve_output_dir(spark, output_dir), "n_pairs"
    )


def explicit_als_recommendations(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    settings: AlsSettings = EXPLICIT_SETTINGS,
    k: int = LIST_LENGTH,
    depth: int = CANDIDATE_DEPTH,
) -> DataFrame:
    """Train on all observed ratings and recommend each test user's top-k unrated books.

    Like the implicit and combined jobs, it writes the ``model`` and the ``recommendations`` table.
    """
    splits = read_splits(spark, data, TRAINING_TABLES["test"])
    model = fit_als(training_ratings(splits, "test"), settings)
    return _save_and_recommend(
        model, rated_rows(splits["test_observed"]), output_dir, k, depth
    )


def implicit_als_recommendations(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    settings: AlsSettings = IMPLICIT_SETTINGS,
    k: int = LIST_LENGTH,
    depth: int = CANDIDATE_DEPTH,
) -> DataFrame:
    """Train on reads and reviews and recommend each test user's top-k unseen books."""
    options = {"output_dir": output_dir, "settings": settings, "k": k, "depth": depth}
    return combined_als_recommendations(
        spark, data, weights=IMPLICIT_WEIGHTS, **options
    )


def combined_als_recommendations(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    settings: AlsSettings = IMPLICIT_SETTINGS,
    weights: SignalWeights = COMBINED_WEIGHTS,
    k: int = LIST_LENGTH,
    depth: int = CANDIDATE_DEPTH,
) -> DataFrame:
    """Train on reads, reviews and ratings combined and recommend each test user's top-k unseen books."""
    splits = read_splits(spark, data, TRAINING_TABLES["test"])
    model = fit_als(
        pair_strengths(training_rows(splits, "test"), weights), settings, "strength"
    )
    return _save_and_recommend(
        model, splits["test_observed"].filter(has_ids()), output_dir, k, depth
    )


def predict_heldout_ratings(
    spark: SparkSession, data: TablePaths, *, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Train on all observed ratings and predict the held-out test ratings, dropping cold-start users and books."""
    model = fit_als(
        training_ratings(read_splits(spark, data, TRAINING_TABLES["test"]), "test"),
        settings,
    )
    predictions = model.predict(
        with_float_rating(max_ratings(read_table(spark, data, "test_heldout")))
    )
    return predictions.withColumn(
        "predicted_rating", col("predicted_rating").cast("float")
    )


def fold_in_users(
    spark: SparkSession,
    data: TablePaths,
    *,
    reg_param: float = 0.1,
    rank: int | None = None,
) -> DataFrame:
    """Compute test users' factor vectors from their observed ratings and the saved book vectors, without retraining.

    Each vector is fitted by ridge regression of the user's ratings on their books' vectors. Returns one row per user
    and dimension.
    """
    rank = rank or read_saved_rank(spark, data)
    ratings = max_ratings(read_table(spark, data, "test_observed"))
    user_vectors = least_squares.fold_in(
        ratings, load_vectors(spark, data, "book", rank), Ridge(rank, reg_param)
    )
    return _explode_factors(user_vectors).select(
        "user_id", "dim", "factor", "n_ratings"
    )


def fold_in_recommendations(
    spark: SparkSession,
    data: TablePaths,
    *,
    reg_param: float = 0.1,
    k: int = LIST_LENGTH,
    depth: int = CANDIDATE_DEPTH,
    rank: int | None = None,
) -> DataFrame:
    """Recommend each test user's top-k unseen books using a folded-in vector, which also covers new users."""
    rank = rank or read_saved_rank(spark, data)
    observed = read_table(spark, data, "test_observed")
    book_vectors = load_vectors(spark, data, "book", rank)
    user_vectors = least_squares.fold_in(
        max_ratings(observed), book_vectors, Ridge(rank, reg_param)
    )
    return FactorModel(user_vectors, book_vectors, rank).recommend(
        user_vectors.select("user_id"), observed, k, depth
    )


def als_warm_start(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    iterations: int = 5,
    reg_param: float = 0.1,
    rank: int | None = None,
) -> DataFrame:
    """Retrain on the training ratings, warm-starting from the saved book vectors, and save the new model.

    Training is deterministic, and books without a saved vector are excluded. Returns one row per id and dimension.
    """
    rank = rank or read_saved_rank(spark, data)
    ratings = max_ratings(read_table(spark, data, "train"))
    init_vectors = load_vectors(spark, data, "book", rank)
    model = least_squares.run_als_iterations(
        ratings, init_vectors, Ridge(rank, reg_param), iterations
    )[-1]
    model.save(f"{resolve_output_dir(spark, output_dir)}/model")
    return _explode_factors(model.vectors())


def als_convergence_curve(
    spark: SparkSession,
    data: TablePaths,
    *,
    iterations: int = 10,
    reg_param: float = 0.1,
    rank: int | None = None,
) -> DataFrame:
    """Track loss and validation error, starting from the saved book vectors, to help choose the iteration count.

    Returns one row per iteration. ``objective`` is the squared training error plus the regularisation penalty, and
    is non-increasing.
    """
    rank = rank or read_saved_rank(spark, data)
    splits = read_splits(
        spark, data, (*TRAINING_TABLES["validation"], "validation_heldout")
    )
    ratings = max_ratings(training_rows(splits, "validation"))
    init_vectors = load_vectors(spark, data, "book", rank)
    models = least_squares.run_als_iterations(
        ratings, init_vectors, Ridge(rank, reg_param), iterations
    )
    return convergence_curve(
        models, max_ratings(splits["validation_heldout"]), reg_param
    )


def _fit_and_save(
    trainer: AlsTrainer, settings: AlsSettings, output_dir: str, count_col: str
) -> DataFrame:
    vectors = trainer.fit(settings).save(f"{output_dir}/model").vectors()
    counts = compute_degrees(trainer.ratings).withColumnRenamed("degree", count_col)
    return counts.join(vectors, ["kind", "id"])


def _save_and_recommend(
    model: FactorModel, seen: DataFrame, output_dir: str | None, k: int, depth: int
) -> DataFrame:
    output_path = resolve_output_dir(seen.sparkSession, output_dir)
    recommendations = model.save(f"{output_path}/model").recommend(
        distinct_users(seen), seen, k, depth
    )
    return write_parquet(recommendations, table_path(output_path, "recommendations"))


def _explode_factors(vectors: DataFrame) -> DataFrame:
    factors = vectors.select("*", posexplode("features").alias("dim", "factor"))
    return factors.withColumn("dim", col("dim") + 1).drop("features")
