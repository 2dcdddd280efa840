"""Recommendation and scoring jobs based on popularity, co-reading, external candidates or a saved factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.functions.feedback import PAIR_KEYS, has_ids
from shelfrank.models.coread import MIN_COMMON_READERS, NEIGHBOURS, CoReadModel
from shelfrank.models.factors import FactorModel, load_vectors, read_saved_rank
from shelfrank.models.popularity import PopularityModel
from shelfrank.models.retrieval import nearest_books
from shelfrank.models.shortlist import (
    MAX_MISS_RATE,
    PILOT_SIZE,
    recommend_for_all_users,
)
from shelfrank.operators import estimates, ranking
from shelfrank.operators.cleaning import distinct_users
from shelfrank.operators.ranking import CANDIDATE_DEPTH, LIST_LENGTH
from shelfrank.operators.signals import pair_feedback
from shelfrank.operators.splitting import TRAINING_TABLES, training_rows
from shelfrank.runtime import resolve_output_dir
from shelfrank.sources.sinks import write_parquet
from shelfrank.sources.tables import TablePaths, read_splits, read_table, table_path


def popular_books(
    spark: SparkSession, data: TablePaths, *, n_books: int = CANDIDATE_DEPTH
) -> DataFrame:
    """Rank the most-read books by their exact number of distinct readers."""
    return PopularityModel.fit(read_table(spark, data, "interactions")).chart(n_books)


def approx_popular_books(
    spark: SparkSession, data: TablePaths, *, n_books: int = CANDIDATE_DEPTH
) -> DataFrame:
    """Rank the most-read training books by approximate reader count, without shuffling user-book pairs."""
    reader_counts = estimates.approx_reader_counts(read_table(spark, data, "train"))
    return ranking.top_books(reader_counts, "approx_readers", n_books)


def popularity_recommendations(
    spark: SparkSession,
    data: TablePaths,
    *,
    k: int = LIST_LENGTH,
    depth: int = CANDIDATE_DEPTH,
) -> DataFrame:
    """Recommend the most-read unseen books to each test user, as the popularity baseline.

    A book's score is its number of distinct readers in train and the two observed splits.
    """
    splits = read_splits(spark, data, TRAINING_TABLES["test"])
    seen = splits["test_observed"].filter(has_ids())
    return PopularityModel.fit(training_rows(splits, "test")).recommend(
        distinct_users(seen), seen, k, depth
    )


def coread_recommendations(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
    n_neighbours: int = NEIGHBOURS,
    min_common_readers: int = MIN_COMMON_READERS,
) -> DataFrame:
    """Recommend books to each test user by item-item co-read similarity, a personalised baseline without factors.

    Writes each book's nearest neighbours to ``book_neighbours`` and the ranked lists to ``recommendations``.
    """
    splits = read_splits(spark, data, TRAINING_TABLES["test"])
    output_path = resolve_output_dir(spark, output_dir)
    model = CoReadModel.fit(
        training_rows(splits, "test"), n_neighbours, min_common_readers
    )
    saved_model = CoReadModel(
        write_parquet(model.neighbours, table_path(output_path, "book_neighbours")),
        n_neighbours,
    )
    return write_parquet(
        saved_model.recommend(splits["test_observed"], k),
        table_path(output_path, "recommendations"),
    )


def flatten_candidates(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Explode external candidate lists into one row per entry, unmodified, for use in joins.

    ``list_position`` is 1-based. Null, NaN and duplicate entries are kept.
    """
    candidates = ranking.flatten(read_table(spark, data, "candidate_lists"))
    return candidates.select(
        "user_id",
        col("rank_order").alias("list_position"),
        "book_id",
        "predicted_rating",
    )


def top_unseen_candidates(
    spark: SparkSession, data: TablePaths, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top-k external candidates after dropping invalid entries and seen books."""
    scores = ranking.clean_candidate_scores(read_table(spark, data, "candidate_lists"))
    return ranking.top_k_unseen(scores, read_table(spark, data, "test_observed"), k)


def saved_model_candidates(
    spark: SparkSession,
    data: TablePaths,
    *,
    depth: int = CANDIDATE_DEPTH,
    rank: int | None = None,
) -> DataFrame:
    """Retrieve each validation user's top-scoring books from the saved model, as one array per user.

    Seen books are not removed, and users without a factor vector are omitted.
    """
    users = distinct_users(read_table(spark, data, "validation_observed"))
    return FactorModel.load(spark, data, rank).candidates(users, depth)


def saved_model_recommendations(
    spark: SparkSession,
    data: TablePaths,
    *,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
    depth: int = CANDIDATE_DEPTH,
    rank: int | None = None,
) -> DataFrame:
    """Write each test user's top-k unseen books, scored by the saved model, to the ``recommendations`` table."""
    seen = read_table(spark, data, "test_observed")
    recommendations = FactorModel.load(spark, data, rank).recommend(
        distinct_users(seen), seen, k, depth
    )
    return write_parquet(
        recommendations,
        table_path(resolve_output_dir(spark, output_dir), "recommendations"),
    )


def approx_recommend_all_users(
    spark: SparkSession,
    data: TablePaths,
    *,
    k: int = LIST_LENGTH,
    pilot_size: int = PILOT_SIZE,
    max_miss_rate: float = MAX_MISS_RATE,
    rank: int | None = None,
) -> DataFrame:
    """Recommend unseen books to every user in the saved model, scoring only a shortlist of the catalogue.

    The shortlist is the union of the exact recommendations for ``pilot_size`` randomly sampled users. The job fails
    if the estimated fraction of exact recommendations missing from the shortlist exceeds ``max_miss_rate``.
    """
    model = FactorModel.load(spark, data, rank)
    return recommend_for_all_users(
        model, read_table(spark, data, "interactions"), k, pilot_size, max_miss_rate
    )


def similar_books(
    spark: SparkSession, data: TablePaths, *, k: int = 20, rank: int | None = None
) -> DataFrame:
    """Find each book's nearest neighbours in the saved model, for "more like this" lists and model inspection.

    The search is exact and uses the cosine similarity of the factor vectors.
    """
    rank = rank or read_saved_rank(spark, data)
    return nearest_books(load_vectors(spark, data, "book", rank), rank, k)


def predict_known_pairs(
    spark: SparkSession, data: TablePaths, *, rank: int | None = None
) -> DataFrame:
    """Score each user-book pair in the interactions with the saved model, dropping pairs it cannot score.

    Returns the unclipped prediction and the pair's highest valid ``rating``, which is null if it has none.
    """
    interactions = read_table(spark, data, "interactions")
    pairs = pair_feedback(interactions).select(*PAIR_KEYS, col("rating").cast("float"))
    predictions = FactorModel.load(spark, data, rank).predict(
        pairs, sized_by=interactions
    )
    return predictions.withColumn(
        "predicted_rating", col("predicted_rating").cast("float")
    )
