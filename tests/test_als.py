"""Fitted models satisfy the equations of ALS, and their lists follow from their saved vectors."""

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from shelfrank.models.als import AlsSettings, AlsTrainer, fit_als
from shelfrank.models.factors import FactorModel
from shelfrank.models.id_codes import ArithmeticIdEncoder, choose_id_encoder
from shelfrank.models.user_blocks import UserBlocks
from shelfrank.plans import recommending, shared_sql, training
from tests import brute_force
from tests.support import CLUSTER_LIMITS, collect_sorted_rows, run_sql, settings, table

RATINGS_SCHEMA = "user_id bigint, book_id bigint, rating double"


def assert_one_side_is_optimal(result, ratings, reg_param, alpha=None):
    """The side that was solved last must be the minimiser given the other."""
    rows = collect_sorted_rows(result)
    users, books = (
        {key: np.array(v) for k, key, _, v in rows if k == kind}
        for kind in ("user", "book")
    )
    degrees = Counter(
        end for user, book, _ in ratings for end in (("user", user), ("book", book))
    )
    assert {(kind, key): count for kind, key, count, _ in rows} == degrees

    def is_optimal(vectors, solved):
        return all(
            np.linalg.norm(vectors[key] - best) <= 1e-4 * np.linalg.norm(best)
            for key, best in solved.items()
        )

    best_users = brute_force.solve_als_step(ratings, books, reg_param, alpha)
    best_books = brute_force.solve_als_step(
        brute_force.by_book(ratings), users, reg_param, alpha
    )
    assert is_optimal(users, best_users) or is_optimal(books, best_books)
    return users, books


def test_explicit_vectors_minimise_the_regularised_error(spark, odd_dir, any_limits):
    ratings = collect_sorted_rows(
        run_sql(f"FROM {shared_sql.max_ratings('train')}", odd_dir)
    )
    users, books = assert_one_side_is_optimal(
        training.train_explicit_als(spark, odd_dir), ratings, 0.1
    )
    misses = [rating - users[user] @ books[book] for user, book, rating in ratings]
    assert np.sqrt(np.mean(np.square(misses))) < np.std(
        [rating for _, _, rating in ratings]
    )


def test_implicit_vectors_minimise_the_weighted_error(spark, odd_dir, any_limits):
    statement = f"SELECT user_id, book_id, was_read::INT + was_reviewed::INT AS s FROM {shared_sql.pair_feedback('train')}"
    strengths = collect_sorted_rows(run_sql(f"{statement} WHERE s > 0", odd_dir))
    assert_one_side_is_optimal(
        training.train_implicit_als(spark, odd_dir), strengths, 0.1, alpha=10
    )


def test_a_fit_is_repeatable_under_any_partitioning(spark):
    ratings = spark.range(2000).selectExpr(
        "id % 97 AS user_id", "id % 89 AS book_id", "id % 5 + 1 AS rating"
    )
    chosen = AlsSettings(user_blocks=2, book_blocks=3)
    first, second = (
        fit_als(rows, chosen) for rows in (ratings, ratings.repartition(3))
    )
    assert collect_sorted_rows(first.vectors()) == collect_sorted_rows(second.vectors())


@pytest.mark.parametrize(
    "job",
    [training.explicit_als_recommendations, training.implicit_als_recommendations],
)
def test_size_limits_change_neither_vectors_nor_lists(spark, odd_dir, fits, job):
    lists = collect_sorted_rows(job(spark, odd_dir))
    with settings(spark, CLUSTER_LIMITS):
        assert collect_sorted_rows(job(spark, odd_dir)) == lists
    np.testing.assert_equal(
        (fits[0].users, fits[0].books), (fits[1].users, fits[1].books)
    )


def test_an_implicit_fit_ends_far_below_the_objective_of_zero_vectors(
    spark, medium_dir, fits
):
    training.train_implicit_als(spark, medium_dir)
    (fit,) = fits
    users = np.array(list(fit.users.values()))
    books = np.array(list(fit.books.values()))
    objective = ((users.T @ users) * (books.T @ books)).sum()
    of_zeros = 0
    for user, book, strength in fit.ratings:
        x = fit.users[user]
        y = fit.books[book]
        confidence = 1 + 10 * strength
        objective += (
            confidence * (1 - x @ y) ** 2 - (x @ y) ** 2 + 0.1 * (x @ x + y @ y)
        )
        of_zeros += confidence
    assert objective < 0.8 * of_zeros


def test_checkpoints_do_not_change_a_fit(spark, monkeypatch):
    ratings = spark.range(2000).selectExpr(
        "id % 97 AS user_id", "id % 89 AS book_id", "id % 5 + 1 AS rating"
    )
    without = collect_sorted_rows(fit_als(ratings).vectors())
    monkeypatch.setattr("shelfrank.models.als._LARGE_FIT", 1)
    assert collect_sorted_rows(fit_als(ratings).vectors()) == without


def long_tailed_ratings(spark):
    """A bulk account, books with one to hundreds of ratings, and some pairs twice."""
    user = "if(id % 9 = 0, 0, pmod(hash(id), 400))"
    book = "int(600 / (pmod(hash(id, 1), 600) + 1)) + id div 2900 * id"
    return spark.range(3000).selectExpr(
        f"bigint({user}) AS user_id", f"{book} AS book_id", "id % 5 + 1 AS rating"
    )


@pytest.mark.parametrize("alpha", [None, 10.0], ids=["explicit", "implicit"])
def test_a_large_fit_gives_the_vectors_of_mllib(spark, monkeypatch, alpha):
    trainer = AlsTrainer(long_tailed_ratings(spark))
    chosen = AlsSettings(8, 0.1, 3, alpha, user_blocks=2)
    by_mllib = collect_sorted_rows(trainer.fit(chosen).vectors())
    for name, value in {
        "_SMALL_FIT": 0,
        "_LARGE_FIT": 1,
        "_BLOCK_RATINGS": 1000,
    }.items():
        monkeypatch.setattr(f"shelfrank.models.als.{name}", value)
    monkeypatch.setattr("shelfrank.models.histories._CELLS_PER_STEP", 500)
    in_blocks = collect_sorted_rows(trainer.fit(chosen).vectors())
    assert [row[:2] for row in in_blocks] == [row[:2] for row in by_mllib]
    np.testing.assert_allclose(
        [row[2] for row in in_blocks], [row[2] for row in by_mllib], atol=2e-5
    )


def test_large_fits_share_one_partitioning_and_repeat_exactly(spark, monkeypatch):
    monkeypatch.setattr("shelfrank.models.als._SMALL_FIT", 0)
    monkeypatch.setattr(
        "shelfrank.models.als.UserBlocks", partitioning := Mock(wraps=UserBlocks)
    )
    trainer = AlsTrainer(
        table(spark, RATINGS_SCHEMA, [(1, 7, 5.0), (1, 8, 1.0), (2, 7, 4.0)])
    )
    first, other, again = (
        collect_sorted_rows(trainer.fit(AlsSettings(3, reg, 1)).vectors())
        for reg in (0.1, 0.5, 0.1)
    )
    assert len(first) == 4 and first == again != other
    assert partitioning.call_count == 1


def test_a_longer_fit_goes_on_from_a_shorter_one_to_the_same_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr("shelfrank.models.als._SMALL_FIT", 0)
    iterations, fit = [], UserBlocks.fit
    monkeypatch.setattr(
        UserBlocks, "fit", lambda *given: iterations.append(given[2]) or fit(*given)
    )
    trainer = AlsTrainer(long_tailed_ratings(spark))
    unbroken, _, continued = (trainer.fit(AlsSettings(max_iter=n)) for n in (2, 1, 2))
    assert iterations == [2, 1, 1]
    assert collect_sorted_rows(continued.vectors()) == collect_sorted_rows(
        unbroken.vectors()
    )


def test_large_ids_with_a_common_stride_get_evenly_spread_codes(spark):
    ids = [-(2**62) + 1024 * step for step in range(800)]
    ratings = table(spark, RATINGS_SCHEMA, [(key, 0, 1.0) for key in ids])
    codes = choose_id_encoder(ratings, {"user": (ids[0], ids[-1]), "book": (0, 0)})
    assert isinstance(codes, ArithmeticIdEncoder)

    factors = codes.ratings.selectExpr("user_id AS id", "array(rating) AS features")
    assert (
        max(Counter(code % 8 for code, _ in collect_sorted_rows(factors)).values())
        < 150
    )
    assert [key for key, _ in collect_sorted_rows(codes.decode(factors, "user"))] == ids


def test_without_ratings_the_model_knows_nobody(spark, empty_dir):
    assert training.train_explicit_als(spark, empty_dir).isEmpty()
    assert training.implicit_als_recommendations(spark, empty_dir).isEmpty()
    assert training.predict_heldout_ratings(spark, empty_dir).collect() == []


def test_impossible_settings_are_refused():
    with pytest.raises(ValueError, match="positive"):
        AlsSettings(rank=0)


@pytest.mark.parametrize(
    ("job", "trains_on", "counts_as_seen"),
    [
        (
            training.explicit_als_recommendations,
            shared_sql.IS_RATED,
            shared_sql.IS_RATED,
        ),
        (
            training.implicit_als_recommendations,
            "is_read = 1 OR is_reviewed = 1",
            "true",
        ),
        (
            training.combined_als_recommendations,
            f"is_read = 1 OR is_reviewed = 1 OR {shared_sql.IS_RATED}",
            "true",
        ),
    ],
    ids=["explicit", "implicit", "combined"],
)
def test_lists_follow_from_the_saved_vectors(
    spark, odd_dir, tmp_path, job, trains_on, counts_as_seen
):
    lists = collect_sorted_rows(job(spark, odd_dir, output_dir=str(tmp_path)))
    model = FactorModel.load(spark, str(tmp_path / "model"))
    users = brute_force.vectors_by_id(model.users)
    books = brute_force.vectors_by_id(model.books)

    def pairs(rows, condition):
        statement = f"SELECT user_id, book_id FROM {rows} WHERE {shared_sql.HAS_IDS} AND ({condition})"
        return set(collect_sorted_rows(run_sql(statement, odd_dir)))

    trained = pairs(shared_sql.FINAL_TRAINING_ROWS, trains_on)
    seen = pairs("test_observed", counts_as_seen)
    assert (set(users), set(books)) == tuple(map(set, zip(*trained)))
    served = {user: users[user] for user, _ in seen if user in users}
    assert lists == brute_force.lists(served, books, seen, 100, 500)


@pytest.mark.parametrize(
    "job",
    [training.train_explicit_als, training.train_implicit_als],
    ids=["rank 5", "rank 20"],
)
def test_a_saved_model_is_scored_at_its_own_rank(spark, odd_dir, tmp_path, fits, job):
    job(spark, odd_dir, output_dir=str(tmp_path))
    data = {
        name: tmp_path / "model" / f"{name}.parquet"
        for name in ("user_factors", "book_factors")
    }
    data["test_observed"] = f"{odd_dir}/test_observed.parquet"
    lists = recommending.saved_model_recommendations(spark, data)
    (fit,), seen = fits, set(
        collect_sorted_rows(
            run_sql("SELECT user_id, book_id FROM test_observed", odd_dir)
        )
    )
    served = {user: fit.users[user] for user, _ in seen if user in fit.users}
    assert served and collect_sorted_rows(lists) == brute_force.lists(
        served, fit.books, seen, 100, 500
    )


def mean_baseline_predictions(folder):
    """The held-out test pairs whose user and book were trained on, each with the mean training rating."""
    statement = f"""
        WITH known AS {shared_sql.max_ratings(shared_sql.FINAL_TRAINING_ROWS)}
        SELECT user_id, book_id, rating::FLOAT, (SELECT avg(rating) FROM known)
        FROM {shared_sql.max_ratings("test_heldout")}
        SEMI JOIN known a USING (user_id) SEMI JOIN known b USING (book_id)
    """
    return collect_sorted_rows(run_sql(statement, folder))


def test_known_heldout_pairs_get_their_dot_product(spark, odd_dir, fits):
    predicted = collect_sorted_rows(training.predict_heldout_ratings(spark, odd_dir))
    (fit,) = fits
    assert predicted == [
        (user, book, rating, pytest.approx(fit.users[user] @ fit.books[book], abs=1e-6))
        for user, book, rating, _ in mean_baseline_predictions(odd_dir)
    ]


def test_heldout_ratings_are_predicted_better_than_by_the_mean(spark, large_dir):
    by_model = collect_sorted_rows(training.predict_heldout_ratings(spark, large_dir))
    by_mean = mean_baseline_predictions(large_dir)
    assert len(by_model) == len(by_mean)
    assert sum((row[2] - row[3]) ** 2 for row in by_model) < sum(
        (row[2] - row[3]) ** 2 for row in by_mean
    )
