"""Training loss and validation error for each ALS iteration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from shelfrank.functions.reporting import total
from shelfrank.functions.vectors import dot, vector_row_bytes
from shelfrank.models.factors import FactorModel
from shelfrank.operators.reshape import count_tables, union_all, with_placeholders
from shelfrank.operators.skew import join_users_and_books


def convergence_curve(
    models: Sequence[FactorModel], validation: DataFrame, reg_param: float
) -> DataFrame:
    """Return one row of metrics per ``iteration`` of :func:`shelfrank.models.least_squares.run_als_iterations`.

    The training error is the residual of the book update that ends each iteration, so the training ratings
    are not read again. The ``validation`` ratings are joined once, to each id's factors from all iterations.
    """
    final_model = models[-1]
    users = union_all(
        m.users.withColumn("iteration", lit(i)) for i, m in enumerate(models, 1)
    )
    books = union_all(
        m.books.withColumn("iteration", lit(i)) for i, m in enumerate(models, 1)
    )

    factor_history = sort_array(collect_list(struct("iteration", "features")))[
        "features"
    ].alias("path")
    joined = join_users_and_books(
        validation,
        users.groupBy("user_id").agg(factor_history),
        books.groupBy("book_id").agg(factor_history),
        count_tables(final_model.users, final_model.books),
        row_bytes=len(models) * vector_row_bytes(final_model.rank),
    )
    per_iteration = joined.select(
        "rating", posexplode(arrays_zip("user_path", "book_path"))
    )
    residual = dot("col.user_path", "col.book_path", final_model.rank) - col("rating")

    penalty = (
        reg_param * col("n_ratings") * dot("features", "features", final_model.rank)
    ).alias("penalty")
    terms = books.select("iteration", penalty, "squared_error", "n_ratings")
    for extra_terms in (
        users.select("iteration", penalty),
        per_iteration.select(
            (col("pos") + 1).alias("iteration"), (residual**2).alias("validation_error")
        ),
    ):
        terms = terms.unionByName(extra_terms, allowMissingColumns=True)
    return (
        with_placeholders(terms, "iteration", range(1, len(models) + 1))
        .groupBy("iteration")
        .agg(
            (total("squared_error") + total("penalty")).alias("objective"),
            sqrt(F.sum("squared_error") / F.sum("n_ratings")).alias("train_rmse"),
            sqrt(avg("validation_error")).alias("validation_rmse"),
        )
    )
