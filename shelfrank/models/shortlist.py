"""Approximate recommendations for all users, scored against a shortlist instead of the whole catalogue.

Few books appear in any user's top k. A random pilot sample of users is scored exactly, and the books recommended
to them become the shortlist. The fraction of pilot entries whose book appears in only one pilot list
estimates how much of a new user's exact list the shortlist misses (the Good-Turing estimate), so accuracy
is measured for each model rather than assumed.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, size

from shelfrank.functions.reporting import total
from shelfrank.models.factors import FactorModel
from shelfrank.models.retrieval import Retrieval
from shelfrank.operators.ranking import LIST_LENGTH, flatten
from shelfrank.operators.reshape import count_tables
from shelfrank.operators.sampling import Cohort
from shelfrank.runtime import checkpointed

log = logging.getLogger(__name__)

PILOT_SIZE = 512
MAX_MISS_RATE = 0.1


def recommend_for_all_users(
    model: FactorModel,
    seen: DataFrame,
    k: int = LIST_LENGTH,
    pilot_size: int = PILOT_SIZE,
    max_miss_rate: float = MAX_MISS_RATE,
    seed: int = 42,
) -> DataFrame:
    """Return ``k`` unseen books for every user in the model, one row per recommendation, with exact scores.

    The shortlist has at most ``pilot_size * k`` books. Users with fewer than ``k`` unseen books in it fall back to
    the full catalogue. Raises ``ValueError`` if the estimated miss rate exceeds ``max_miss_rate``.
    """
    retrieval = Retrieval(
        model.users, model.books, model.rank, *count_tables(model.users, model.books)
    )
    book_counts = (
        _recommend_for_cohort(
            retrieval, Cohort.draw(retrieval.users, pilot_size, seed), seen, k
        )
        .groupBy("book_id")
        .count()
    )
    shortlist = checkpointed(retrieval.books.join(book_counts, "book_id"))
    n_books, n_singletons, n_entries = shortlist.agg(
        count("*"), count_if(col("count") == 1), total("count")
    ).first()

    # Pilot users have no misses, so scale by the fraction of users outside the pilot.
    miss_rate = (
        n_singletons
        / max(n_entries, 1)
        * (1 - pilot_size / max(retrieval.n_users, pilot_size))
    )
    log.info(
        "The shortlist of %d books is expected to miss %.1f%% of the best books.",
        n_books,
        100 * miss_rate,
    )
    if miss_rate > max_miss_rate:
        raise ValueError(
            f"The shortlist would miss {miss_rate:.0%} of the best books. Raise pilot_size."
        )

    lists = checkpointed(
        replace(retrieval, books=shortlist.drop("count"), n_books=n_books).best_books(
            k, seen
        )
    )
    is_full = size("recommendations") == k
    full_lists = flatten(lists.filter(is_full))
    fallback_cohort = Cohort.of(lists.filter(~is_full))
    return (
        full_lists.unionByName(
            _recommend_for_cohort(retrieval, fallback_cohort, seen, k)
        )
        if fallback_cohort.size
        else full_lists
    )


def _recommend_for_cohort(
    retrieval: Retrieval, cohort: Cohort, seen: DataFrame, k: int
) -> DataFrame:
    cohort_retrieval = replace(
        retrieval, users=cohort.restrict(retrieval.users), n_users=cohort.size
    )
    return flatten(cohort_retrieval.best_books(k, cohort.restrict(seen)))
