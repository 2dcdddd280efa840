"""Evaluation protocol that scores every model on the same users, seen books and relevant books."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame

from shelfrank.functions.feedback import has_ids, is_rated
from shelfrank.operators.cleaning import distinct_pairs, distinct_users, relevant_pairs
from shelfrank.operators.metrics import (
    mean_metrics,
    count_relevant_books,
    user_hits,
    with_user_metrics,
)
from shelfrank.operators.ranking import CANDIDATE_DEPTH, LIST_LENGTH
from shelfrank.runtime import checkpoint_all

Record = dict[str, Any]


class Recommender(Protocol):
    """Interface for models that recommend books to users."""

    def recommend(
        self, users: DataFrame, seen: DataFrame, k: int, depth: int, n_users: int | None
    ) -> DataFrame:
        """Return the top ``k`` books not in ``seen`` from each user's top ``depth`` candidates, one per row.

        ``n_users`` is the row count of ``users``, if already known.
        """


@dataclass(frozen=True)
class EvaluationPanel:
    """Users to evaluate, seen user-book pairs to exclude, and distinct relevant pairs to use as ground truth.

    Users with no recommendations or no relevant books are excluded from the mean metrics rather than scored as zero.
    :meth:`stored` populates ``n_users`` and ``n_relevant``, the number of relevant books per user.
    """

    users: DataFrame
    seen: DataFrame
    relevant: DataFrame
    k: int = LIST_LENGTH
    depth: int = CANDIDATE_DEPTH
    n_users: int | None = None
    n_relevant: DataFrame | None = None

    @classmethod
    def of_group(
        cls,
        splits: Mapping[str, DataFrame],
        group: str,
        k: int = LIST_LENGTH,
        depth: int = CANDIDATE_DEPTH,
    ) -> EvaluationPanel:
        """Build a panel of all users in the group's observed split, treating every observed pair as seen."""
        seen = splits[f"{group}_observed"].filter(has_ids())
        return cls(
            distinct_users(seen),
            seen,
            relevant_pairs(splits[f"{group}_heldout"]),
            k,
            depth,
        )

    def ratings_only(self) -> EvaluationPanel:
        """Restrict users and seen pairs to explicit ratings, so that seen but unrated books can be recommended."""
        return replace(self.serving(is_rated()), seen=self.seen.filter(is_rated()))

    def serving(self, condition: Column) -> EvaluationPanel:
        """Return a copy restricted to users with at least one seen row matching ``condition``."""
        return replace(
            self, users=distinct_users(self.seen.filter(condition)), n_users=None
        )

    def stored(self) -> EvaluationPanel:
        """Checkpoint the final panel's DataFrames to avoid recomputing them for each model."""
        tables = (
            self.users,
            distinct_pairs(self.seen),
            self.relevant,
            count_relevant_books(self.relevant),
        )
        users, seen, relevant, n_relevant = checkpoint_all(*tables)
        return replace(
            self,
            users=users,
            seen=seen,
            relevant=relevant,
            n_users=users.count(),
            n_relevant=n_relevant,
        )

    def lists(self, model: Recommender) -> DataFrame:
        """Return the model's recommendations for the panel's users."""
        return model.recommend(self.users, self.seen, self.k, self.depth, self.n_users)

    def metrics(self, recommendations: DataFrame) -> DataFrame:
        """Return a single-row DataFrame of mean ranking metrics for ``recommendations``."""
        return mean_metrics(
            with_user_metrics(
                user_hits(recommendations, self.relevant, sizes=self.n_relevant), self.k
            )
        )

    def score(self, model: Recommender) -> Record:
        """Generate and evaluate recommendations in one pass, and collect the mean metrics as a dict."""
        (row,) = self.metrics(self.lists(model)).collect()
        return row.asDict()
