"""Per-task least-squares solver for the ridge regressions of a block of rating histories."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfrank.models.arrays import (
    from_matrix,
    list_lengths,
    list_values,
    to_lists,
    to_matrix,
)

SOLVED_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "needed_in": pa.list_(pa.int32()),
        "n_ratings": pa.int64(),
        "features": pa.list_(pa.float64()),
        "squared_error": pa.float64(),
        "moments": pa.list_(pa.float64()),
    }
)

_HISTORIES_PER_STEP = 1024


@dataclass(frozen=True)
class Ridge:
    """Ridge regression of one id's ratings on the opposite side's factors, penalised by ``reg_param`` per rating.

    A history's sufficient statistic is its *moments* matrix ``Z'Z``, where ``Z`` has rows ``[factor vector, rating]``.
    Moments are additive, so the slices of a long history can be aggregated separately and merged before solving.
    """

    rank: int
    reg_param: float

    def solve_block(self, histories: pa.Table, fixed_factors: pa.Table) -> pa.Table:
        """Return one solution per history. For slices only ``moments`` is meaningful; for other rows it is empty."""
        fixed_factors = fixed_factors.sort_by("id")
        vectors = to_matrix(fixed_factors["features"], self.rank)
        factor_indices = np.searchsorted(
            np.asarray(fixed_factors["id"]), list_values(histories["partners"])
        )
        ratings = list_values(histories["ratings"])
        lengths = list_lengths(histories["ratings"])
        offsets = np.cumsum(lengths) - lengths
        is_slice = np.asarray(histories["slice"].is_valid())

        features = np.empty((len(lengths), self.rank))
        errors = np.empty(len(lengths))
        slice_moments = np.empty((is_slice.sum(), self.rank + 1, self.rank + 1))
        slice_indices = np.cumsum(is_slice) - 1
        for rows in _batch_by_length(lengths):
            rating_indices = offsets[rows, None] + np.arange(lengths[rows[0]])
            augmented = np.concatenate(
                [
                    vectors[factor_indices[rating_indices]],
                    ratings[rating_indices, None],
                ],
                axis=2,
            )
            moments = augmented.mT @ augmented
            features[rows], errors[rows] = self._solve(moments, rating_indices.shape[1])
            slice_moments[slice_indices[rows[is_slice[rows]]]] = moments[is_slice[rows]]

        moments_column = to_lists(
            slice_moments.ravel(), is_slice * (self.rank + 1) ** 2
        )
        columns = [
            histories["id"],
            histories["needed_in"],
            lengths,
            from_matrix(features),
            errors,
            moments_column,
        ]
        return pa.table(columns, schema=SOLVED_SCHEMA)

    def solve_slices(self, slices: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        """Sum the moments of one history's slices in a streaming pass, then solve the combined system."""
        dim = self.rank + 1
        moments, n_ratings = np.zeros(dim**2), 0
        for batch in slices:
            moments += to_matrix(batch["moments"], dim**2).sum(axis=0)
            n_ratings += np.asarray(batch["n_ratings"]).sum()
        features, errors = self._solve(moments.reshape(1, dim, dim), n_ratings)
        columns = [
            batch["id"][:1],
            [[]],
            [n_ratings],
            from_matrix(features),
            errors,
            [[]],
        ]
        return pa.record_batch(columns, schema=SOLVED_SCHEMA)

    def _solve(
        self, moments: np.ndarray, n_ratings: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Solve the normal equations and return the solutions with their residual sums of squares."""
        gram = moments[:, :-1, :-1]
        rhs = moments[:, :-1, -1:]
        sum_squares = moments[:, -1, -1]
        solution = np.linalg.solve(
            gram + self.reg_param * n_ratings * np.eye(self.rank), rhs
        )
        errors = sum_squares + (solution.mT @ (gram @ solution - 2 * rhs))[:, 0, 0]
        return solution[:, :, 0], np.maximum(errors, 0)


def _batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of row indices with equal history length, so that each batch stacks into one array."""
    order = np.argsort(lengths)
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for start in range(0, len(rows), _HISTORIES_PER_STEP):
            yield rows[start : start + _HISTORIES_PER_STEP]
