"""Batched least-squares solves for many users or books, run within one task of a large ALS fit."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of array elements per batch, chosen to fit in the CPU cache.
_CELLS_PER_STEP = 2**16


@dataclass(frozen=True)
class Objective:
    """The ALS objective. ``gram``, the Gram matrix of all fixed factors, applies only to implicit fits (``alpha``)."""

    reg_param: float
    alpha: float | None
    gram: np.ndarray

    def terms(
        self, vectors: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each rating's weighted factor vector, and the targets as a column."""
        values = values.astype(np.float64)[..., None]
        return (
            (vectors, values)
            if self.alpha is None
            else (vectors * (self.alpha * values), 1 + self.alpha * values)
        )

    def base(self, counts: np.ndarray | int) -> np.ndarray:
        """Return the part of the normal equations' matrix that depends only on the rating count."""
        penalty = np.multiply.outer(self.reg_param * counts, np.eye(len(self.gram)))
        return penalty if self.alpha is None else penalty + self.gram

    def solve(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Solve the packed normal equations in each row of :meth:`Histories.sums`."""
        rank = len(self.gram)
        upper = np.triu_indices(rank, m=rank + 1)
        packed_indices = np.zeros((rank + 1, rank + 1), np.intp)
        packed_indices[upper] = packed_indices.T[upper] = np.arange(sums.shape[1])
        factors = np.empty((len(sums), rank), np.float32)
        for batch in _batch_slices(0, len(sums), rank * rank):
            system = sums[batch].take(packed_indices[:rank], axis=1)
            factors[batch] = np.linalg.solve(
                system[..., :rank] + self.base(counts[batch]), system[..., rank:]
            )[..., 0]
        return factors


@dataclass(frozen=True)
class Histories:
    """Concatenated user or book rating histories, sorted by length so that equal-length ones form a matrix.

    Attributes:
        counts: the length of each history.
        partners: for each rating, the row index of its book or user in the fixed factor matrix.
        values: the ratings or strengths.
    """

    counts: np.ndarray
    partners: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls,
        counts: np.ndarray,
        history_indices: np.ndarray,
        partners: np.ndarray,
        values: np.ndarray,
    ) -> Histories:
        """Build histories by sorting ratings by ``history_indices``, as returned by :func:`index_ids_by_count`."""
        order = np.argsort(history_indices.astype(np.int64) << 32 | partners)
        return cls(counts, partners[order], values[order])

    def split(self, indices: np.ndarray | list[int]) -> list[Histories]:
        """Split before each of the histories at ``indices``."""
        offsets = np.r_[0, np.cumsum(self.counts)][indices]
        parts = (
            np.split(self.counts, indices),
            np.split(self.partners, offsets),
            np.split(self.values, offsets),
        )
        return list(map(Histories, *parts))

    def sums(self, fixed_factors: np.ndarray, objective: Objective) -> np.ndarray:
        """Return the upper triangle of each history's normal equations. Results for partial histories are additive."""
        rank = fixed_factors.shape[1]
        upper = np.flatnonzero(np.triu(np.ones((rank, rank + 1))))
        sums = np.empty((len(self.counts), len(upper)), np.float32)
        for batch, partners, values in self._matrices(rank):
            system = np.concatenate(
                _build_normal_equations(fixed_factors, partners, values, objective),
                axis=2,
            )
            sums[batch] = system.reshape(len(system), -1).take(upper, axis=1)
        return sums

    def solve(self, fixed_factors: np.ndarray, objective: Objective) -> np.ndarray:
        """Solve for the least-squares factor vector of each complete history."""
        rank = fixed_factors.shape[1]
        factors = np.empty((len(self.counts), rank), np.float32)
        for batch, partners, values in self._matrices(rank):
            count = partners.shape[1]
            if count < rank and objective.reg_param:
                # By the Woodbury identity, a short history needs only one equation per rating.
                vectors = fixed_factors.take(partners, axis=0).astype(np.float64)
                weighted, targets = objective.terms(vectors, values)
                basis = (
                    (vectors.reshape(-1, rank) @ np.linalg.inv(objective.base(count)))
                    .reshape(vectors.shape)
                    .mT
                )
                factors[batch] = (
                    basis @ np.linalg.solve(weighted @ basis + np.eye(count), targets)
                )[..., 0]
            else:
                lhs, rhs = _build_normal_equations(
                    fixed_factors, partners, values, objective
                )
                factors[batch] = np.linalg.solve(lhs + objective.base(count), rhs)[
                    ..., 0
                ]
        return factors

    def _matrices(self, rank: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        offset = 0
        runs = np.unique(self.counts, return_index=True, return_counts=True)
        for count, start, n_histories in zip(*(column.tolist() for column in runs)):
            for batch in _batch_slices(start, start + n_histories, count * rank):
                ratings = slice(
                    offset, offset := offset + (batch.stop - batch.start) * count
                )
                yield batch, self.partners[ratings].reshape(-1, count), self.values[
                    ratings
                ].reshape(-1, count)


def index_ids_by_count(
    ids: np.ndarray, n_blocks: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ids sorted by block then ascending count, their counts, and each input's index into them."""
    unique_ids, inverse, counts = np.unique(
        ids, return_inverse=True, return_counts=True
    )
    order = np.lexsort((counts, unique_ids % n_blocks))
    return (
        unique_ids[order],
        counts[order].astype(np.int32),
        np.argsort(order).astype(np.int32)[inverse],
    )


def _build_normal_equations(
    fixed_factors: np.ndarray,
    partners: np.ndarray,
    values: np.ndarray,
    objective: Objective,
) -> tuple[np.ndarray, np.ndarray]:
    if partners.shape[1] * fixed_factors.shape[1] > _CELLS_PER_STEP:
        halves = zip(
            np.array_split(partners, 2, axis=1), np.array_split(values, 2, axis=1)
        )
        return tuple(
            map(
                np.add,
                *(
                    _build_normal_equations(fixed_factors, *half, objective)
                    for half in halves
                ),
            )
        )
    vectors = fixed_factors.take(partners, axis=0).astype(np.float64)
    weighted, targets = objective.terms(vectors, values)
    return vectors.mT @ weighted, vectors.mT @ targets


def _batch_slices(start: int, stop: int, cells_per_item: int) -> Iterator[slice]:
    batch_size = max(1, _CELLS_PER_STEP // cells_per_item)
    return (
        slice(offset, min(offset + batch_size, stop))
        for offset in range(start, stop, batch_size)
    )
