"""Top-k scoring within a single task: rank one bounded shard of books for a batch of users."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfrank.models.arrays import list_lengths, list_values, to_lists, to_matrix

# Batch sizes are chosen so that one batch's scores fit in the CPU cache.
_USERS_PER_STEP = 64
_BOOKS_PER_STEP = 2048
# If more than this fraction of a batch's scores are candidates, extracting them costs more than ranking them all.
_DENSITY_THRESHOLD = 0.2

# A sort key packs a score and the book's index in id order into one integer, so sorting the keys ranks the books.
_INDEX_MASK = 2**32 - 1
# Sentinel key for an empty slot in a list. Its score decodes to NaN.
_NO_BOOK = 2**63 - 1


class BookShard:
    """Book vectors sorted by descending norm, so a scan can stop once no remaining book can enter a user's top k."""

    def __init__(self, books: pa.Table, rank: int, by_cosine: bool = False) -> None:
        ids = np.asarray(books["book_id"])
        vectors = to_matrix(books["features"], rank)
        norms = np.linalg.norm(vectors, axis=1)
        norm_order = np.argsort(-norms)
        self._vectors = vectors[norm_order]
        self._lengths = norms[norm_order]
        self._ids = np.sort(ids)
        self._by_cosine = by_cosine
        self._row_of_place = np.argsort(ids[norm_order])
        self._place_of_row = np.argsort(self._row_of_place)

    def lists(
        self, users: pa.RecordBatch | pa.Table, k: int, depth: int | None
    ) -> pa.RecordBatch:
        """Return each user's top ``k`` books not in ``seen``, limited to their top ``depth`` candidates if given.

        With a ``depth``, ``passed_over`` holds the seen books that were skipped while filling the list. If ``users``
        has a ``floor`` column, books that score below it are excluded.
        """
        default_floors = np.full(len(users), -np.inf, np.float32)
        floors = (
            np.asarray(users["floor"])
            if "floor" in users.column_names
            else default_floors
        )
        # A user needs at most k candidates plus one per seen book, which can be fewer than the full depth.
        n_needed = np.minimum(
            k + list_lengths(users["seen"]), min(depth or k, len(self._ids))
        )
        user_order = np.argsort(n_needed, kind="stable")
        ranked = np.full((len(users), n_needed.max(initial=0)), _NO_BOOK)
        is_seen = np.zeros(ranked.shape, bool)
        sorted_users = users.take(user_order)
        for start in range(0, len(users), _USERS_PER_STEP):
            batch = sorted_users.slice(start, _USERS_PER_STEP)
            user_rows = user_order[start : start + _USERS_PER_STEP]
            vectors = to_matrix(batch["features"], self._vectors.shape[1])
            seen = self._seen_mask(batch["seen"])
            n = n_needed[user_rows[-1]]
            ranked[user_rows, :n] = top_keys = self._best(
                vectors, n, floors[user_rows], barred=None if depth else seen
            )
            if depth:
                book_rows = self._row_of_place.take(top_keys & _INDEX_MASK, mode="clip")
                is_seen[user_rows, :n] = np.take_along_axis(seen, book_rows, axis=1) & (
                    top_keys != _NO_BOOK
                )

        n_unseen = np.cumsum(~is_seen, axis=1, dtype=np.int32)
        columns = {
            "user_id": np.asarray(users["user_id"]),
            "recommendations": self._entries(
                ranked, ~is_seen & (n_unseen <= k) & (ranked != _NO_BOOK)
            ),
            "passed_over": self._entries(ranked, is_seen & (n_unseen < k)),
        }
        return pa.record_batch(columns)

    def _seen_mask(self, seen: pa.Array) -> np.ndarray:
        mask = np.zeros((len(seen), len(self._ids)), bool)
        book_rows = self._row_of_place[np.searchsorted(self._ids, list_values(seen))]
        mask[np.repeat(np.arange(len(seen)), list_lengths(seen)), book_rows] = True
        return mask

    def _best(
        self, users: np.ndarray, n: int, floors: np.ndarray, barred: np.ndarray | None
    ) -> np.ndarray:
        """Return the sorted keys of each user's top ``n`` books, padded with ``_NO_BOOK``."""
        top_keys = np.full((len(users), n), _NO_BOOK)
        user_norms = np.linalg.norm(users, axis=1)
        for start in range(0, len(self._ids), _BOOKS_PER_STEP):
            # A score at or below this threshold can't round up to tie with the user's lowest-ranked book.
            threshold = np.nextafter(np.fmax(floors, _scores(top_keys[:, -1])), -np.inf)
            active_users = np.flatnonzero(
                self._by_cosine | (user_norms * self._lengths[start] > threshold)
            )
            if not len(active_users):
                break
            scores = (
                users[active_users] @ self._vectors[start : start + _BOOKS_PER_STEP].T
            )
            if self._by_cosine:
                scores /= np.outer(
                    user_norms, self._lengths[start : start + _BOOKS_PER_STEP]
                )
            is_candidate = scores > threshold[active_users, None].astype(np.float64)
            if barred is not None:
                is_candidate &= ~barred[active_users, start : start + _BOOKS_PER_STEP]
            candidates = np.hstack(
                [top_keys[active_users], self._wanted_keys(scores, is_candidate, start)]
            )
            candidates.partition(n - 1, axis=1)
            top_keys[active_users] = candidates[:, :n]
        return np.sort(
            np.where(_scores(top_keys) < floors[:, None], _NO_BOOK, top_keys), axis=1
        )

    def _wanted_keys(
        self, scores: np.ndarray, is_candidate: np.ndarray, start: int
    ) -> np.ndarray:
        """Return each row's candidate keys, with ``_NO_BOOK`` elsewhere. Compact the rows if candidates are sparse."""
        book_indices = self._place_of_row[start : start + _BOOKS_PER_STEP]
        if np.count_nonzero(is_candidate) > _DENSITY_THRESHOLD * is_candidate.size:
            return np.where(is_candidate, _keys(scores, book_indices), _NO_BOOK)
        selected = np.flatnonzero(is_candidate)
        rows, columns = np.divmod(selected, len(book_indices))
        n_candidates = np.bincount(rows, minlength=len(scores))
        keys = np.full((len(scores), n_candidates.max()), _NO_BOOK)
        keys[np.arange(keys.shape[1]) < n_candidates[:, None]] = _keys(
            scores.take(selected), book_indices[columns]
        )
        return keys

    def _entries(self, keys: np.ndarray, mask: np.ndarray) -> pa.ListArray:
        packed = keys[mask]
        entries = pa.StructArray.from_arrays(
            [self._ids[packed & _INDEX_MASK], _scores(packed)], ["book_id", "rating"]
        )
        return to_lists(entries, mask.sum(axis=1))


def _keys(scores: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Pack scores and book indices into sort keys. Subtracting from zero sorts descending and maps -0.0 to 0.0."""
    keys = _sortable_float_bits((0 - scores.astype(np.float32)).view(np.int32)).astype(
        np.int64
    )
    keys <<= 32
    keys |= places
    return keys


def _scores(keys: np.ndarray) -> np.ndarray:
    return 0 - _sortable_float_bits((keys >> 32).astype(np.int32)).view(np.float32)


def _sortable_float_bits(bits: np.ndarray) -> np.ndarray:
    """Map float bit patterns to integers with the same sort order. The mapping is its own inverse."""
    return bits ^ ((bits >> 31) & 0x7FFFFFFF)
