"""Trigram model smoothing. Each order uses the next lower order as its Dirichlet prior (MacKay and Peto, 1995)::

    P(w | v)    = (c(v w)   + m(v)   P(w))     / (c(v)   + m(v))
    P(w | u v)  = (c(u v w) + m(u v) P(w | v)) / (c(u v) + m(u v))

The weights ``m`` depend only on unigram counts, so each shard can smooth its n-grams independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfrank.llm.word_ids import END, WordIds


@dataclass(frozen=True)
class TrigramSettings:
    """Smoothing and sharding settings for a trigram model.

    Attributes:
        prior_scale, prior_growth: a context with n occurrences gives the lower-order model the weight
            ``m = prior_scale * (1 + n) ** prior_growth``, which tracks the growth in its number of distinct successors.
            For a bigram context, n is the expected count if the two words were independent.
        listed_words: the maximum number of word ids each task holds. The rest are joined, so scores are unaffected.
        tokens_per_shard: the number of training tokens per trie. Bounds task memory and does not affect scores.
    """

    prior_scale: float = 30.0
    prior_growth: float = 0.75
    listed_words: int = 2**19
    tokens_per_shard: int = 1_500_000

    def __post_init__(self) -> None:
        if self.prior_scale <= 0 or self.tokens_per_shard < 1 or self.listed_words < 0:
            raise ValueError(
                "A model needs a positive prior and shard size, and 0 or more listed words."
            )

    def prior_weight(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the prior weight ``m`` for each context count."""
        return self.prior_scale * (1 + context_counts) ** self.prior_growth


class Smoothing:
    """Computes the terms of the smoothing formulas, vectorised over arrays of word ids."""

    def __init__(self, word_ids: WordIds, settings: TrigramSettings) -> None:
        self.unigram = word_ids.probabilities
        self._counts = word_ids.counts
        self._n_tokens = max(word_ids.n_tokens, 1)
        self._end_id = word_ids.listed.index(END).as_py() + 1
        self._weight_of = settings.prior_weight

    def word_backoff(self, v: np.ndarray) -> np.ndarray:
        """Return the back-off weight of v, the coefficient of P(w) in P(w | v)."""
        counts = self._counts(v)
        weight = self._weight_of(counts)
        return weight / (counts + weight)

    def pair_weight(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Return the prior weight m(u v) of each bigram context."""
        return self._weight_of(self._counts(u) / self._n_tokens * self._counts(v))

    def of_pairs(
        self, v: np.ndarray, w: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(w | v) and the back-off weight of each observed bigram. The weight is 1 if w is the end token."""
        backoff = self.word_backoff(v)
        probability = (1 - backoff) * counts / self._counts(v) + backoff * self.unigram(
            w
        )
        return probability, 1 / (
            1 + counts * (w != self._end_id) / self.pair_weight(v, w)
        )
