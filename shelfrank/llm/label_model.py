"""A generative model that combines votes from noisy, correlated labelling functions (LFs) into probabilistic labels.

Given the true label, each LF depends on at most one other, along a spanning tree of their correlations (after Chow
and Liu, 1968). This avoids treating two LFs that fire for the same reason as independent evidence. The tree and
probabilities are fitted jointly by expectation-maximisation (EM), as in data programming (Ratner et al., 2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_ITERATIONS = 100
# Pseudocount added to every cell of each pairwise contingency table.
_SMOOTHING = 0.05
# Weaker dependencies are pruned because they could explain away the agreement that identifies the label.
_MIN_CORRELATION = 0.5


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model over a set of labelling functions (LFs).

    Attributes:
        prior: fraction of documents with label 1.
        accuracies: accuracy of each LF when it does not abstain.
        correlations: pairwise correlations of LF votes, conditional on the label.
        parents: each LF's parent in the dependency tree, or its own index if it has none.
        log_ratios: log-likelihood ratios in favour of label 1, indexed by LF, parent's vote and own vote.
    """

    prior: float
    accuracies: np.ndarray
    correlations: np.ndarray
    parents: np.ndarray
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        polarity: np.ndarray,
    ) -> LabelModel:
        """Fit the model to distinct vote patterns.

        Args:
            votes: matrix indexed by pattern and LF, with 1 where the LF votes and 0 where it abstains.
            counts: number of documents with each pattern.
            labels: label of each pattern, or NaN if unknown. Known labels anchor the fit but are not required.
            polarity: the label that each LF votes for.
        """
        is_labelled = ~np.isnan(labels)
        # Initialise by majority vote, requiring the margin to also exceed the mean margin across documents.
        margin = votes @ (2 * polarity - 1)
        posterior = margin > max(counts @ margin / max(counts.sum(), 1), 0)
        for _ in range(_N_ITERATIONS):
            posterior = np.where(is_labelled, labels, posterior)
            model = cls._most_likely(
                votes, np.stack([1 - posterior, posterior]) * counts, polarity
            )
            posterior = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        log_likelihood_ratio = self.log_ratios[
            np.arange(len(self.parents)), votes[:, self.parents], votes
        ].sum(axis=1)
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_likelihood_ratio)

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, polarity: np.ndarray
    ) -> LabelModel:
        """Run the M-step: estimate the model from ``weights``, the expected document counts by label and pattern."""
        one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
        # Contingency tables, indexed by label, LF i, LF j, vote of i and vote of j.
        tables = (
            np.einsum("ln,nia,njb->lijab", weights, one_hot, one_hot, optimize=True)
            + _SMOOTHING
        )
        n_docs = tables[:, 0, 0].sum(axis=(1, 2))
        joint = tables / n_docs[:, None, None, None, None]
        priors = n_docs / n_docs.sum()
        marginal_i = joint.sum(axis=4, keepdims=True)
        marginal_j = joint.sum(axis=3, keepdims=True)

        covariance = np.einsum(
            "l,lij->ij", priors, (joint - marginal_i * marginal_j)[..., 1, 1]
        )
        std = np.sqrt(np.einsum("l,li->i", priors, marginal_j[:, 0, :, 0].prod(axis=2)))
        correlations = covariance / np.outer(std, std)

        lf_indices = np.arange(len(std))
        parents = _maximum_spanning_tree(np.abs(correlations))
        is_root = (parents == lf_indices) | (
            np.abs(correlations[parents, lf_indices]) < _MIN_CORRELATION
        )
        conditional_probs = (joint / marginal_i)[:, parents, lf_indices]
        conditional_probs[:, is_root] = marginal_j[:, 0, is_root]

        vote_probs = marginal_j[:, 0, :, 0, 1] * priors[:, None]
        return cls(
            prior=float(priors[1]),
            accuracies=vote_probs[polarity, lf_indices] / vote_probs.sum(axis=0),
            correlations=correlations,
            parents=np.where(is_root, lf_indices, parents),
            log_ratios=np.log(conditional_probs[1] / conditional_probs[0]),
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), dtype=int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, node = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[node], in_tree[node] = parent, True
    return parents
