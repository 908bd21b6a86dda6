"""Generative model of noisy labelling function (LF) votes given a latent binary label.

Each vote depends on the label and on at most one other vote, so correlated LFs are not double-counted.
Expectation-maximisation learns both the probabilities and the dependency structure. Fitting needs only the
document count for each vote pattern, regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior: an LF fires on 2% of negatives and 30% of positives, with a pseudo-count of two examples.
_PRIOR_RATES = np.array([0.02, 0.3])
_PRIOR_WEIGHT = 2.0
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``joint[label, i, j, a, b]`` is P(label, LF ``i`` votes ``a``, LF ``j`` votes ``b``).

    ``parents[i]`` is the LF that LF ``i`` depends on, or ``i`` itself if it has no parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    @property
    def prevalence(self) -> float:
        """The marginal probability of a positive label."""
        return float(self.joint[1, 0, 0].sum())

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of a positive label given that it fires."""
        vote_probs = np.einsum("yii->yi", self.joint[..., 1, 1])
        return vote_probs[1] / vote_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs after controlling for the label."""
        label_probs = self.joint[:, 0, 0].sum(axis=(1, 2))
        vote_probs = np.einsum("yii->yi", self.joint[..., 1, 1])
        covariance = self.joint[..., 1, 1].sum(axis=0) - np.einsum(
            "yi,yj,y->ij", vote_probs, vote_probs, 1 / label_probs
        )
        std_devs = np.sqrt(np.diag(covariance))
        return covariance / np.outer(std_devs, std_devs)

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each vote bitmask (one bit per LF)."""
        votes = _unpack_votes(vote_masks, len(self.parents))
        log_odds = np.full(
            len(vote_masks), np.log(self.prevalence / (1 - self.prevalence))
        )
        for lf, parent in enumerate(self.parents):
            pair_probs = self.joint[:, lf, parent]
            conditional_probs = pair_probs / pair_probs.sum(
                axis=(1, 2) if parent == lf else 1, keepdims=True
            )
            neg_likelihood, pos_likelihood = conditional_probs[
                :, votes[:, lf], votes[:, parent]
            ]
            log_odds += np.log(pos_likelihood / neg_likelihood)
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    vote_masks: np.ndarray, counts: np.ndarray, labels: np.ndarray, num_lfs: int
) -> LabelModel:
    """Fit the model to document ``counts`` per combination of ``vote_masks`` and ``labels`` (0, 1, or NaN if unknown).

    Known labels are optional and anchor the latent label. Their total weight is at least that of all unlabelled
    documents, so a large group of similar documents cannot change what the latent label represents.
    """
    votes = _unpack_votes(vote_masks, num_lfs)
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    if is_labelled.any() and not is_labelled.all():
        weights[~is_labelled] *= min(
            1.0, weights[is_labelled].sum() / weights[~is_labelled].sum()
        )
    posteriors = np.where(is_labelled, labels, sigmoid(2.5 * votes.sum(axis=1) - 4.0))
    for _ in range(_MAX_ITERATIONS):
        joint = _estimate_pairwise_probs(
            votes, np.stack([weights * (1 - posteriors), weights * posteriors])
        )
        model = LabelModel(joint, _fit_dependency_forest(joint, weights.sum()))
        prev_posteriors = posteriors
        posteriors = np.where(is_labelled, labels, model.posterior(vote_masks))
        if np.allclose(posteriors, prev_posteriors, rtol=0, atol=_TOLERANCE):
            break
    return model


def _unpack_votes(vote_masks: np.ndarray, num_lfs: int) -> np.ndarray:
    return vote_masks.astype(np.int64)[:, None] >> np.arange(num_lfs) & 1


def _estimate_pairwise_probs(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    num_lfs = votes.shape[1]
    one_hot = np.eye(2)[votes].reshape(len(votes), 2 * num_lfs)
    counts = np.stack(
        [(one_hot.T * label_weights) @ one_hot for label_weights in weights]
    )
    counts = counts.reshape(2, num_lfs, 2, num_lfs, 2).transpose(0, 1, 3, 2, 4)

    rates = np.column_stack([1 - _PRIOR_RATES, _PRIOR_RATES])[:, None, None, :, None]
    is_same_lf = np.eye(num_lfs, dtype=bool)[None, :, :, None, None]
    prior = rates * np.where(is_same_lf, np.eye(2), rates.swapaxes(3, 4))
    return (counts + _PRIOR_WEIGHT * prior) / (weights.sum() + 2 * _PRIOR_WEIGHT)


def _fit_dependency_forest(joint: np.ndarray, num_examples: float) -> np.ndarray:
    """Fit the maximum spanning forest on conditional mutual information (Chow-Liu), pruning edges by BIC."""
    independent = (
        joint.sum(4, keepdims=True)
        * joint.sum(3, keepdims=True)
        / joint.sum((3, 4), keepdims=True)
    )
    mutual_info = (joint * np.log(np.where(joint > 0, joint / independent, 1))).sum(
        axis=(0, 3, 4)
    )
    parents = np.arange(len(mutual_info))
    visited = parents == 0
    while not visited.all():
        frontier = np.where(np.outer(visited, ~visited), mutual_info, -np.inf)
        parent, child = np.unravel_index(frontier.argmax(), frontier.shape)
        if num_examples * mutual_info[parent, child] > np.log(num_examples + 1):
            parents[child] = parent
        visited[child] = True
    return parents
