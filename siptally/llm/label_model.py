"""A generative model of noisy, correlated labelling functions (LFs), fitted to vote pattern counts.

The true label is latent. Given the label, each LF depends on at most one other, following the tree
that maximises mutual information (Chow and Liu, 1968). Two redundant LFs therefore count roughly
as one. Expectation maximisation learns the tree structure and its probabilities jointly.
"""

from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.1


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters and statistics of the labelling functions (LFs).

    Attributes:
        prior: The prior probability of a positive label.
        parents: Each LF's parent in the dependency tree; -1 for the root.
        firing: The probability of a vote, indexed by label, LF, and whether its parent votes.
        accuracy: The accuracy of each LF when it does not abstain.
        correlation: The pairwise correlation between LFs, conditional on the label.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracy: np.ndarray
    correlation: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of a boolean vote matrix."""
        parent_votes = votes[:, self.parents] & (self.parents >= 0)
        vote_probs = self.firing[:, np.arange(votes.shape[1]), parent_votes.astype(int)]
        loglik_neg, loglik_pos = np.log(
            np.where(votes, vote_probs, 1 - vote_probs)
        ).sum(axis=2)
        return sigmoid(loglik_pos - loglik_neg + np.log(self.prior / (1 - self.prior)))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    polarity: np.ndarray,
    iterations: int = 30,
) -> LabelModel:
    """Fit the model to vote patterns weighted by ``counts``; ``labels`` is NaN where unlabelled.

    Unknown labels are initialised by majority vote, with each LF signed by its ``polarity``. Known
    labels are optional. Unlabelled rows are downweighted to at most the total weight of labelled
    rows, which anchors the positive class regardless of corpus size.
    """
    is_labelled = ~np.isnan(labels)
    scale = max(1, counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1))
    weights = np.where(is_labelled | ~is_labelled.any(), counts, counts / scale)
    posteriors = sigmoid(2.0 * (votes @ polarity) - 1)
    for _ in range(iterations):
        posteriors = np.where(is_labelled, labels, posteriors)
        model = _maximisation_step(
            votes,
            np.array([weights * (1 - posteriors), weights * posteriors]),
            polarity,
        )
        posteriors = model.posterior(votes)
    return model


def _maximisation_step(
    votes: np.ndarray, weights: np.ndarray, polarity: np.ndarray
) -> LabelModel:
    """Estimate the maximum-likelihood model, given each row's ``weights`` for the two labels."""
    lf_indices = np.arange(votes.shape[1])
    states = np.concatenate([~votes, votes], axis=1).astype(float)
    # Axes after reshaping: (label, state of LF i, LF i, state of LF j, LF j).
    joint = np.array([states.T * weight @ states for weight in weights])
    joint = joint.reshape(2, 2, len(lf_indices), 2, len(lf_indices)) + _SMOOTHING
    marginal_i = joint.sum(axis=3, keepdims=True)
    marginal_j = joint.sum(axis=1, keepdims=True)
    independent = marginal_i * marginal_j / joint.sum(axis=(1, 3), keepdims=True)
    parents = _maximum_spanning_tree(
        (joint * np.log(joint / independent)).sum(axis=(0, 1, 3))
    )

    label_totals = weights.sum(axis=1, keepdims=True) + 4 * _SMOOTHING
    vote_counts = weights @ votes + 2 * _SMOOTHING
    vote_rates = vote_counts / label_totals
    # Back off to the LF's per-label vote rate when a parent state is rarely observed.
    pair_counts = joint[:, :, lf_indices, :, parents].transpose(1, 0, 3, 2) - _SMOOTHING
    vote_probs = (pair_counts[..., 1] + vote_rates[..., None]) / (
        pair_counts.sum(axis=3) + 1
    )
    vote_probs[:, parents < 0] = vote_rates[:, parents < 0, None]

    covariance = (joint - independent)[:, 1, :, 1, :].sum(axis=0)
    std = np.sqrt((vote_counts * (1 - vote_rates)).sum(axis=0))
    accuracy = np.where(polarity > 0, vote_counts[1], vote_counts[0]) / vote_counts.sum(
        axis=0
    )
    prior = float(label_totals[1, 0] / label_totals.sum())
    return LabelModel(
        prior, parents, vote_probs, accuracy, covariance / np.outer(std, std)
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0 (Prim's algorithm)."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        candidate_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, node = np.unravel_index(
            candidate_weights.argmax(), candidate_weights.shape
        )
        parents[node], in_tree[node] = parent, True
    return parents
