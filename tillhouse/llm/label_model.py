"""Generative label model for noisy, correlated labelling functions (Ratner et al., 2016).

Given the latent class, each labelling function (LF) fires with its own probability, which may
depend on one other LF. Strong dependencies form a Chow-Liu forest (Chow and Liu, 1968), which
avoids double-counting correlated LFs. The model is fitted by expectation maximisation (EM) on the
counts of distinct vote patterns, so its cost does not depend on the number of documents.
"""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 50
_SMOOTHING = 0.25
# Minimum fraction of an LF's entropy that a dependency must explain. Modelling weaker dependencies
# would absorb the agreement between LFs that is needed to estimate their accuracies.
_MIN_DEPENDENCE = 0.3


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. ``chances[c, v, p, x]`` is P(LF v votes x | class c, its parent votes p).

    A root is its own parent, and its probabilities do not depend on p. ``fire_rates[c, v]`` and
    ``correlations[v, w]`` (the mutual information of two LFs given the class) are diagnostics.
    """

    prior: np.ndarray
    parents: np.ndarray
    chances: np.ndarray
    fire_rates: np.ndarray
    correlations: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that a document is positive if it fires."""
        joint_probs = self.prior[:, None] * self.fire_rates
        return joint_probs[1] / joint_probs.sum(axis=0)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of binary votes."""
        votes = votes.astype(int)
        lf_ids = np.arange(len(self.parents))
        log_likelihoods = np.log(
            self.chances[:, lf_ids, votes[:, self.parents], votes]
        ).sum(axis=2)
        log_negative, log_positive = log_likelihoods + np.log(self.prior)[:, None]
        return np.exp(log_positive - np.logaddexp(log_negative, log_positive))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns, their counts and their labels (NaN if unlabelled).

    If both classes have labels, the total weight of unlabelled rows is capped at that of labelled
    rows, so that a large unlabelled set cannot change what the latent class represents.
    """
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    if len(np.unique(labels[is_labelled])) == 2 and not is_labelled.all():
        weights[~is_labelled] *= min(
            1, weights[is_labelled].sum() / weights[~is_labelled].sum()
        )
    # Initialise EM assuming LFs are better than random, so each vote raises the odds.
    posteriors = np.clip(1 - 0.5 ** votes.sum(axis=1), 0.01, 0.99)
    for _ in range(_ITERATIONS):
        posteriors = np.where(is_labelled, labels, posteriors)
        model = _estimate_parameters(
            votes, weights * np.stack([1 - posteriors, posteriors])
        )
        posteriors = model.posterior(votes)
    return model


def _estimate_parameters(votes: np.ndarray, class_weights: np.ndarray) -> LabelModel:
    lf_ids = np.arange(votes.shape[1])
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * len(lf_ids))
    pair_counts = np.stack(
        [one_hot.T @ (one_hot * weights[:, None]) for weights in class_weights]
    )
    # joint[c, v, w, x, y] = P(LF v votes x, LF w votes y | class c), once normalised.
    joint = (
        pair_counts.reshape(2, len(lf_ids), 2, len(lf_ids), 2).swapaxes(2, 3)
        + _SMOOTHING
    )
    joint /= joint.sum(axis=(3, 4), keepdims=True)
    prior = (class_weights.sum(axis=1) + 1) / (class_weights.sum() + 2)

    independent = joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True)
    mutual_info = np.tensordot(
        prior, (joint * np.log(joint / independent)).sum(axis=(3, 4)), 1
    )
    parents = _maximum_spanning_tree(mutual_info)
    entropies = np.diag(mutual_info)
    min_mutual_info = _MIN_DEPENDENCE * np.minimum(entropies, entropies[parents])
    parents = np.where(mutual_info[parents, lf_ids] > min_mutual_info, parents, lf_ids)
    parent_joint = joint[:, parents, lf_ids]
    marginals = parent_joint.sum(axis=2)
    conditionals = parent_joint / parent_joint.sum(axis=3, keepdims=True)
    conditionals[:, parents == lf_ids] = marginals[:, parents == lf_ids, None]
    return LabelModel(prior, parents, conditionals, marginals[:, :, 1], mutual_info)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        candidate_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(
            candidate_weights.argmax(), candidate_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
