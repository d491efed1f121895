"""Generative label model that estimates a text's toxicity probability from weak supervision votes.

Based on Ratner et al., "Data programming" (2016). Each vote depends on the latent label and on at
most one other vote. The dependencies form a Chow-Liu forest, so correlated voters aren't double
counted. Expectation-maximisation fits both the structure and the conditional probability tables.
It only needs the distinct vote patterns (rows of the vote matrix) and their text counts.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from cabclock.llm.voters import VOTE_LEVELS

_STRUCTURE_ITERATIONS = 20
_STEPS_PER_STRUCTURE = 10
_SMOOTHING = 0.5
_FALLBACK_TEXTS = 50


@dataclass(frozen=True)
class LabelModel:
    """Label model with conditional probabilities ``tables[voter, label, parent_vote, vote]``.

    ``parents`` holds each voter's parent index, or -1 if it has none. ``accuracies`` holds the
    probability that a text is toxic given a non-zero vote from each voter. ``correlations`` holds
    the correlations between the voters' non-zero vote indicators, controlling for the label.
    """

    prior: np.ndarray
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Self:
        """Fit the model with EM. ``labels`` holds each row's known label, or NaN if unlabelled.

        Unlabelled texts take the mean label of labelled texts with the same vote pattern, with the
        model's prediction counted as one extra observation. Otherwise a group of duplicates could
        reinforce its own prediction and converge to either class.
        """
        pattern_idx = np.unique(votes, axis=0, return_inverse=True)[1].ravel()
        n_labelled = np.bincount(pattern_idx, counts * ~np.isnan(labels))[pattern_idx]
        n_toxic = np.bincount(pattern_idx, counts * np.nan_to_num(labels))[pattern_idx]
        p_toxic = 1 - 0.99 * 0.5 ** votes.sum(axis=1)
        for step in range(_STRUCTURE_ITERATIONS * _STEPS_PER_STRUCTURE):
            p_toxic = np.where(
                np.isnan(labels), (n_toxic + p_toxic) / (n_labelled + 1), labels
            )
            expected_counts = counts * np.stack([1 - p_toxic, p_toxic])
            if step % _STEPS_PER_STRUCTURE == 0:
                parents = _learn_dependencies(
                    _joint_counts(votes, expected_counts), counts.sum()
                )
            model = cls._from_mass(votes, expected_counts, parents)
            p_toxic = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        voter_idx = np.arange(len(self.parents))
        parent_votes = np.where(self.parents >= 0, votes[:, self.parents], 0)
        log_p_clean, log_p_toxic = (
            np.log(prior)
            + np.log(self.tables[voter_idx, label, parent_votes, votes]).sum(axis=1)
            for label, prior in enumerate(self.prior)
        )
        return np.exp(log_p_toxic - np.logaddexp(log_p_clean, log_p_toxic))

    @classmethod
    def _from_mass(
        cls, votes: np.ndarray, expected_counts: np.ndarray, parents: np.ndarray
    ) -> Self:
        """Estimate parameters (M-step) from the text counts ``expected_counts[label, pattern]``."""
        prior = _normalise_counts(expected_counts.sum(axis=1) + _SMOOTHING)
        cells = np.where(parents >= 0, votes[:, parents], 0) * VOTE_LEVELS + votes
        counts = [
            [np.bincount(cell, weights, VOTE_LEVELS**2) for weights in expected_counts]
            for cell in cells.T
        ]
        counts = np.reshape(counts, (-1, 2, VOTE_LEVELS, VOTE_LEVELS))
        # Smooth in proportion to the prior so that unseen votes don't affect the posterior.
        # For rare parent votes, back off to the voter's marginal distribution.
        marginal = _normalise_counts(
            counts.sum(axis=2, keepdims=True) + _SMOOTHING * prior[:, None, None]
        )
        tables = _normalise_counts(counts + _FALLBACK_TEXTS * marginal)

        voted = (votes > 0).astype(float)
        vote_counts = expected_counts @ voted
        means = vote_counts / np.maximum(expected_counts.sum(axis=1, keepdims=True), 1)
        scatter = sum(
            (voted - mean).T * weights @ (voted - mean)
            for mean, weights in zip(means, expected_counts)
        )
        scale = np.sqrt(np.maximum(np.diag(scatter), 1e-12))
        accuracies = _normalise_counts(vote_counts.T + _SMOOTHING * prior)[:, 1]
        return cls(prior, parents, tables, accuracies, scatter / np.outer(scale, scale))


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _joint_counts(votes: np.ndarray, expected_counts: np.ndarray) -> np.ndarray:
    """Return pairwise vote counts indexed by ``[label, voter, vote, other_voter, other_vote]``."""
    n_voters = votes.shape[1]
    one_hot = np.eye(VOTE_LEVELS)[votes].reshape(-1, n_voters * VOTE_LEVELS)
    return np.reshape(
        [one_hot.T * weights @ one_hot for weights in expected_counts],
        (2, *(n_voters, VOTE_LEVELS) * 2),
    )


def _learn_dependencies(joint: np.ndarray, n_texts: int) -> np.ndarray:
    """Learn the forest maximising mutual information given the label, minus a per-edge BIC cost."""
    joint = joint + 1e-12
    expected = joint.sum(2, keepdims=True) * joint.sum(4, keepdims=True)
    expected /= joint.sum((2, 4), keepdims=True)
    gain = (joint * np.log(joint / expected)).sum((0, 2, 4))
    gain -= (VOTE_LEVELS - 1) ** 2 * np.log(n_texts + 2)

    parents = np.full(len(gain), -1)
    visited = np.arange(len(gain)) == 0
    while not visited.all():
        candidate_gain = np.where(np.outer(visited, ~visited), gain, -np.inf)
        parent, voter = np.unravel_index(candidate_gain.argmax(), gain.shape)
        parents[voter] = parent if gain[parent, voter] > 0 else -1
        visited[voter] = True
    return parents
