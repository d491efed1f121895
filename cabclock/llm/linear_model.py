"""Logistic regression on term and vote features, trained on soft labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cabclock.llm.arrays import row_indices
from cabclock.llm.terms import Terms, distinct_pairs
from cabclock.llm.voters import VOTE_LEVELS, VoterEnsemble

_STEPS = 300
_L2_PENALTY = 0.5
# In addition to the per-voter features, add indicators for a vote total of at least 1, 2, 3 and 4.
_TOTAL_LEVELS = 4


@dataclass(frozen=True)
class Features:
    """Binary text features: an intercept, vote threshold indicators and term presence."""

    panel: VoterEnsemble
    vocabulary: pa.Array

    @property
    def size(self) -> int:
        return (
            1
            + _TOTAL_LEVELS
            + len(self.panel.names) * (VOTE_LEVELS - 1)
            + len(self.vocabulary)
        )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and their per-text offsets (CSR layout)."""
        terms = Terms(texts)
        votes = self.panel.votes(terms)
        total_levels = votes.sum(axis=1, keepdims=True) >= np.arange(_TOTAL_LEVELS + 1)
        levels = np.hstack(
            [total_levels, *(votes >= level for level in range(1, VOTE_LEVELS))]
        )
        vote_rows, level_idx = np.nonzero(levels)
        term_rows, term_idx = terms.matches(self.vocabulary)
        text_idx, feature_idx = distinct_pairs(
            np.concatenate([vote_rows, term_rows]),
            np.concatenate([level_idx, levels.shape[1] + term_idx]),
        )
        return feature_idx, np.searchsorted(text_idx, np.arange(len(texts) + 1))


@dataclass(frozen=True)
class LinearModel:
    features: Features
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        feature_idx, offsets = self.features.of(texts)
        return pa.array(
            _sigmoid(np.add.reduceat(self.weights[feature_idx], offsets[:-1]))
        )


def fit_weights(
    feature_idx: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
    label_sums: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Fit weights by minimising L2-regularised cross-entropy over sparse feature rows.

    Each row aggregates ``counts`` texts whose labels sum to ``label_sums``. Uses Rprop: each weight
    has its own step size, which grows while the gradient keeps its sign and shrinks when it flips.
    """
    row_idx = row_indices(offsets)
    weights = np.zeros(n_features)
    step_sizes = np.full(n_features, 0.1)
    prev_sign = np.zeros(n_features)
    for _ in range(_STEPS):
        errors = (
            counts * _sigmoid(np.bincount(row_idx, weights[feature_idx], len(counts)))
            - label_sums
        )
        grad_sign = np.sign(
            np.bincount(feature_idx, errors[row_idx], n_features)
            + _L2_PENALTY * weights
        )
        sign_product = grad_sign * prev_sign
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        prev_sign = np.where(sign_product < 0, 0, grad_sign)
        weights -= prev_sign * step_sizes
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
