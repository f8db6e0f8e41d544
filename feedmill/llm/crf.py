"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO tagging of token spans.

Each token has one feature index per template. A tag's emission score is the sum of those features' weights for that
tag; a tag sequence adds one transition weight per adjacent pair. Every chain is padded with ``OUTSIDE`` at both ends.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
# Forbid the OUTSIDE -> INSIDE transition: a span must start with BEGIN.
_TRANSITION_CONSTRAINTS = np.array([[0, 0, -1e4], [0, 0, 0], [0, 0, 0]])


def viterbi(step_scores: np.ndarray) -> np.ndarray:
    """Return the best tag path with ``OUTSIDE`` ends; ``step_scores[i, j, n]`` scores step ``n`` from ``i`` to ``j``.

    The Viterbi maximisation is associative, so all adjacent pairs of steps are merged at once, and the tag between
    each pair is recovered by backtracking. Even long texts need only a few array operations.
    """
    pairs = np.arange(step_scores.shape[2] // 2)
    if not len(pairs):
        return np.array([OUTSIDE, OUTSIDE])
    left = step_scores.take(2 * pairs, axis=2)
    right = step_scores.take(2 * pairs + 1, axis=2)
    merged = (left[:, :, None] + right).max(axis=1)
    outer_tags = viterbi(
        np.concatenate([merged, step_scores[..., 2 * len(pairs) :]], axis=2)
    )
    middle_tags = (
        left[outer_tags[pairs], :, pairs] + right[:, outer_tags[pairs + 1], pairs].T
    ).argmax(axis=1)
    return np.insert(outer_tags, pairs + 1, middle_tags)


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm.

    ``emissions`` is indexed by step, chain and tag.
    """

    def normalise(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=-1, keepdims=True)

    exp_emissions = np.exp(emissions - emissions.max(axis=-1, keepdims=True))
    exp_transitions = np.exp(transitions)
    boundary = np.broadcast_to(np.eye(len(TAGS))[OUTSIDE], emissions.shape[1:])
    forward, backward = [boundary], [boundary]
    for forward_emission, backward_emission in zip(exp_emissions, exp_emissions[::-1]):
        forward.append(normalise(forward[-1] @ exp_transitions * forward_emission))
        backward.append(normalise(backward[-1] @ exp_transitions.T * backward_emission))
    alpha = np.array(forward)
    beta = np.array(backward[::-1])
    marginals = alpha @ exp_transitions * beta
    beta = beta / marginals.sum(axis=-1, keepdims=True)
    return (
        normalise(marginals[:-1]),
        np.tensordot(alpha, beta, ((0, 1), (0, 1))) * exp_transitions,
    )


@dataclass(frozen=True)
class ChainModel:
    # Indexed by tag and feature. Only differences between tags matter, so the ``OUTSIDE`` weights stay 0.
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        feature_count: int,
        iterations: int = 60,
        l2_penalty: float = 0.2,
    ) -> "ChainModel":
        """Maximise the L2-regularised likelihood of ``tags[step, chain]`` given ``features[template, step, chain]``."""
        active_ids, indices = np.unique(features, return_inverse=True)
        padded_tags = np.pad(tags, ((1, 1), (0, 0)), constant_values=OUTSIDE)
        observed = np.bincount(
            (padded_tags[:-1] * len(TAGS) + padded_tags[1:]).ravel(),
            minlength=len(TAGS) ** 2,
        )
        parameters = np.zeros((len(TAGS), len(TAGS) + len(active_ids)))
        transitions, weights = np.hsplit(parameters, [len(TAGS)])
        step_sizes = np.full(parameters.shape, 0.1)
        prev_signs = np.zeros(parameters.shape)
        for _ in range(iterations):
            emissions = sum(weights.T[template] for template in indices)
            marginals, expected = _forward_backward(
                emissions, transitions + _TRANSITION_CONSTRAINTS
            )
            gradient = -l2_penalty * parameters
            gradient[:, : len(TAGS)] += observed.reshape(expected.shape) - expected
            for tag in (BEGIN, INSIDE):
                errors = ((tags == tag) - marginals[..., tag]).ravel()
                gradient[tag, len(TAGS) :] += sum(
                    np.bincount(row.ravel(), errors, len(active_ids)) for row in indices
                )
            # Resilient propagation (Rprop): a step size grows while its gradient keeps the same sign.
            sign_agreement = np.sign(gradient) * prev_signs
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
                1,
            )
            prev_signs = np.sign(gradient) * (sign_agreement >= 0)
            parameters += step_sizes * prev_signs
        full_weights = np.zeros((len(TAGS), feature_count), np.float32)
        full_weights[:, active_ids] = weights
        return cls(full_weights, transitions + _TRANSITION_CONSTRAINTS)

    def decode(
        self, features: Iterable[np.ndarray], is_chain_start: np.ndarray
    ) -> np.ndarray:
        """Return the most likely tags for concatenated chains, given each template's feature index per token."""
        emissions = np.zeros((len(TAGS), len(is_chain_start) + 1), np.float32)
        for template in features:
            for tag in (BEGIN, INSIDE):
                emissions[tag, :-1] += self.weights[tag].take(template)
        step_scores = self.transitions[:, :, None] + emissions
        chain_starts = np.flatnonzero(is_chain_start)
        boundary_transitions = (
            self.transitions[:, [OUTSIDE]] + self.transitions[OUTSIDE]
        )
        step_scores[..., chain_starts] = (
            boundary_transitions[:, :, None] + emissions[:, chain_starts]
        )
        return viterbi(step_scores)[1:-1]
