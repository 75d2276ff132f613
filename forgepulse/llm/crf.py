"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

The score of a tag sequence is the sum of the feature weights of its positive tokens, plus a
transition weight, ``coupling``, for each adjacent positive pair. With two tags, this is as expressive
as a full transition matrix. Sequences are concatenated and processed as one batch; ``is_first`` marks
the start of each.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from forgepulse.llm.words import TokenizedTexts, mix64

FEATURE_BITS = 22

# Prefix lengths in bytes. Prefix features let inflections and compounds share weights.
_PREFIXES = (4, 5, 7)

_L2_PENALTY = 0.1
_TRAINING_STEPS = 60
_MAX_LOGIT = 30.0


def extract_token_features(tokens: TokenizedTexts) -> np.ndarray:
    """Return hashed features for each token and its prefixes, with one column per token."""
    first_bytes = tokens.lanes(tokens.starts, tokens.lengths)
    prefixes = (mix64(first_bytes << 64 - 8 * length | length) for length in _PREFIXES)
    return np.array(
        [hashes >> 64 - FEATURE_BITS for hashes in (tokens.hashes(), *prefixes)], "i4"
    )


@dataclass(frozen=True)
class Marginals:
    """Per-token marginal probabilities.

    ``marked`` is the probability that a token is positive, and ``continued`` the probability that
    both it and the previous token are.
    """

    marked: np.ndarray
    continued: np.ndarray


def forward_backward(
    logits: np.ndarray, coupling: float, is_first: np.ndarray
) -> Marginals:
    """Compute exact marginals for all sequences. Messages are the odds of the positive tag."""
    odds = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT), dtype=float)
    transition_factor = np.exp(coupling)
    has_prev = ~is_first
    forward = _forward_pass(odds, transition_factor, has_prev)
    backward = _forward_pass(
        odds[::-1], transition_factor, np.roll(has_prev, -1)[::-1]
    )[::-1]
    message_product = forward * backward
    prev_forward = np.roll(forward, 1) * has_prev
    pair_weight = transition_factor * prev_forward * backward
    return Marginals(
        marked=message_product / (odds + message_product),
        continued=pair_weight / (1 + prev_forward + backward + pair_weight),
    )


def _forward_pass(
    odds: np.ndarray, transition_factor: float, has_prev: np.ndarray
) -> np.ndarray:
    return _solve_recurrence(
        transition_factor * odds * has_prev, odds, has_prev.astype(float)
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)`` from ``x[0] = b[0]``.

    Two consecutive steps compose into one of the same form. Recursively solving the odd positions
    first takes a logarithmic number of array operations instead of a Python loop over the tokens.
    """
    x = b.copy()
    if len(b) > 1:
        a0 = a[:-1:2]
        b0 = b[:-1:2]
        c0 = c[:-1:2]
        a1 = a[1::2]
        b1 = b[1::2]
        c1 = c[1::2]
        scale = 1 / (c1 * b0 + 1)
        x[1::2] = _solve_recurrence(
            (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
        )
        x_prev = x[1:-1:2]
        x[2::2] = (a[2::2] * x_prev + b[2::2]) / (c[2::2] * x_prev + 1)
    return x


def sequence_start_mask(lengths: np.ndarray) -> np.ndarray:
    """Build the ``is_first`` mask for concatenated sequences of the given lengths."""
    is_first = np.zeros(lengths.sum(), bool)
    is_first[(lengths.cumsum() - lengths)[lengths > 0]] = True
    return is_first


@dataclass(frozen=True)
class Tagger:
    """A binary CRF tagger with sparse weights. Features not seen in training have zero weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        is_first: np.ndarray,
        sample_weight: np.ndarray,
    ) -> "Tagger":
        """Maximise the L2-regularised likelihood with Rprop (Riedmiller and Braun, 1993).

        ``sample_weight`` holds, for each token, the weight of its sequence.
        """
        if not tags.any():
            return cls(np.empty(0, int), np.empty(0), -_MAX_LOGIT, 0.0)
        unique_features, feature_indices = np.unique(features, return_inverse=True)
        positive_pairs = tags & np.roll(tags, 1) & ~is_first
        parameters = np.zeros(len(unique_features) + 2)
        parameters[-2] = np.log(np.average(tags, weights=sample_weight))
        step_sizes = np.full(len(parameters), 0.1)
        prev_gradient = np.zeros(len(parameters))
        for _ in range(_TRAINING_STEPS):
            logits = parameters[feature_indices].sum(axis=0) + parameters[-2]
            expected = forward_backward(logits, parameters[-1], is_first)
            errors = sample_weight * (expected.marked - tags)
            gradient = sum(
                np.bincount(row, errors, len(parameters)) for row in feature_indices
            )
            gradient += _L2_PENALTY * parameters
            gradient[-2:] += errors.sum(), sample_weight @ (
                expected.continued - positive_pairs
            )
            sign_agreement = gradient * prev_gradient
            step_sizes *= np.select(
                [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0
            )
            prev_gradient = np.where(sign_agreement < 0, 0, gradient)
            parameters -= np.sign(prev_gradient) * np.minimum(
                step_sizes, 1, out=step_sizes
            )
        return cls(
            unique_features, parameters[:-2].astype(np.float32), *parameters[-2:]
        )

    def marginals(self, tokens: TokenizedTexts) -> Marginals:
        logits = self._table[extract_token_features(tokens)].sum(axis=0) + self.bias
        return forward_backward(
            logits, self.coupling, sequence_start_mask(tokens.counts)
        )

    @cached_property
    def _table(self) -> np.ndarray:
        dense_weights = np.zeros(1 << FEATURE_BITS, np.float32)
        dense_weights[self.features] = self.weights
        return dense_weights
