"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001).

The score of a label sequence is the sum of the emission scores of its positive tokens, plus a transition weight
(``bond``) for each pair of adjacent positive tokens. A token's emission score is a bias plus the weights of its hashed
features. Multiple sequences are concatenated and processed as one batch.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

NUM_FEATURE_BUCKETS = 1 << 22
# Scores are clipped to this magnitude. Probabilities are already saturated, and larger values risk overflow in exp.
MAX_SCORE = 40.0
# L-BFGS history size, and the relative loss improvement below which optimization stops.
HISTORY, TOLERANCE = 8, 1e-4


@dataclass(frozen=True)
class CrfTagger:
    """A fitted CRF, holding the ``weights`` of the feature buckets (``slots``) seen in training."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    bond: float

    def marginals(self, features: np.ndarray, has_previous: np.ndarray) -> np.ndarray:
        """Return each token's positive-label probability. ``features`` has one column of bucket indices per token."""
        dense_weights = np.zeros(NUM_FEATURE_BUCKETS, np.float32)
        dense_weights[self.slots] = self.weights
        return forward_backward(
            dense_weights[features].sum(axis=0, dtype=float) + self.bias,
            self.bond * has_previous,
        )[0]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the token marginals, the pairwise marginals and the log partition function.

    A pairwise marginal is the probability that a token and its predecessor are both positive. ``transitions[i]`` is the
    transition weight between tokens ``i - 1`` and ``i``, and is 0 at the start of a sequence.
    """
    if not len(scores):
        return scores, scores, 0.0
    odds = np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE))
    transition_factors = np.exp(np.clip(transitions, -MAX_SCORE, MAX_SCORE))
    forward = _pass_messages(odds, transition_factors)
    backward = _pass_messages(odds[::-1], np.roll(transition_factors, -1)[::-1])[::-1]
    marginals = 1 / (1 + odds / (forward * backward))
    previous_odds = np.append(0.0, forward[:-1]) * transition_factors
    return (
        marginals,
        marginals * previous_odds / (1 + previous_odds),
        float(np.log1p(forward).sum()),
    )


def fit_tagger(
    features: np.ndarray,
    has_previous: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 0.1,
) -> CrfTagger:
    """Fit a CRF to ``labels`` by maximum likelihood, with L2 regularization on all parameters."""
    buckets = np.flatnonzero(np.bincount(features.ravel(), minlength=1))
    feature_indices = [np.searchsorted(buckets, row) for row in features]
    n_positive_pairs = np.sum(labels & np.roll(labels, 1) & has_previous)
    # Preconditioning: a smaller scale for frequent features makes the optimizer converge in far fewer iterations.
    feature_counts = sum(
        np.bincount(idx, minlength=len(buckets)) for idx in feature_indices
    )
    scales = 1 / np.sqrt(
        1 + np.append(feature_counts, [len(labels), labels.sum()]) / 100
    )

    def compute_loss_and_grad(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        params = scaled_params * scales
        scores = np.clip(
            sum(params[idx] for idx in feature_indices) + params[-2],
            -MAX_SCORE,
            MAX_SCORE,
        )
        marginals, pair_marginals, log_partition = forward_backward(
            scores, params[-1] * has_previous
        )
        errors = marginals - labels
        grad = sum(np.bincount(idx, errors, len(buckets)) for idx in feature_indices)
        grad = (
            np.append(
                grad,
                [errors.sum(), pair_marginals[has_previous].sum() - n_positive_pairs],
            )
            + l2_penalty * params
        )
        neg_log_likelihood = (
            log_partition - scores[labels].sum() - params[-1] * n_positive_pairs
        )
        return neg_log_likelihood + l2_penalty / 2 * _dot(params, params), grad * scales

    best_params = minimize(compute_loss_and_grad, np.zeros(len(scales))) * scales
    return CrfTagger(
        buckets.astype(np.int32),
        best_params[:-2].astype(np.float32),
        float(best_params[-2]),
        float(best_params[-1]),
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a convex function with L-BFGS. ``objective`` returns the function's value and gradient."""
    loss, grad = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while grad.any():
        step = -_apply_inverse_hessian(grad, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(grad, step):
            step = step / 2
        converged = loss - trial[0] <= TOLERANCE * abs(loss)
        history = [*history[1 - HISTORY :], (step, trial[1] - grad)]
        params, (loss, grad) = params + step, trial
        if converged:
            break
    return params


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads stall under load and sum in a nondeterministic order."""
    return (a * b).sum()


def _apply_inverse_hessian(
    grad: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return grad / np.sqrt(_dot(grad, grad))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, grad) / _dot(step, grad_diff))
        grad = grad - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    grad = grad * _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        grad = grad + (alpha - _dot(grad_diff, grad) / _dot(step, grad_diff)) * step
    return grad


def _pass_messages(odds: np.ndarray, transition_factors: np.ndarray) -> np.ndarray:
    """Return the forward messages: each token's odds of being positive, given the tokens up to and including it."""
    return _solve_recurrence(odds * transition_factors, odds, np.ones(len(odds)))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[i] = (a[i] * x[i-1] + b[i]) / (c[i] * x[i-1] + 1)`` starting from 0, without a per-token loop.

    Two consecutive steps compose into one step of the same form. The odd-indexed values are therefore solved
    recursively as a sequence of half the length, and the even-indexed values are derived from them.
    """
    values = b.copy()
    if len(values) > 1:
        (a1, b1, c1), (a2, b2, c2) = (
            [coeffs[start::2][: len(b) // 2] for coeffs in (a, b, c)]
            for start in (0, 1)
        )
        scale = c2 * b1 + 1
        values[1::2] = _solve_recurrence(
            (a2 * a1 + b2 * c1) / scale, (a2 * b1 + b2) / scale, (c2 * a1 + c1) / scale
        )
        values[2::2] = (a[2::2] * values[1:-1:2] + b[2::2]) / (
            c[2::2] * values[1:-1:2] + 1
        )
    return values
