"""A linear-chain conditional random field (CRF) with two tags: inside and outside a span.

A tag sequence's score is the sum of its inside tokens' emissions, plus the transition weight
``cohesion`` for each adjacent pair of inside tokens. With two tags and chains that start and end
outside, this one weight can represent any transition matrix. Chains are concatenated into one
array and processed as a batch.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tickboard.llm.arrays import parts

_MAX_EMISSION = 40.0
_TOKENS_PER_BATCH = 32 * 1024
_SHORT_CHAIN_LENGTH = 128


class Marginals(NamedTuple):
    """Probabilities that each token is inside a span, and that both it and its predecessor are."""

    inside: np.ndarray
    continues: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters. A token's emission is ``bias`` plus its hashed features' ``weights``."""

    weights: np.ndarray
    bias: float
    cohesion: float

    def marginals(self, features: np.ndarray, has_prev: np.ndarray) -> Marginals:
        """Compute marginals from one feature column per token; ``has_prev`` is false at chain starts."""
        emissions = self.bias + self.weights[features].sum(axis=0, dtype=float)
        return forward_backward(emissions, self.cohesion, has_prev)


def forward_backward(
    emissions: np.ndarray, cohesion: float, has_prev: np.ndarray
) -> Marginals:
    """Compute exact marginals. With two tags, a message reduces to the odds of the inside tag."""
    odds = np.exp(np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION))
    transition = np.where(
        has_prev, np.exp(np.clip(cohesion, -_MAX_EMISSION, _MAX_EMISSION)), 1.0
    )
    ones = np.ones(len(odds))
    forward = _scan_messages(odds * transition, odds, ones, ones)
    backward = _scan_messages(
        (odds * np.roll(transition, -1))[::-1], odds[::-1], ones, ones
    )[::-1]
    posterior = forward * backward / odds
    from_inside = np.roll(forward, 1) * transition * has_prev
    p_inside = posterior / (1 + posterior)
    return Marginals(
        p_inside, p_inside * from_inside / (1 + from_inside), np.log1p(forward).sum()
    )


def fit_chain(
    features: np.ndarray,
    word_indices: np.ndarray,
    has_prev: np.ndarray,
    is_inside: np.ndarray,
    n_weights: int,
    l2_penalty: float = 0.3,
) -> ChainModel:
    """Fit a CRF by maximising the L2-penalised likelihood of the ``is_inside`` labels.

    ``features`` has one column per distinct word; ``word_indices`` maps each token to its column.
    """
    active_features, features = np.unique(features, return_inverse=True)
    inside_counts = np.bincount(word_indices, is_inside)
    n_inside_pairs = np.sum(is_inside & np.roll(is_inside, 1) & has_prev)
    chain_offsets = np.append(np.flatnonzero(~has_prev), len(has_prev))
    groups = parts(np.diff(chain_offsets), _TOKENS_PER_BATCH)
    batches = [
        slice(chain_offsets[group.start], chain_offsets[group.stop]) for group in groups
    ]
    p_inside = np.empty(len(word_indices))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias = params[0]
        cohesion = params[1]
        weights = params[2:]
        emissions = np.clip(
            bias + weights[features].sum(axis=0), -_MAX_EMISSION, _MAX_EMISSION
        )
        loss = -_dot(emissions, inside_counts) - cohesion * n_inside_pairs
        cohesion_grad = -n_inside_pairs
        for batch in batches:
            marginals = forward_backward(
                emissions[word_indices[batch]], cohesion, has_prev[batch]
            )
            loss += marginals.log_partition
            cohesion_grad += marginals.continues.sum()
            p_inside[batch] = marginals.inside
        emission_grad = np.bincount(word_indices, p_inside) - inside_counts
        weight_grad = sum(
            np.bincount(row, emission_grad, len(weights)) for row in features
        )
        return loss, np.concatenate([[emission_grad.sum(), cohesion_grad], weight_grad])

    initial_params = np.zeros(len(active_features) + 2)
    initial_params[0] = np.log((is_inside.sum() + 0.5) / ((~is_inside).sum() + 1))
    penalties = np.append(0.0, np.full(len(active_features) + 1, l2_penalty))
    fitted_params = minimise(loss_and_gradient, initial_params, penalties)
    weights = np.zeros(n_weights, np.float32)
    weights[active_features] = fitted_params[2:]
    return ChainModel(weights, fitted_params[0], fitted_params[1])


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    penalties: np.ndarray,
    max_steps: int = 30,
) -> np.ndarray:
    """Minimise a convex loss plus L2 ``penalties`` using L-BFGS with backtracking line search.

    ``loss_fn`` returns the loss and its gradient.
    """

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_fn(x)
        return loss + np.sum(penalties * x**2) / 2, gradient + penalties * x

    (loss, gradient), history = objective(params), deque(maxlen=6)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ) + 1e-9:
            step /= 2
        params = params + step
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        loss, gradient = trial
        if improvement < 1e-4 * max(loss, 1) or _dot(step, grad_diff) <= 0:
            break
        history.append((step, grad_diff))
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.abs(gradient).max(), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    direction *= _dot(*history[-1]) / _dot(history[-1][1], history[-1][1])
    for step, grad_diff in history:
        direction += step * (
            alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)
        )
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose rounding depends on the thread count."""
    return np.einsum("i,i", left, right)


def _scan_messages(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Compute ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + d[t])``, starting from zero.

    Two steps compose into one of the same form, so the arrays are halved recursively until a plain
    loop is cheap. Rescaling the composed steps prevents overflow and underflow at any length.
    """
    if len(a) <= _SHORT_CHAIN_LENGTH:
        x = [0.0]
        for at, bt, ct, dt in zip(a.tolist(), b.tolist(), c.tolist(), d.tolist()):
            x.append((at * x[-1] + bt) / (ct * x[-1] + dt))
        return np.array(x[1:])
    a0, b0, c0, d0 = (coeff[: len(a) - 1 : 2] for coeff in (a, b, c, d))
    a1, b1, c1, d1 = (coeff[1::2] for coeff in (a, b, c, d))
    composed = [
        a1 * a0 + b1 * c0,
        a1 * b0 + b1 * d0,
        c1 * a0 + d1 * c0,
        c1 * b0 + d1 * d0,
    ]
    scale = 1 / (composed[0] + composed[3])
    x = np.zeros(len(a) + 1)
    x[2::2] = _scan_messages(*(coeff * scale for coeff in composed))
    x_prev = x[:-1:2]
    x[1::2] = (a[::2] * x_prev + b[::2]) / (c[::2] * x_prev + d[::2])
    return x[1:]
