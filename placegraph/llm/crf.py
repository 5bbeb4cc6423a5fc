"""A binary linear-chain conditional random field (CRF) over hashed features.

A label sequence `y` has the weight `exp(sum(emission[t] * y[t]) + coupling * sum(y[t - 1] *
y[t]))`; with two labels, any transition matrix reduces to this single coupling term.
Sequences are concatenated, and `linked[t]` is true if tokens `t - 1` and `t` share a sequence.
"""

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_LOG_ODDS = 30.0
_NEGLIGIBLE_WEIGHT = 0.01
_LBFGS_HISTORY_SIZE = 8


class ChainModel(NamedTuple):
    features: np.ndarray  # 64-bit hashes of the features that have a weight
    weights: np.ndarray
    bias: float
    coupling: float

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission log odds. `features` has one column per token."""
        indices = pc.index_in(features.ravel(), value_set=pa.array(self.features))
        weights = np.append(self.weights, 0).take(indices.fill_null(-1).to_numpy())
        return weights.reshape(features.shape).sum(axis=0) + self.bias


NULL_MODEL = ChainModel(np.zeros(0, np.uint64), np.zeros(0), -_MAX_LOG_ODDS, 0.0)


class Posterior(NamedTuple):
    marginals: np.ndarray  # Probability that each token has the positive label
    tagged_pairs: (
        float  # Expected number of adjacent token pairs that are both positive
    )
    log_partition: float


def forward_backward(
    emissions: np.ndarray, linked: np.ndarray, coupling: float
) -> Posterior:
    """Run exact forward-backward inference over sequences of any length."""
    odds = np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS), dtype=float)
    transitions = np.where(
        linked, math.exp(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)), 1.0
    )
    forward = _filtered_odds(odds, transitions)
    backward = _filtered_odds(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    joint = forward * backward
    pair_weights = forward[:-1] * transitions[1:] * backward[1:]
    pair_probs = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return Posterior(
        joint / (joint + odds), pair_probs[linked[1:]].sum(), np.log1p(forward).sum()
    )


def _filtered_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Solve the recurrence `a[t] = odds[t] * (1 + transitions[t] * a[t - 1]) / (1 + a[t - 1])`.

    Each step is a linear fractional map `(p * a + q) / (r * a + 1)`, as is any composition of
    steps. This allows a blocked scan, vectorised across blocks: compose each block's maps, use
    them to find each block's initial value, then evaluate the recurrence within the blocks.
    """
    block_size = math.isqrt(len(odds) // 32) + 1
    odds_by_step, transitions_by_step = (
        np.concatenate([values, np.ones(-len(values) % block_size)])
        .reshape(-1, block_size)
        .T.copy()
        for values in (odds, transitions)
    )
    steps = list(zip(odds_by_step, transitions_by_step, strict=True))
    p = 1.0
    q = 0.0
    r = np.zeros(odds_by_step.shape[1])
    for emit, trans in steps:
        scale = 1 / (q + 1)
        p, q, r = (
            emit * (trans * p + r) * scale,
            emit * (trans * q + 1) * scale,
            (p + r) * scale,
        )

    initial_odds = [0.0]
    for block_p, block_q, block_r in zip(
        p.tolist(), q.tolist(), r.tolist(), strict=True
    ):
        initial_odds.append(
            (block_p * initial_odds[-1] + block_q) / (block_r * initial_odds[-1] + 1)
        )
    value = np.array(initial_odds[:-1])
    result = np.empty_like(odds_by_step)
    for step, (emit, trans) in enumerate(steps):
        value = result[step] = emit * (1 + trans * value) / (1 + value)
    return result.T.ravel()[: len(odds)]


def fit(
    features: np.ndarray,
    linked: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 0.05,
    max_iter: int = 60,
) -> ChainModel:
    """Fit the CRF by maximising the L2-regularised conditional log-likelihood of `labels`.

    `features` has one row per template and one column per token. If there are no positive labels,
    the returned model predicts none.
    """
    if not labels.any():
        return NULL_MODEL
    vocabulary, feature_ids = np.unique(features, return_inverse=True)
    tagged_pairs = np.count_nonzero(labels[1:] & labels[:-1] & linked[1:])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, coupling) = params[:-2], params[-2:]
        emissions = sum(weights[ids] for ids in feature_ids) + bias
        posterior = forward_backward(emissions, linked, coupling)
        errors = posterior.marginals - labels
        weight_gradient = sum(
            np.bincount(ids, errors, len(vocabulary)) for ids in feature_ids
        )
        gradient = np.append(
            weight_gradient, [errors.sum(), posterior.tagged_pairs - tagged_pairs]
        )
        score = np.minimum(emissions[labels], _MAX_LOG_ODDS).sum()
        score += min(coupling, _MAX_LOG_ODDS) * tagged_pairs
        loss = posterior.log_partition - score + l2_penalty / 2 * params @ params
        return loss, gradient + l2_penalty * params

    initial_params = np.append(
        np.zeros(len(vocabulary)), [math.log(labels.mean()), 0.0]
    )
    solution = _minimise(loss_and_gradient, initial_params, max_iter)
    keep_mask = np.abs(solution[:-2]) >= _NEGLIGIBLE_WEIGHT
    return ChainModel(
        vocabulary[keep_mask], solution[:-2][keep_mask], *solution[-2:].tolist()
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search.

    In the standard notation, `s` is the parameter step and `y` is the change in gradient.
    """
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / max(np.linalg.norm(gradient), 1.0)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        direction = direction * scale
        for s, y in history:
            direction = direction + (alphas.pop() - y @ direction / (s @ y)) * s

        for step_size in 0.5 ** np.arange(20):
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss < loss + 1e-4 * step_size * (gradient @ direction):
                break
        s = step_size * direction
        y = new_gradient - gradient
        if new_loss >= loss or s @ y <= 0:
            break
        history.append((s, y))
        params = params + s
        loss = new_loss
        gradient = new_gradient
        scale = s @ y / (y @ y)
    return params
