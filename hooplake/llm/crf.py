"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated and processed as a batch, one timestep at a time. Sequence `i` occupies
rows `bounds[i]:bounds[i + 1]` of the feature matrix.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from hooplake.llm.arrays import counts_to_bounds, ragged_range

_LBFGS_HISTORY_SIZE = 10
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF with emission score `features @ weights` for label 1 and score `transitions[a, b]` from a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring labels for each sequence. Ties resolve to label 0."""
        best_scores = self._emissions(features)
        backpointers = np.zeros(best_scores.shape, np.int8)
        timesteps = _rows_by_timestep(bounds)
        for rows in timesteps:
            path_scores = best_scores[rows - 1, :, None] + self.transitions
            backpointers[rows] = path_scores[:, 1] > path_scores[:, 0]
            best_scores[rows] += np.maximum(path_scores[:, 0], path_scores[:, 1])
        labels = (best_scores[:, 1] > best_scores[:, 0]).astype(np.int8)
        for rows in reversed(timesteps):
            labels[rows - 1] = backpointers[rows, labels[rows]]
        return labels

    def loss(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of `labels` and its gradient (weights first, then transitions)."""
        emissions = self._emissions(features)
        timesteps = _rows_by_timestep(bounds)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for rows in timesteps:
            path_scores = forward[rows - 1, :, None] + self.transitions
            forward[rows] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for rows in reversed(timesteps):
            path_scores = (
                self.transitions + (emissions[rows] + backward[rows])[:, None, :]
            )
            backward[rows - 1] = np.logaddexp(path_scores[..., 0], path_scores[..., 1])
        marginal_scores = forward + backward
        log_z = np.logaddexp(marginal_scores[:, 0], marginal_scores[:, 1])

        transition_rows = np.concatenate([np.zeros(0, np.int64), *timesteps])
        suffix_scores = (emissions + backward - log_z[:, None])[
            transition_rows, None, :
        ]
        expected_counts = (
            np.exp(
                forward[transition_rows - 1, :, None] + self.transitions + suffix_scores
            )
            .sum(axis=0)
            .ravel()
        )
        observed_counts = np.bincount(
            2 * labels[transition_rows - 1] + labels[transition_rows], minlength=4
        )
        score = emissions[:, 1] @ labels + self.transitions.ravel() @ observed_counts
        gradient = np.concatenate(
            [
                (np.exp(marginal_scores[:, 1] - log_z) - labels) @ features,
                expected_counts - observed_counts,
            ]
        )
        return log_z.sum() - log_z[transition_rows].sum() - score, gradient

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.zeros(len(features)), features @ self.weights])


def fit_crf(
    features: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF with L2 regularization (a Gaussian prior). With no training examples, all weights are 0."""

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(params).loss(features, bounds, labels)
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    return build_model(_minimize_lbfgs(objective, np.zeros(features.shape[1] + 4)))


def _rows_by_timestep(bounds: np.ndarray) -> list[np.ndarray]:
    """Group row indices by position within their sequence, skipping the first position."""
    positions = ragged_range(np.diff(bounds))
    return np.split(
        np.argsort(positions, kind="stable"),
        counts_to_bounds(np.bincount(positions))[1:-1],
    )[1:]


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction *= (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / max(np.linalg.norm(gradient), 1)
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        if gradient @ direction <= 1e-6 * max(loss, 1):
            break
        while (trial := objective(params - direction))[0] > loss - 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (-direction, trial[1] - gradient),
        ]
        params, (loss, gradient) = params - direction, trial
    return params
