"""Logistic regression and clustering over a bounded sample of sparse rows."""

from collections import deque
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from loantide.llm.arrays import segment_sum

_MAX_STEPS = 60
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format. ``rows`` must be sorted in ascending order."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return segment_sum(vector.take(self.columns) * self.values, self._offsets)

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        weighted = row_weights.repeat(np.diff(self._offsets)) * self.values
        return np.bincount(self.columns, weighted, self.shape[1]).astype(float)

    def with_values(self, values: np.ndarray) -> "SparseRows":
        return SparseRows(self.rows, self.columns, values, self.shape)

    @cached_property
    def _offsets(self) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(self.shape[0] + 1))


def logits(sparse: SparseRows, dense: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sparse.times(weights[: sparse.shape[1]]) + dense @ weights[sparse.shape[1] :]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_logistic(
    sparse: SparseRows,
    dense: np.ndarray,
    labels: np.ndarray,
    row_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit logistic regression with an L2 ``penalty`` using L-BFGS. Return the weights, sparse features first."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = logits(sparse, dense, weights)
        errors = row_weights * (sigmoid(scores) - labels)
        loss = (
            np.sum(row_weights * (np.logaddexp(0, scores) - labels * scores))
            + penalty * (weights @ weights) / 2
        )
        return (
            loss,
            np.concatenate([sparse.weighted_sum(errors), errors @ dense])
            + penalty * weights,
        )

    weights = np.zeros(sparse.shape[1] + dense.shape[1])
    loss, gradient = loss_and_gradient(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = -_inverse_hessian_times(gradient, history)
        if -(gradient @ step) <= 1e-5 * (1 + loss):
            break
        while (trial := loss_and_gradient(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to ``gradient``, using recent steps and their gradient differences."""
    if not history:
        return gradient / (1 + np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction


def cluster_rows(
    sparse: SparseRows, row_mask: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run spherical k-means on the rows in ``row_mask`` and return a boolean row-by-cluster membership matrix.

    Each centroid is initialized to the most representative row among those dissimilar to earlier centroids.
    """
    similarity = np.zeros((sparse.shape[0], num_clusters))

    def update_centroid(cluster: int, members: np.ndarray) -> None:
        centroid = sparse.weighted_sum(members)
        similarity[:, cluster] = sparse.times(
            centroid / (np.linalg.norm(centroid) or 1)
        )

    def assign_clusters() -> np.ndarray:
        return row_mask[:, None] & (
            similarity.argmax(axis=1)[:, None] == np.arange(num_clusters)
        )

    for cluster in range(num_clusters):
        distance_weights = row_mask * (1 - similarity.max(axis=1)) ** 8
        seed_scores = distance_weights * sparse.times(
            sparse.weighted_sum(distance_weights)
        )
        update_centroid(cluster, row_mask & (seed_scores == seed_scores.max(initial=0)))
    for _ in range(_MAX_STEPS):
        prev_assignments = assign_clusters()
        for cluster, members in enumerate(prev_assignments.T):
            update_centroid(cluster, members)
        if np.array_equal(prev_assignments, assign_clusters()):
            break
    return assign_clusters()
