"""A tree-structured conditional random field (CRF) that labels each node as boilerplate (0) or content (1).

Each node has a log-linear potential over the pair (parent state, node state), computed from the node's features.
Roots have a virtual parent labelled boilerplate. Message passing is batched across all trees, one depth at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with one column of ``weights`` per state pair (0, 1), (1, 0) and (1, 1); (0, 0) has potential 1."""

    weights: np.ndarray

    def log_potentials(self, features: np.ndarray) -> np.ndarray:
        """Return the log potentials, indexed by node, parent state and node state."""
        return (
            np.pad(features @ self.weights.astype(features.dtype), ((0, 0), (1, 0)))
            .reshape(-1, 2, 2)
            .astype(float)
        )

    def content_marginals(
        self, features: np.ndarray, parent: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability that each node is content, given its whole tree."""
        return sum_product(
            self.log_potentials(features), parent, group_nodes_by_depth(depth)
        )[0][:, :, 1].sum(axis=1)


def group_nodes_by_depth(depth: np.ndarray) -> list[np.ndarray]:
    """Return the node indices at each depth, starting with the roots."""
    return np.split(
        np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
    )


def sum_product(
    log_potentials: np.ndarray, parent: np.ndarray, levels: list[np.ndarray]
) -> tuple[np.ndarray, float]:
    """Return each node's exact joint distribution over (parent state, node state), and the log partition function.

    Both working arrays have an extra last row for node -1, the virtual parent of the roots.
    """
    child_messages = np.zeros((len(parent) + 1, 2))
    conditionals = np.empty_like(log_potentials)
    for nodes in reversed(levels):
        belief = log_potentials[nodes] + child_messages[nodes, None, :]
        message = np.logaddexp(belief[:, :, 0], belief[:, :, 1])
        conditionals[nodes] = np.exp(belief - message[:, :, None])
        for state in (0, 1):
            np.add.at(child_messages[:, state], parent[nodes], message[:, state])

    marginals = np.zeros((len(parent) + 1, 2))
    joint = np.empty_like(log_potentials)
    marginals[-1, 0] = 1
    for nodes in levels:
        joint[nodes] = pair_probs = (
            marginals[parent[nodes], :, None] * conditionals[nodes]
        )
        marginals[nodes] = pair_probs[:, 0] + pair_probs[:, 1]
    return joint, child_messages[-1, 0]


def fit_tree_model(
    features: np.ndarray,
    parent: np.ndarray,
    depth: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    max_iter: int,
) -> TreeModel:
    """Fit the model by maximising the log-likelihood of ``labels`` minus ``l2_penalty * ||weights||^2 / 2``."""
    levels = group_nodes_by_depth(depth)
    observed = np.eye(4)[2 * np.append(labels, 0)[parent] + labels]

    def compute_loss_and_gradient(flat_weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_potentials = TreeModel(flat_weights.reshape(-1, 3)).log_potentials(features)
        joint, log_partition = sum_product(log_potentials, parent, levels)
        residuals = (joint.reshape(-1, 4) - observed)[:, 1:].astype(features.dtype)
        loss = (
            log_partition
            - np.vdot(log_potentials, observed)
            + l2_penalty * flat_weights @ flat_weights / 2
        )
        return loss, (features.T @ residuals).ravel() + l2_penalty * flat_weights

    return TreeModel(
        _minimise_lbfgs(
            compute_loss_and_gradient, np.zeros(features.shape[1] * 3), max_iter
        ).reshape(-1, 3)
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
    history_size: int = 30,
) -> np.ndarray:
    """Minimise ``objective`` starting from ``x``, using limited-memory BFGS with a backtracking line search."""
    (loss, gradient), history = objective(x), []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (np.ones(1), np.ones(1) + np.linalg.norm(gradient))
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(x + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if direction @ (trial[1] - gradient) <= 1e-12:
            break
        history = [*history[1 - history_size :], (direction, trial[1] - gradient)]
        x, (loss, gradient) = x + direction, trial
    return x
