"""A tree-structured conditional random field (CRF) with binary node labels.

Unary potentials are linear in the node features. Each parent-child edge adds a pairwise potential,
looked up by the child's kind. On a tree, one upward and one downward pass of sum-product belief
propagation give exact marginals. Trees are processed in batches, one depth level at a time.
"""

from dataclasses import dataclass

import numpy as np

from rucklens.llm.dom import KIND_IDS, DomTrees


@dataclass(frozen=True)
class TreeField:
    """CRF log-potentials: ``weights`` for label 1 and ``couplings[kind, parent label, label]``."""

    weights: np.ndarray
    couplings: np.ndarray

    @classmethod
    def fit(
        cls,
        trees: DomTrees,
        features: np.ndarray,
        labels: np.ndarray,
        steps: int = 150,
        learning_rate: float = 0.15,
        l2_penalty: float = 1.0,
    ) -> "TreeField":
        """Maximise the log-likelihood with an L2 penalty (Gaussian prior), using Adam.

        The log-likelihood gradient is the observed feature counts minus their expected values
        under the model's marginals.
        """
        n_weights = features.shape[1]
        has_parent = trees.parent >= 0
        kind_one_hot = (
            trees.kind[has_parent] == np.arange(len(KIND_IDS))[:, None]
        ).astype(float)
        observed_pairs = np.eye(4)[
            2 * labels[trees.parent[has_parent]] + labels[has_parent]
        ]
        parameters, first_moment, second_moment = np.zeros(
            (3, n_weights + 4 * len(KIND_IDS))
        )
        model = cls(parameters[:n_weights], parameters[n_weights:].reshape(-1, 2, 2))
        for step in range(1, steps + 1):
            pair_probs = model.pair_marginals(trees, features)
            node_grad = (labels - pair_probs[:, :, 1].sum(axis=1)) @ features
            edge_grad = kind_one_hot @ (
                observed_pairs - pair_probs[has_parent].reshape(-1, 4)
            )
            gradient = (
                np.concatenate([node_grad, edge_grad.ravel()]) - l2_penalty * parameters
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8
            parameters += learning_rate * first_moment / (1 - 0.9**step) / scale
        return model

    def marginals(self, trees: DomTrees, features: np.ndarray) -> np.ndarray:
        """Return each node's marginal probability of label 1."""
        return self.pair_marginals(trees, features)[:, :, 1].sum(axis=1)

    def pair_marginals(self, trees: DomTrees, features: np.ndarray) -> np.ndarray:
        """Return marginals indexed by ``[node, parent label, label]``. Roots use parent label 0."""
        by_depth = np.argsort(trees.depth, kind="stable")
        roots, *levels = np.split(by_depth, np.cumsum(np.bincount(trees.depth))[:-1])
        edges = self.couplings[trees.kind]
        edges[roots] = 0

        # With binary labels, each message reduces to a scalar: the log-odds of label 1.
        logits = features @ self.weights
        for nodes in reversed(levels):
            messages = np.logaddexp(
                edges[nodes, :, 0], edges[nodes, :, 1] + logits[nodes, None]
            )
            np.add.at(logits, trees.parent[nodes], messages[:, 1] - messages[:, 0])

        cond_probs = 0.5 + 0.5 * np.tanh(
            (edges[:, :, 1] - edges[:, :, 0] + logits[:, None]) / 2
        )
        parent_probs = np.tile([1.0, 0.0], (len(logits), 1))
        for nodes in levels:
            parents = trees.parent[nodes]
            belief = (parent_probs[parents] * cond_probs[parents]).sum(axis=1)
            parent_probs[nodes] = np.column_stack([1 - belief, belief])
        return np.stack(
            [parent_probs * (1 - cond_probs), parent_probs * cond_probs], axis=2
        )
