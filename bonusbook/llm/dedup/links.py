"""In-memory connected components for the small edge list produced by a single task."""

import numpy as np

from bonusbook.llm.common.tasks import Columns


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, treating edges as undirected."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        endpoint_labels = labels[src], labels[dst]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Return a spanning forest linking each ``node`` to its component's smallest node, ``other``."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[
        label_components(len(nodes), indices[: len(src)], indices[len(src) :])
    ]
    return {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
