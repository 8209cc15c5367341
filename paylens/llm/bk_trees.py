"""BK-trees over 64-bit fingerprints: a node's children are keyed by their Hamming distance to it.

Construction and search are vectorised across many trees, one level at a time. Each tree is stored as an array of
distinct fingerprints, root first, and an array of parent indices.
"""

from collections.abc import Iterator

import numpy as np

from paylens.llm.batches import lengths_to_offsets, concat_ranges

NUM_DISTANCES = 65
VISITS_AT_ONCE = 1 << 17


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def grow(nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build trees of the given ``sizes`` and return each node's parent index within its tree, or -1 for a root."""
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    is_root = roots == np.arange(len(nodes))
    parents = roots.copy()
    pending = np.flatnonzero(~is_root)
    while len(pending):
        edge_keys = parents[pending] * NUM_DISTANCES + hamming_distance(
            nodes[pending], nodes[parents[pending]]
        )
        _, first_idx, inverse_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_idx][inverse_idx]
        pending, children = pending[children != pending], children[children != pending]
        parents[pending] = children
    return np.where(is_root, -1, parents - roots)


def search(
    nodes: np.ndarray,
    parents: np.ndarray,
    sizes: np.ndarray,
    queries: np.ndarray,
    tree_idx: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query, node) indices for all nodes within ``radius`` of a query in its target tree.

    At distance d from a node, a query follows only the edges keyed d - radius to d + radius. By the triangle
    inequality, no other subtree can contain a match.
    """
    roots = lengths_to_offsets(sizes)[:-1]
    children = np.flatnonzero(parents >= 0)
    parent_idx = (parents + np.repeat(roots, sizes))[children]
    edge_keys = parent_idx * NUM_DISTANCES + hamming_distance(
        nodes[children], nodes[parent_idx]
    )
    order = np.argsort(edge_keys)
    edge_keys = edge_keys[order]
    children = children[order]

    stack = [(np.arange(len(queries)), roots[tree_idx])]
    while stack:
        query_idx, node_idx = stack.pop()
        if len(query_idx) > VISITS_AT_ONCE:
            stack.append((query_idx[VISITS_AT_ONCE:], node_idx[VISITS_AT_ONCE:]))
            query_idx = query_idx[:VISITS_AT_ONCE]
            node_idx = node_idx[:VISITS_AT_ONCE]
        distance = hamming_distance(queries[query_idx], nodes[node_idx])
        yield query_idx[distance <= radius], node_idx[distance <= radius]
        low = np.searchsorted(
            edge_keys, node_idx * NUM_DISTANCES + np.maximum(distance - radius, 0)
        )
        high = np.searchsorted(
            edge_keys,
            node_idx * NUM_DISTANCES + np.minimum(distance + radius, NUM_DISTANCES - 1),
            "right",
        )
        if (high > low).any():
            stack.append(
                (
                    np.repeat(query_idx, high - low),
                    children[concat_ranges(low, high - low)],
                )
            )
