"""Spatial partitioning into cells with roughly equal point counts, and lookup of the cells near a point.

The nearest-neighbour join uses this both to partition a table across tasks and to prune the search within each task.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

EMPTY_TAG_RANGE = (np.iinfo(np.int64).max, np.iinfo(np.int64).min)


class Metric(NamedTuple):
    """Manhattan (``power`` 1) or Euclidean (``power`` 2) distance."""

    power: int

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute distances between points with coordinates on the last axis, broadcasting the other axes."""
        total = 0.0
        for axis in range(left.shape[-1]):
            deltas = left[..., axis] - right[..., axis]
            total += np.square(deltas) if self.power == 2 else np.abs(deltas)
        return np.sqrt(total) if self.power == 2 else total

    def to_box(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the minimum distance from each point to the bounding box."""
        deltas = np.maximum(np.maximum(low - points, points - high), 0)
        return (
            np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
            if self.power == 2
            else deltas.sum(axis=1)
        )


METRICS = {"euclidean": Metric(2), "manhattan": Metric(1)}


class CellTree(NamedTuple):
    """A k-d tree stored in preorder: a node's lower child is the next node, and ``upper`` indexes its upper child.

    Leaves have ``upper`` set to 0. ``cell`` holds their cell ids, assigned so that nearby ids are close in space.
    """

    axis: np.ndarray
    cut: np.ndarray
    upper: np.ndarray
    cell: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int) -> Self:
        """Build a tree by repeatedly splitting at the median of the axis with the highest variance.

        A node becomes a leaf when it has at most ``leaf_size`` points or all of its points are identical.
        """
        axes = []
        thresholds = []
        upper_children = []
        stack = [(points, None)]
        while stack:
            subset, parent = stack.pop()
            if parent is not None:
                upper_children[parent] = len(upper_children)
            axis, threshold = 0, 0.0
            if (
                len(subset) > leaf_size
                and (stddevs := (subset - subset[0]).std(axis=0)).any()
            ):
                axis = stddevs.argmax()
                values = subset[:, axis]
                threshold = max(
                    np.partition(values, len(subset) // 2)[len(subset) // 2],
                    values[values > values.min()].min(),
                )
                stack += [
                    (subset[values >= threshold], len(upper_children)),
                    (subset[values < threshold], None),
                ]
            axes.append(axis)
            thresholds.append(threshold)
            upper_children.append(0)
        return cls(
            np.array(axes),
            np.array(thresholds),
            np.array(upper_children),
            np.cumsum(np.equal(upper_children, 0)) - 1,
        )

    @property
    def cells(self) -> int:
        return int(self.cell[-1]) + 1

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell id of each point."""
        nodes = np.zeros(len(points), np.intp)
        while len(active := np.flatnonzero(self.upper[nodes])):
            current = nodes[active]
            nodes[active] = np.where(
                points[active, self.axis[current]] >= self.cut[current],
                self.upper[current],
                current + 1,
            )
        return self.cell[nodes]


class NodeBounds(NamedTuple):
    """The bounding box and tag range of the points in each node's subtree."""

    tree: CellTree
    low: np.ndarray
    high: np.ndarray
    tags: np.ndarray

    @classmethod
    def of(cls, tree: CellTree, cell_bounds: dict[int, tuple]) -> Self:
        """Compute node bounds from the (min corner, max corner, min tag, max tag) of each non-empty cell."""
        num_nodes = len(tree.upper)
        num_dims = len(next(iter(cell_bounds.values()))[0])
        low = np.empty((num_nodes, num_dims))
        high = np.empty((num_nodes, num_dims))
        tags = np.empty((num_nodes, 2), np.int64)
        for node in reversed(range(num_nodes)):
            if tree.upper[node]:
                children = [node + 1, tree.upper[node]]
                low[node], high[node] = low[children].min(axis=0), high[children].max(
                    axis=0
                )
                tags[node] = tags[children, 0].min(), tags[children, 1].max()
            else:
                low[node], high[node], *tags[node] = cell_bounds.get(
                    tree.cell[node], (np.inf, -np.inf, *EMPTY_TAG_RANGE)
                )
        return cls(tree, low, high, tags)

    def near(
        self, points: np.ndarray, tags: np.ndarray, radii: np.ndarray, metric: Metric
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate cell with the indices of the query points that need to search it.

        A cell is a candidate if it may contain a point with a different tag within the query's radius. The query's
        own cell is excluded. The caller may shrink ``radii`` in place between cells to prune the remaining traversal.
        """
        home_cells = self.tree.locate(points)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, active = stack.pop()
            active = active[
                (self.tags[node, 0] < tags[active])
                | (self.tags[node, 1] > tags[active])
            ]
            active = active[
                metric.to_box(points[active], self.low[node], self.high[node])
                <= radii[active]
            ]
            if self.tree.upper[node]:
                stack += (
                    [(self.tree.upper[node], active), (node + 1, active)]
                    if len(active)
                    else []
                )
            elif len(query_idx := active[home_cells[active] != self.tree.cell[node]]):
                yield self.tree.cell[node], query_idx


def group_indices_by_cell(cells: np.ndarray) -> dict[int, np.ndarray]:
    """Map each cell id to the indices where it occurs, in ascending order."""
    order = np.argsort(cells, kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return dict(zip(cell_ids.tolist(), np.split(order, starts[1:])))
