"""An exact k-nearest-neighbour join that needs neither a cross join nor a broadcast of either side.

1. Among duplicate points, keep only the k with the lowest ids, since the rest can never be returned as neighbours.
2. Partition the space into cells with roughly equal point counts, and shuffle both sides by cell.
3. Search each query's home cell to get an upper bound on the distance to its k-th neighbour.
4. Search other cells only if their bounding boxes are within that distance, and merge the results.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from paylens.models.blocks import to_list_array, to_matrix, apply_matrix_udf
from paylens.models.cells import (
    METRICS,
    CellTree,
    NodeBounds,
    Metric,
    group_indices_by_cell,
)
from paylens.operators.sampling import draw
from paylens.runtime import checkpoint, shuffle_partitions, task_count

MIN_POINTS_PER_CELL = 1000
MOST_POINTS_PER_CELL = 32_000
MAX_CELLS = 32_768
SAMPLE_PER_CELL = 48
QUERIES_PER_TASK = 64_000
QUERIES_PER_BATCH = 16_384
LEAF_POINTS = 96
# Batch size for distance computations, regardless of how many queries search the same leaf.
PAIRS_PER_BATCH = 32_768

NEIGHBOURS_SCHEMA = (
    "array<struct<rounded: double, id: bigint, distance: double, label: string>>"
)
NEIGHBOURS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"rounded": "double", "id": "int64", "distance": "double", "label": "string"}
    )
)


class SearchConfig(NamedTuple):
    """Settings for a ``k``-neighbour search. Distances are compared to ``places`` decimals; ties go to the lower id."""

    k: int
    metric: Metric = METRICS["euclidean"]
    places: int = 6

    def slack(self, distance: np.ndarray | Column) -> np.ndarray | Column:
        """Return an upper bound on the distances that can tie with ``distance`` after rounding."""
        return distance * (1 + 1e-12) + 10.0**-self.places


def _with_defaults(df: DataFrame, **defaults: Column) -> DataFrame:
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def limit_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Keep the k rows with the lowest ids for each (``point``, ``tag``) pair."""
    # Put the hash first so the sort can compare numbers instead of arrays.
    window = Window.partitionBy(xxhash64("point"), "point", "tag").orderBy("id")
    return (
        points.withColumn("copy", row_number().over(window))
        .filter(col("copy") <= k)
        .drop("copy")
    )


class NeighbourIndex:
    """A spatial index of points (``id``, ``point``, optionally ``label`` and ``tag``), partitioned into cells.

    A query never matches points with the same ``tag``, which lets callers exclude its own fold or cluster. Only the
    tree splits and bounding boxes are broadcast, and ``MAX_CELLS`` limits their number. If that makes cells too large
    for one task, each is hash-partitioned into ``shards``, and a query searches every shard of a candidate cell.
    """

    def __init__(
        self,
        points: DataFrame,
        search: SearchConfig,
        tree: CellTree | None,
        num_dims: int,
        shards: int = 1,
    ):
        self.search = search
        self.tree = tree
        self._width = num_dims
        self._shards = shards
        if tree is None:
            return
        self._context = points.sparkSession.sparkContext
        self._cuts = self._context.broadcast(tuple(tree))
        self.points = self._located(points)
        corners = [
            array(*[agg_fn(col("point")[axis]) for axis in range(num_dims)])
            for agg_fn in (F.min, F.max)
        ]
        boxes = (
            self.points.groupBy("cell")
            .agg(*corners, F.min("tag"), F.max("tag"))
            .collect()
        )
        bounds = NodeBounds.of(tree, {cell: tuple(box) for cell, *box in boxes})
        self._boxes = self._context.broadcast(tuple(bounds[1:]))

    @classmethod
    def build(cls, points: DataFrame, search: SearchConfig) -> Self:
        points = _with_defaults(points, label=lit(""), tag=lit(0))
        points = checkpoint(
            limit_duplicate_points(
                points.select("id", "point", "label", col("tag").cast("long")), search.k
            )
        )
        num_points, num_dims = points.agg(count("*"), F.max(size("point"))).first()
        if not num_points:
            return cls(points, search, None, 0)

        num_cells = min(
            task_count(
                points.sparkSession,
                num_points,
                MIN_POINTS_PER_CELL,
                MOST_POINTS_PER_CELL,
            ),
            MAX_CELLS,
        )
        sample_df = points.filter(
            draw("id", "cells") < num_cells * SAMPLE_PER_CELL / num_points
        ).select("point")
        sample = to_matrix(sample_df.toArrow()["point"])
        tree = CellTree.grow(sample, math.ceil(1.4 * len(sample) / num_cells))
        return cls(
            points,
            search,
            tree,
            num_dims,
            shards=math.ceil(num_points / num_cells / MOST_POINTS_PER_CELL),
        )

    def retagged(self, points: DataFrame, search: SearchConfig) -> Self:
        """Return a new index over the same ``points`` with updated tags, reusing the existing cells."""
        return type(self)(points, search, self.tree, self._width, self._shards)

    def nearest(self, queries: DataFrame, thoroughness: float = 1.0) -> DataFrame:
        """Add ``neighbours``, nearest first, to queries with a unique ``id``, a ``point`` and any other columns.

        An optional ``reach`` column limits the search radius. With ``thoroughness`` below 1, other cells are searched
        only within that fraction of the radius, and neighbour distances are at most 1 / thoroughness times the exact
        ones.
        """
        if self.tree is None:
            return queries.withColumn("neighbours", array().cast(NEIGHBOURS_SCHEMA))
        cell_queries = self._located(
            _with_defaults(queries, tag=lit(-1), reach=lit(math.inf))
        )
        search_home = partial(
            _search_home_cell,
            self.search,
            self._cuts,
            self._boxes,
            self._shards,
            thoroughness,
        )
        cell_queries = cell_queries.withColumn("cell", col("cell") * self._shards)
        home_results = checkpoint(
            self._by_cell(
                cell_queries,
                search_home,
                f"neighbours {NEIGHBOURS_SCHEMA}, further array<bigint>",
            )
        )
        home_results = home_results.withColumn(
            "cell", floor(col("cell") / self._shards)
        )

        unresolved = home_results.filter(size("further") > 0)
        probes = unresolved.select(
            "id", "point", "tag", "reach", explode("further").alias("cell")
        )
        matches = self._by_cell(
            probes,
            partial(_search_cell, self.search),
            f"neighbours {NEIGHBOURS_SCHEMA}",
        )
        matches = (
            matches.filter(size("neighbours") > 0)
            .groupBy("id")
            .agg(collect_list("neighbours").alias("finds"))
        )
        candidates = concat("neighbours", coalesce(flatten("finds"), array()))
        merged = unresolved.join(matches, "id", "left").withColumn(
            "neighbours", F.slice(sort_array(candidates), 1, self.search.k)
        )
        columns = [*queries.columns, "neighbours"]
        return (
            home_results.filter(size("further") == 0)
            .select(columns)
            .unionByName(merged.select(columns))
        )

    def _located(self, df: DataFrame) -> DataFrame:
        cuts = self._cuts
        return _with_defaults(
            df,
            cell=apply_matrix_udf(
                lambda points: CellTree(*cuts.value).locate(points), "long", "point"
            ),
        )

    def _by_cell(
        self, queries: DataFrame, search: Callable, extra_fields_ddl: str
    ) -> DataFrame:
        """Cogroup queries and points by shard and apply ``search``, salting shards that have too many queries.

        Here ``cell`` holds the shard id. The shards of a cell have consecutive ids.
        """
        shard = col("cell") * self._shards + pmod(xxhash64("id"), lit(self._shards))
        slice_counts = broadcast(
            queries.groupBy("cell").agg(
                ceil(count("*") / QUERIES_PER_TASK).alias("slices")
            )
        )
        salted = queries.join(slice_counts, "cell").withColumn(
            "slice", pmod(xxhash64("id"), col("slices"))
        )
        replicated = (
            self.points.withColumn("cell", shard)
            .join(slice_counts, "cell")
            .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
        )
        # Re-alias the columns to avoid ambiguous self-join references when the points are also the queries.
        replicated = replicated.select(
            *[
                col(name).alias(name)
                for name in ("cell", "slice", "id", "point", "label", "tag")
            ]
        )
        num_partitions = max(
            2 * self.tree.cells * self._shards, shuffle_partitions(queries.sparkSession)
        )
        left, right = (
            df.repartition(num_partitions, "cell", "slice").groupBy("cell", "slice")
            for df in (salted, replicated)
        )
        schema = StructType([*salted.schema, *StructType.fromDDL(extra_fields_ddl)])
        return left.cogroup(right).applyInArrow(
            lambda query_table, points: search(query_table, points), schema
        )


def _search_home_cell(
    search: SearchConfig,
    cuts: Broadcast,
    boxes: Broadcast,
    shards: int,
    thoroughness: float,
    queries: pa.Table,
    points: pa.Table,
) -> pa.Table:
    """Search the first shard of the queries' home cell and list in ``further`` the shards that may hold closer points."""
    results = _search_cell(search, queries, points)
    bounds = NodeBounds(CellTree(*cuts.value), *boxes.value)
    radii = results["reach"].to_numpy() * thoroughness
    candidate_cells = bounds.near(
        to_matrix(results["point"]), results["tag"].to_numpy(), radii, search.metric
    )
    probes = {
        cell * shards + shard: query_idx
        for cell, query_idx in candidate_cells
        for shard in range(shards)
    }
    probes |= {
        queries["cell"][0].as_py() + shard: np.arange(len(results))
        for shard in range(1, shards)
    }
    probe_query_idx = np.concatenate([np.zeros(0, np.intp), *probes.values()])
    shard_ids = np.repeat(
        np.array(list(probes), np.int64),
        [len(query_idx) for query_idx in probes.values()],
    )
    pending_shards = to_list_array(
        shard_ids[np.argsort(probe_query_idx)],
        np.bincount(probe_query_idx, minlength=len(results)),
    )
    return results.append_column("further", pending_shards)


def _search_cell(search: SearchConfig, queries: pa.Table, points: pa.Table) -> pa.Table:
    """Add each query's ``neighbours`` from ``points`` and tighten its ``reach`` using the k-th neighbour's distance."""
    if not len(points):
        return queries.append_column(
            "neighbours", pa.array([[]] * len(queries), NEIGHBOURS_ARROW_TYPE)
        )
    points = points.sort_by("id").combine_chunks()
    query_points = to_matrix(queries["point"])
    targets = to_matrix(points["point"])
    radii = queries["reach"].to_numpy().copy()
    top_k = _top_k_neighbours(
        search,
        query_points,
        queries["tag"].to_numpy(),
        radii,
        targets,
        points["tag"].to_numpy(),
    )

    is_match = np.isfinite(top_k.real)
    target_idx = top_k.imag[is_match].astype(np.intp)
    query_idx = np.repeat(np.arange(len(top_k)), is_match.sum(axis=1))
    distances = np.empty(len(target_idx))
    for batch in (
        slice(start, start + PAIRS_PER_BATCH)
        for start in range(0, len(target_idx), PAIRS_PER_BATCH)
    ):
        distances[batch] = search.metric.between(
            query_points[query_idx[batch]], targets[target_idx[batch]]
        )
    fields = {
        "rounded": top_k.real[is_match],
        "id": points["id"].chunk(0).take(target_idx),
        "distance": distances,
        "label": points["label"].chunk(0).take(target_idx),
    }
    neighbours = to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        is_match.sum(axis=1),
    )
    updated_queries = queries.set_column(
        queries.column_names.index("reach"), "reach", pa.array(radii)
    )
    return updated_queries.append_column("neighbours", neighbours)


def _top_k_neighbours(
    search: SearchConfig,
    query_points: np.ndarray,
    query_tags: np.ndarray,
    radii: np.ndarray,
    targets: np.ndarray,
    target_tags: np.ndarray,
) -> np.ndarray:
    """Return the k nearest targets of each query point, tightening ``radii`` in place.

    Each result is encoded as ``rounded_distance + 1j * target_index``, so it sorts by distance and then by index.
    """
    tree = CellTree.grow(targets, LEAF_POINTS)
    leaves = group_indices_by_cell(tree.locate(targets))
    boxes = {
        leaf: (
            targets[idx].min(axis=0),
            targets[idx].max(axis=0),
            target_tags[idx].min(),
            target_tags[idx].max(),
        )
        for leaf, idx in leaves.items()
    }
    bounds = NodeBounds.of(tree, boxes)
    top_k = np.full((len(query_points), search.k), complex(np.inf))

    def search_leaf(leaf: int, query_idx: np.ndarray) -> None:
        target_idx = leaves[leaf]
        batch_size = math.ceil(PAIRS_PER_BATCH / len(target_idx))
        for start in range(0, len(query_idx), batch_size):
            update_top_k(target_idx, query_idx[start : start + batch_size])

    def update_top_k(target_idx: np.ndarray, query_idx: np.ndarray) -> None:
        distances = search.metric.between(
            query_points[query_idx, None], targets[None, target_idx]
        )
        eligible = (distances <= radii[query_idx, None]) & (
            query_tags[query_idx, None] != target_tags[target_idx]
        )
        has_match = eligible.any(axis=1)
        query_idx = query_idx[has_match]
        candidates = (
            np.where(
                eligible[has_match], distances[has_match].round(search.places), np.inf
            )
            + 1j * target_idx
        )
        top_k[query_idx] = np.partition(
            np.hstack([top_k[query_idx], candidates]), search.k - 1, axis=1
        )[:, : search.k]
        radii[query_idx] = np.minimum(
            radii[query_idx], search.slack(top_k[query_idx, -1].real)
        )

    home_leaves = tree.locate(query_points)
    for batch in np.array_split(
        np.argsort(home_leaves), math.ceil(len(query_points) / QUERIES_PER_BATCH)
    ):
        for leaf, query_idx in group_indices_by_cell(home_leaves[batch]).items():
            search_leaf(leaf, batch[query_idx])
        batch_radii = radii[batch]
        for leaf, query_idx in bounds.near(
            query_points[batch], query_tags[batch], batch_radii, search.metric
        ):
            search_leaf(leaf, batch[query_idx])
            batch_radii[query_idx] = radii[batch[query_idx]]
    top_k.sort(axis=1)
    return top_k


def exclude_self_matches(df: DataFrame, k: int) -> DataFrame:
    """Remove self-matches from the results of a (k + 1)-neighbour self-join and keep the k nearest neighbours."""
    other_neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour.id != col("id")
    )
    return df.withColumn("neighbours", F.slice(other_neighbours, 1, k))
