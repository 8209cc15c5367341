"""The exact top split of the single-linkage hierarchy, using Boruvka's algorithm on the nearest-neighbour join.

The ``gap`` of that split is the longest edge of the minimum spanning tree. No component's shortest outgoing edge can
be longer, so the longest one seen so far is a lower bound on the gap, and every pair closer than that bound can be
merged immediately. An initial k-NN search and a grid-ordered scan of each cell therefore merge nearly everything; the
few remaining components search for their nearest external point until only one component is left.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    inline,
    lag,
    lit,
    rint,
    struct,
    transform,
    zip_with,
)

from paylens.models.cells import Metric
from paylens.models.components import connected_components
from paylens.models.neighbours import NeighbourIndex, SearchConfig, exclude_self_matches
from paylens.operators.lookup import join_lookup
from paylens.operators.upsert import union_all
from paylens.runtime import checkpoint, materialise_as_parquet

INITIAL_NEIGHBOURS = 8
GRID_TO_LOWER_BOUND_RATIO = 0.25
DISTANCE_DECIMALS = 9


class _EdgeLength(NamedTuple):
    rounded: float
    distance: float


def split_at_largest_gap(df: DataFrame, metric: Metric) -> DataFrame:
    """Add ``gap`` and ``cluster_no`` to (id, point) rows: 0 for the largest component after the cut, otherwise 1."""
    distinct_points = checkpoint(
        df.groupBy("point").agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    if distinct_points.limit(2).count() < 2:
        return df.withColumns({"cluster_no": lit(0), "gap": lit(0.0)})

    index = NeighbourIndex.build(
        distinct_points, SearchConfig(INITIAL_NEIGHBOURS + 1, metric, DISTANCE_DECIMALS)
    )
    knn = exclude_self_matches(
        index.nearest(index.points.select("id", "point", "cell")), INITIAL_NEIGHBOURS
    )
    knn = checkpoint(knn.select(col("id").alias("source"), "neighbours"))
    gap = _max_edge_length(knn.select(inline(F.slice("neighbours", 1, 1))))
    edges = knn.select("source", inline("neighbours")).withColumnRenamed("id", "target")
    edges = (
        _filter_shorter_edges(edges, gap)
        .select("source", "target")
        .unionByName(_build_grid_edges(index, gap))
    )
    initial_components = _merge_components(
        index.points.withColumn("tag", col("id")), edges
    )

    components, edge_dfs = initial_components, []
    while (outgoing_edges := _find_outgoing_edges(index, components, gap)) is not None:
        edge_dfs.append(outgoing_edges)
        gap = max(gap, _max_edge_length(outgoing_edges))
        components = _merge_components(components, outgoing_edges)
    components = _merge_components(
        initial_components, _filter_shorter_edges(union_all(edge_dfs), gap)
    ).select("id", "tag")
    components = _shuffle_join(components, distinct_points, "id")

    sizes = components.groupBy("tag").agg(
        F.sum("copies").alias("size"), F.min("id").alias("first")
    )
    largest_tag = sizes.orderBy(desc("size"), "first").first().tag
    other_points = checkpoint(
        components.filter(col("tag") != largest_tag).select(
            "point", lit(1).alias("cluster_no")
        )
    )
    return (
        join_lookup(df, other_points, ["point"], "id")
        .fillna({"cluster_no": 0})
        .withColumn("gap", lit(gap.distance))
    )


def _shuffle_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Force a sort-merge join.

    The optimizer estimates a point's size as one compressed number, so it would otherwise broadcast millions of them.
    """
    return left.join(right.hint("merge"), join_key)


def _max_edge_length(edges: DataFrame) -> _EdgeLength:
    return _EdgeLength(*edges.agg(F.max("rounded"), F.max("distance")).first())


def _filter_shorter_edges(edges: DataFrame, threshold: _EdgeLength) -> DataFrame:
    return edges.filter(col("rounded") < threshold.rounded)


def _build_grid_edges(index: NeighbourIndex, lower_bound: _EdgeLength) -> DataFrame:
    """Return edges shorter than ``lower_bound`` between consecutive points of each cell, in coarse grid order.

    These connect dense clusters, such as people of the same age and grade, whose k-NN edges are all internal.
    """
    grid_coords = transform(
        "point", lambda x: rint(x / (lower_bound.distance * GRID_TO_LOWER_BOUND_RATIO))
    )
    window = Window.partitionBy("cell").orderBy(grid_coords, "id")
    pairs = index.points.withColumn("last", lag(struct("id", "point")).over(window))
    length = _distance(col("point"), col("last.point"), index.search.metric)
    return pairs.filter(index.search.slack(length) < lower_bound.rounded).select(
        col("id").alias("source"), col("last.id").alias("target")
    )


def _merge_components(points: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel the points so that components connected by ``edges`` share one tag."""
    if edges.isEmpty():
        return points
    roots = connected_components(edges)
    with_roots = join_lookup(
        points, roots.withColumnRenamed("node", "tag"), ["tag"], "id"
    )
    return materialise_as_parquet(
        with_roots.withColumn("tag", coalesce("root", "tag")).drop("root"),
        "linked-points",
    )


def _find_outgoing_edges(
    index: NeighbourIndex, points: DataFrame, lower_bound: _EdgeLength
) -> DataFrame | None:
    """Return one outgoing edge per component except the largest, or None if there is only one component.

    Each edge is either shorter than ``lower_bound`` or the component's shortest outgoing edge.
    """
    sizes = checkpoint(points.groupBy("tag").count())
    largest, *others = sizes.orderBy(desc("count"), "tag").take(2)
    if not others:
        return None
    index = index.retagged(points, index.search._replace(k=1))
    queries = points.filter(col("tag") != largest.tag).select(
        "id", "point", "cell", "tag"
    )

    # Query each component's root (the point whose id is the tag) first. This resolves small and well-connected ones.
    root_edges = _shortest_edge_per_component(
        index, queries.filter(col("id") == col("tag"))
    )
    root_edges = checkpoint(_shuffle_join(root_edges, sizes, "tag"))
    is_resolved = (col("count") == 1) | (col("rounded") < lower_bound.rounded)
    outgoing_edges = root_edges.filter(is_resolved).drop("count")
    unresolved = root_edges.filter(~is_resolved)
    if not unresolved.isEmpty():
        # Bound the search radius by the distance from the root's external neighbour to the member closest to it.
        members = join_lookup(
            queries, unresolved.select("tag", "found"), ["tag"], "id"
        ).dropna(subset=["found"])
        min_distance = F.min(_distance(col("point"), col("found"), index.search.metric))
        search_radii = checkpoint(
            members.groupBy("tag").agg(index.search.slack(min_distance).alias("reach"))
        )
        members = join_lookup(queries, search_radii, ["tag"], "id").dropna(
            subset=["reach"]
        )
        outgoing_edges = checkpoint(
            outgoing_edges.unionByName(_shortest_edge_per_component(index, members))
        )
    return outgoing_edges.select(
        col("tag").alias("source"), "target", "rounded", "distance"
    )


def _shortest_edge_per_component(
    index: NeighbourIndex, queries: DataFrame
) -> DataFrame:
    """Return the queries' shortest outgoing edge per ``tag``, with its endpoint as ``found`` and its ``target`` tag."""
    candidates = index.nearest(queries).select("tag", inline("neighbours"))
    shortest = candidates.groupBy("tag").agg(
        F.min(struct("rounded", "distance", "id")).alias("edge")
    )
    endpoints = index.points.select(
        "id", col("tag").alias("target"), col("point").alias("found")
    )
    return _shuffle_join(shortest.select("tag", "edge.*"), endpoints, "id").drop("id")


def _distance(left: Column, right: Column, metric: Metric) -> Column:
    terms = zip_with(left, right, lambda a, b: F.pow(F.abs(a - b), metric.power))
    return F.pow(
        aggregate(terms, lit(0.0), lambda acc, term: acc + term), 1 / metric.power
    )
