"""Exact nearest-neighbour search over one numeric feature and a few one-hot columns, using equi-joins.

Two levels of a column add 0 to the squared distance if they are equal, 1 if either is the reference level (code 0),
and 2 otherwise. So a neighbour either has the query's level, has code 0, or has any other level (the wildcard), and
within each combination of those only the numeric feature matters. Training rows are indexed under a join key for every
combination they match, and a query looks up the k numerically nearest rows under each of its own keys. The cost per
row depends on the number of columns and on k, but not on the columns' cardinality.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from paylens.functions.numbers import row_sum
from paylens.operators.lookup import join_lookup
from paylens.runtime import checkpoint

WILDCARD = -1


def find_neighbours_by_role(
    train: DataFrame, queries: DataFrame, columns: int, k: int
) -> DataFrame:
    """Add the ``k`` nearest (squared, id, label) as ``neighbours``, breaking ties by lowest id.

    Both tables have a unique ``id`` and a ``point`` holding an integer, such as an age, followed by ``columns`` level
    codes. ``train`` also has a ``label``.
    """
    candidates = find_candidates(train, queries, columns, k)
    # A wildcard match may actually share the query's level; its exact-key match then gives the true, smaller distance.
    deduplicated = candidates.groupBy("query", "id", "label").agg(
        F.min("squared").alias("squared")
    )
    top_k = F.slice(sort_array(collect_list(struct("squared", "id", "label"))), 1, k)
    neighbours = deduplicated.groupBy(col("query").alias("id")).agg(
        top_k.alias("neighbours")
    )
    return queries.join(neighbours, "id", "left").withColumn(
        "neighbours", coalesce("neighbours", array())
    )


def find_candidates(
    train: DataFrame, queries: DataFrame, columns: int, k: int
) -> DataFrame:
    """Return up to k (query, id, label, squared) candidates per query and join key, including all true neighbours."""
    codes = [col("point")[i].cast("long") for i in range(1, columns + 1)]
    numeric_value = col("point")[0]
    options = [
        [(code, 0), (when(code > 0, 0), 1), (lit(WILDCARD), least(code, lit(1)) + 1)]
        for code in codes
    ]
    lookups = [
        struct(
            array(*keys).cast("array<long>").alias("key"),
            row_sum(map(lit, costs)).cast("long").alias("cost"),
        )
        for keys, costs in (zip(*combo) for combo in product(*options))
    ]
    probes = queries.select(
        col("id").alias("query"), numeric_value.alias("number"), inline(array(*lookups))
    )
    probes = probes.filter(size(array_compact("key")) == columns)

    distinct_probes = (
        probes.select("key", "number").distinct().withColumn("is_asked", lit(True))
    )
    index_and_probes = build_role_index(train, codes, k).unionByName(
        distinct_probes, allowMissingColumns=True
    )
    nearest = checkpoint(_find_nearest_1d(index_and_probes, k))
    matches = join_lookup(probes, nearest, ["key", "number"], "query").select(
        "query", "cost", inline("nearest")
    )
    return matches.select(
        "query", "id", "label", (col("gap") * col("gap") + col("cost")).alias("squared")
    )


def build_role_index(train: DataFrame, codes: list[Column], k: int) -> DataFrame:
    """Collect the ``entries`` with the k lowest ids per (key, number). The rest are dropped before the shuffle."""
    keys = [
        array(*combo)
        for combo in product(
            *[(code, when(code > 0, WILDCARD).otherwise(code)) for code in codes]
        )
    ]
    exploded = train.select(
        "id",
        "label",
        col("point")[0].alias("number"),
        explode(array_distinct(array(*keys))),
    )
    rank = row_number().over(Window.partitionBy("col", "number").orderBy("id"))
    top_k = exploded.withColumn("place", rank).filter(col("place") <= k)
    entries = collect_list(struct("number", "id", "label")).alias("entries")
    return top_k.groupBy(col("col").alias("key"), "number").agg(entries)


def _find_nearest_1d(df: DataFrame, k: int) -> DataFrame:
    """Return the ``nearest`` k entries for each probe. The input has at most two rows per (key, number)."""
    by_number = Window.partitionBy("key").orderBy("number")
    running_counts = df.withColumn(
        "so_far", F.sum(coalesce(array_size("entries"), lit(0))).over(by_number)
    )
    # No row has more than k entries, so this frame covers whole rows with at least k entries on either side.
    frame = Window.partitionBy("key").orderBy("so_far").rangeBetween(-k, 2 * k)
    candidates = flatten(collect_list("entries").over(frame))
    distances = transform(
        "around",
        lambda entry: struct(
            F.abs(entry["number"] - col("number")).alias("gap"),
            entry["id"].alias("id"),
            entry["label"].alias("label"),
        ),
    )
    probes = running_counts.withColumn("around", candidates).filter("is_asked")
    return probes.select(
        "key", "number", F.slice(sort_array(distances), 1, k).alias("nearest")
    )
