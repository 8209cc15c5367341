"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints within a small Hamming distance match exactly on some blocks of bits. Each distinct fingerprint is assigned
to a few buckets keyed by these blocks, so every matching pair shares a bucket. Buckets are split into shards of bounded
size with one BK-tree each. Every tree is queried by its own shard and broadcast to the bucket's other shards.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from paylens.llm import bk_trees
from paylens.llm.batches import iter_slices_by_size, make_text_udf, concat_ranges
from paylens.llm.columns import row_key, unique_column_name
from paylens.llm.words import AT_WHITE_SPACE, Words
from paylens.models.blocks import to_list_array
from paylens.models.components import connected_components, find_component_roots
from paylens.operators.lookup import join_lookup, salted_join
from paylens.runtime import shuffle_partitions, materialise_as_parquet

SEED = 42
FINGERPRINT_BITS = 64
SHARD_SIZE = 1024
BUCKET_SIZE = 64
MAX_BUCKETS_PER_FINGERPRINT = 70
NODES_PER_BATCH = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text: a bit is 1 if it is set in the XXH64 of more than half of the shingles.

    Words are split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle counts. Text shorter
    than ``shingle_words`` forms a single shingle, and null or blank text has fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), pa.int64()
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return (id, fingerprint, component_id) per row, where component_id is the smallest id in its connected component.

    Fingerprints match if their Hamming distance is at most ``max_distance``. No match is missed, and exact duplicates
    are searched only once. Blank texts are matched like any other, and duplicate rows are preserved. component_id is
    null only if every id in the component is null. All other columns are ignored.
    """
    fingerprints = docs.select(
        col(id_column).alias("id"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    members = _with_group_representative(
        materialise_as_parquet(fingerprints, "fingerprints"),
        col("id"),
        max_distance,
        shard_size,
    )
    return members.select(
        col("id").alias(id_column), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicate_groups`` group, preserving all columns.

    Null ids sort last. Ties on id are broken by a hash of the text, and duplicate rows are reduced to one.
    """
    join_key = unique_column_name(docs, "row_key")
    rank = struct(isnull(id_column).alias("late"), col(id_column).alias("id"))
    fingerprints = docs.select(
        rank.withField("key", row_key(id_column, text)).alias("rank"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    groups = _group_fingerprints(
        materialise_as_parquet(fingerprints, "fingerprints"),
        col("rank"),
        max_distance,
        shard_size,
    )
    keys_to_keep = (
        groups.groupBy("root")
        .agg(F.min("first")["key"].alias(join_key))
        .select(join_key)
    )
    # Drop duplicates before the shuffle so the join sees each key once and reuses that partitioning. The optimizer
    # would push a semi join below the deduplication, shuffling the texts a second time.
    deduplicated = docs.withColumn(join_key, row_key(id_column, text)).dropDuplicates(
        [join_key]
    )
    return deduplicated.join(keys_to_keep.hint("merge"), join_key).drop(join_key)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return (source, target) edges over distinct ``fingerprints`` with the same connectivity as all matching pairs.

    Each task reduces its matches to a spanning forest, so the edge count of a dense group is linear in its size.
    Trees are broadcast if their measured size allows it; otherwise they are shuffle-joined to the querying shards.
    """
    masks = build_bucket_masks(fingerprints.count(), max_distance)
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    shard_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / shard_size).alias("shards")
    )
    oversized_buckets = materialise_as_parquet(
        shard_counts.filter(col("shards") > 1), "crowded-buckets"
    )

    entries = join_lookup(entries, oversized_buckets, ["bucket"], "fingerprint").fillna(
        {"shards": 1}
    )
    shards = entries.groupBy(
        "bucket", "shards", pmod(xxhash64("fingerprint"), col("shards")).alias("shard")
    )
    shards = shards.agg(sort_array(collect_set("fingerprint")).alias("nodes"))
    shards = shards.filter((size("nodes") > 1) | (col("shards") > 1))
    trees = materialise_as_parquet(
        shards.withColumn("parents", arrow_udf(_build_bk_trees, "array<int>")("nodes")),
        "shard-trees",
    )

    tree_queries = trees.select("nodes", "parents", col("nodes").alias("queries"))
    if not oversized_buckets.isEmpty():
        tree_queries = tree_queries.unionByName(
            _build_cross_shard_queries(trees.filter(col("shards") > 1))
        )
    return tree_queries.mapInArrow(
        partial(_find_spanning_edges, radius=max_distance), "source long, target long"
    )


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` are equal under at least one mask.

    When the bits are split into ``max_distance`` + k blocks, at least k blocks match exactly. k increases with
    ``num_fingerprints`` to keep a typical bucket near ``BUCKET_SIZE``; it affects performance but not the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BITS - 1}")
    blocks_per_mask = 1
    while (
        num_fingerprints
        > BUCKET_SIZE
        * 2 ** (FINGERPRINT_BITS * blocks_per_mask / (max_distance + blocks_per_mask))
        and math.comb(max_distance + blocks_per_mask + 1, blocks_per_mask + 1)
        <= MAX_BUCKETS_PER_FINGERPRINT
    ):
        blocks_per_mask += 1
    blocks = np.array_split(
        np.left_shift(1, np.arange(FINGERPRINT_BITS, dtype=np.int64)),
        max_distance + blocks_per_mask,
    )
    return [
        int(np.bitwise_or.reduce(np.concatenate(subset)))
        for subset in combinations(blocks, blocks_per_mask)
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts, AT_WHITE_SPACE)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.firsts[:-1], shingle_counts)
    spans = zip(
        words.bounds[starts].tolist(),
        (words.bounds[starts + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    stream = words.stream
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(stream[start:end], SEED) for start, end in spans], "<u8")

    # Count set bits one byte at a time: multiply each text's histogram of byte values by the bits of each value.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    bit_counts = np.hstack(
        [
            np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _group_fingerprints(
    fingerprints: DataFrame, rank: Column, max_distance: int, shard_size: int
) -> DataFrame:
    """Return the row ``count``, minimum rank (``first``) and component ``root`` of each distinct fingerprint."""
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(rank).alias("first"), count("*").alias("count")
    )
    distinct = materialise_as_parquet(distinct, "distinct-fingerprints")
    roots = connected_components(
        find_near_duplicate_edges(
            distinct.select("fingerprint"), max_distance, shard_size
        )
    )
    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _with_group_representative(
    fingerprints: DataFrame, rank: Column, max_distance: int, shard_size: int
) -> DataFrame:
    groups = materialise_as_parquet(
        _group_fingerprints(fingerprints, rank, max_distance, shard_size),
        "fingerprint-groups",
    )
    representatives = groups.groupBy("root").agg(
        F.min("first").alias("first"), count("*").alias("count")
    )
    labels = salted_join(
        groups.select("fingerprint", "root"),
        representatives.drop("count"),
        ["root"],
        "fingerprint",
        representatives,
    )
    return salted_join(fingerprints, labels.drop("root"), ["fingerprint"], "id", groups)


def _build_cross_shard_queries(trees: DataFrame) -> DataFrame:
    """Pair each shard's fingerprints, as queries, with the tree of every lower-numbered shard in the same bucket."""
    query_shards = trees.filter(col("shard") > 0).select(
        "bucket",
        col("shard").alias("visitor"),
        col("nodes").alias("queries"),
        explode(sequence(lit(0), col("shard") - 1)).alias("shard"),
    )
    query_shards = query_shards.repartition(
        shuffle_partitions(trees.sparkSession), "bucket", "shard", "visitor"
    )
    tree_queries = join_lookup(
        query_shards, trees.drop("shards"), ["bucket", "shard"], "visitor"
    )
    return tree_queries.filter(col("nodes").isNotNull()).select(
        "nodes", "parents", "queries"
    )


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def _build_bk_trees(shards: pa.Array) -> pa.Array:
    nodes, sizes = _flatten_lists(shards)
    return to_list_array(bk_trees.grow(nodes, sizes).astype(np.int32), sizes)


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices_by_size(
            batch["nodes"].value_lengths().to_numpy(), NODES_PER_BATCH
        ):
            (nodes, sizes), (parents, _), (queries, query_counts) = map(
                _flatten_lists, batch[row_slice].columns
            )
            values, codes = np.unique(
                np.concatenate([queries, nodes]), return_inverse=True
            )
            roots = vertex_ids = np.arange(len(values))
            tree_ids = np.repeat(np.arange(len(sizes)), query_counts)
            for query_idx, node_idx in bk_trees.search(
                nodes, parents, sizes, queries, tree_ids, radius
            ):
                query_roots = roots[codes[query_idx]]
                node_roots = roots[codes[len(queries) + node_idx]]
                if (query_roots != node_roots).any():
                    roots = find_component_roots(len(values), query_roots, node_roots)[
                        roots
                    ]
            yield pa.record_batch(
                {
                    "source": values[roots != vertex_ids],
                    "target": values[roots[roots != vertex_ids]],
                }
            )
