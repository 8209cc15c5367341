"""Left joins to lookup tables that handle any lookup size and skewed join keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from paylens.functions.numbers import row_sum
from paylens.runtime import checkpoint, shuffle_partitions

BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 10_000
BYTES_PER_FIELD = 16

# Salt buckets (slices) hash to arbitrary partitions, so they must be much smaller than a partition to balance the load.
SLICES_PER_PARTITION = 32


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row of numbers, strings, structs and arrays of those, erring high."""
    sizes = [lit(BYTES_PER_FIELD * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            sizes.append(coalesce(octet_length(field.name), lit(0)))
        elif isinstance(field.dataType, ArrayType):
            sizes.append(coalesce(array_size(field.name), lit(0)) * BYTES_PER_FIELD)
        if isinstance(
            getattr(field.dataType, "elementType", field.dataType), StructType
        ):
            sizes.append(
                2 * coalesce(octet_length(col(field.name).cast("string")), lit(0))
            )
    return row_sum(size.cast("long") for size in sizes)


def fits_broadcast(size_in_bytes: int) -> bool:
    return size_in_bytes <= BROADCAST_BYTES


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of the key columns."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        Column.__and__,
        [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()],
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per key. Null keys match each other.

    The lookup is scanned first to estimate its size, so pass one that is stored or checkpointed. A small lookup
    is broadcast. Otherwise a shuffle join is used, with hot keys salted by the ``spread_by`` column
    unless that column is itself a join key.
    """
    if fits_broadcast(
        lookup_df.agg(F.sum(estimate_row_bytes(lookup_df))).first()[0] or 0
    ):
        return null_safe_join(df, broadcast(lookup_df), keys, "left")
    if spread_by in keys:
        return null_safe_join(df, lookup_df, keys, "left")
    return salted_join(
        df, lookup_df, keys, spread_by, key_counts=df.groupBy(*keys).count()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    key_counts: DataFrame,
) -> DataFrame:
    """Left join with a shuffle, salting hot keys to balance rows across tasks.

    ``key_counts`` gives the expected row ``count`` per key. A hot key's rows are split into salt buckets, and its
    lookup row is replicated to each. Only a hash and a bucket count for at most ``MAX_HOT_KEYS`` keys are broadcast;
    any key excluded by that limit accounts for less than 1 / ``MAX_HOT_KEYS`` of the rows.
    """
    total_buckets = shuffle_partitions(df.sparkSession) * SLICES_PER_PARTITION
    key_hash = xxhash64(*keys)
    counts_df = checkpoint(
        key_counts.groupBy(key_hash.alias("_key_hash")).agg(
            F.sum("count").alias("count")
        )
    )
    total_rows = counts_df.agg(F.sum("count")).first()[0] or 1
    buckets_df = counts_df.select(
        "_key_hash", ceil(col("count") / total_rows * total_buckets).alias("_slices")
    )
    hot_keys_df = broadcast(
        buckets_df.filter(col("_slices") > 1)
        .orderBy(desc("_slices"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            hot_keys_df, key_hash == col("_key_hash"), "left"
        ).fillna({"_slices": 1})
        return joined_df.withColumn("_salt", salt).drop("_key_hash", "_slices")

    salted_df = with_salt(df, pmod(xxhash64(spread_by), col("_slices")))
    replicated_lookup_df = with_salt(
        lookup_df, explode(sequence(lit(0), col("_slices") - 1))
    )
    return null_safe_join(
        salted_df, replicated_lookup_df, [*keys, "_salt"], "left"
    ).drop("_salt")
