"""Sampling, train/test splits and folds based on a hash of the key, independent of row order and file layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, floor, lit, pmod, xxhash64

from paylens.operators.ordering import with_group_row_index

_RESOLUTION = 1 << 53
_SAMPLING_THRESHOLDS = [8.0**-exponent for exponent in range(1, 14)]


def draw(key: str, seed: int | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) for each value of ``key``."""
    return pmod(xxhash64(lit(str(seed)), key), lit(_RESOLUTION)) / _RESOLUTION


def sample_exact(df: DataFrame, key: str, size: int, seed: int | str = 0) -> DataFrame:
    """Sample the ``size`` rows with the lowest random values, or all rows if there are fewer.

    A first pass over the keys finds a threshold with enough rows below it. Only those rows are sorted, which avoids
    merging the top ``size`` rows from each of thousands of tasks.
    """
    random_value = draw(key, seed)
    counts = (
        df.select(random_value.alias("draw"))
        .agg(*[count_if(col("draw") < bound) for bound in _SAMPLING_THRESHOLDS])
        .first()
    )
    threshold = min(
        (bound for bound, count in zip(_SAMPLING_THRESHOLDS, counts) if count >= size),
        default=1.0,
    )
    return df.filter(random_value < threshold).orderBy(random_value, key).limit(size)


def in_test_set(key: str, fraction: float, seed: int | str = 0) -> Column:
    """Return true for about ``fraction`` of the keys. Assignments are stable when rows are added or removed."""
    return draw(key, seed) < fraction


def random_fold(key: str, num_folds: int, seed: int | str = 0) -> Column:
    """Assign each key a fold from 1 to ``num_folds``. Folds are approximately equal in size."""
    return (floor(draw(key, seed) * num_folds) + 1).cast("int")


def in_modulo_test_set(key: str, n: int) -> Column:
    """Return true for keys divisible by ``n``, giving a test set that can be reproduced in any other tool."""
    return col(key) % n == 0


def assign_stratified_folds(
    df: DataFrame, stratum: str, order_by: Sequence[str], num_folds: int
) -> DataFrame:
    """Add ``fold`` (1 to ``num_folds``), assigned round-robin within each stratum in the given order."""
    indexed_df = with_group_row_index(df, [stratum], order_by, "fold")
    return indexed_df.withColumn("fold", (col("fold") % num_folds + 1).cast("int"))
