"""Aggregate by distinct value ("level") across many columns ("features") at once and join the results back."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import DoubleType

from paylens.functions.numbers import normalise_negative_zero
from paylens.operators.lookup import fits_broadcast, estimate_row_bytes, salted_join
from paylens.operators.ordering import with_group_row_index
from paylens.runtime import checkpoint


def level_as_string(df: DataFrame, feature: str) -> Column:
    """Cast a column to string so that two strings are equal if and only if the original values are."""
    value = col(feature)
    is_double = isinstance(df.schema[feature].dataType, DoubleType)
    return (normalise_negative_zero(value) if is_double else value).cast("string")


def unpivot_features(
    df: DataFrame,
    features: Sequence[str],
    *id_cols: str | Column,
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot to (id_cols..., feature, level) rows so that a single aggregation covers all features."""
    id_names = df.select(*id_cols).columns
    strings_df = df.select(
        *id_cols,
        struct(*[level_as_string(df, name).alias(name) for name in features]).alias(
            "_texts"
        ),
    )
    long_df = strings_df.unpivot(
        id_names,
        [col("_texts")[name].alias(name) for name in features],
        "feature",
        "level",
    )
    return long_df if keep_nulls else long_df.filter(col("level").isNotNull())


def _level_key(feature: Column, level: Column) -> Column:
    """Build a composite join key. A null level omits the separator, which distinguishes it from an empty string."""
    return concat_ws("=", feature, level)


@dataclass(frozen=True)
class LevelLookup:
    """A checkpointed lookup table of (feature, level, employees, aggregates...) with each feature's cardinality.

    ``small`` lists the features whose levels together fit in a single broadcast. High-cardinality features, such as
    teams in a very large firm, fall back to a shuffle in each method.
    """

    table: DataFrame
    counts: Mapping[str, int]
    small: Sequence[str]

    @classmethod
    def of(
        cls, long_df: DataFrame, features: Sequence[str], **aggregates: Column
    ) -> Self:
        """Compute headcounts and the given aggregates per level from the output of ``unpivot_features``."""
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        table = checkpoint(
            long_df.groupBy("feature", "level").agg(
                F.count("*").alias("employees"), *agg_exprs
            )
        )
        counts = dict.fromkeys(features, 0)
        sizes = dict.fromkeys(features, 0)
        for feature, count, size in (
            table.groupBy("feature")
            .agg(F.count("*"), F.sum(estimate_row_bytes(table)))
            .collect()
        ):
            counts[feature], sizes[feature] = count, size
        by_size = sorted(features, key=sizes.get)
        small = [
            name
            for name, total in zip(by_size, accumulate(map(sizes.get, by_size)))
            if fits_broadcast(total)
        ]
        return cls(table, counts, small)

    def coded(self, *order_by: str | Column) -> Self:
        """Add ``code``, the 0-based index of each level within its feature in the given order."""
        is_small = col("feature").isin(*self.small)
        level_index = (
            row_number()
            .over(Window.partitionBy("feature").orderBy(*order_by))
            .cast("long")
            - 1
        )
        table = self.table.filter(is_small).withColumn("code", level_index)
        if len(self.small) < len(self.counts):
            table = table.unionByName(
                with_group_row_index(
                    self.table.filter(~is_small), ["feature"], order_by, "code"
                )
            )
        return replace(self, table=checkpoint(table))

    def attach(
        self, df: DataFrame, value_col: str, spread_by: str = "employee"
    ) -> DataFrame:
        """Add ``<value_col>_<feature>`` for every feature by looking up the row's level; null for unknown levels.

        All small features reuse the same broadcast, so they need no shuffle. ``df`` may be a streaming DataFrame.
        """
        broadcast_df = broadcast(self._keyed(*self.small).select("_key", value_col))
        joined_df = df
        for feature in sorted(self.counts, key=lambda name: name in self.small):
            join_key, name = (
                _level_key(lit(feature), level_as_string(df, feature)),
                f"{value_col}_{feature}",
            )
            if feature in self.small:
                joined_df = joined_df.join(
                    broadcast_df.toDF(f"_{name}", name),
                    join_key == col(f"_{name}"),
                    "left",
                )
            else:
                lookup_df = self._keyed(feature).select(
                    "_key", col(value_col).alias(name)
                )
                counts = (
                    self._likely_counts(feature)
                    if df.isStreaming
                    else df.groupBy(join_key.alias("_key")).count()
                )
                joined_df = salted_join(
                    joined_df.withColumn("_key", join_key),
                    lookup_df,
                    ["_key"],
                    spread_by,
                    counts,
                )
        return joined_df.select(
            *df.columns, *[f"{value_col}_{feature}" for feature in self.counts]
        )

    def _keyed(self, *features: str) -> DataFrame:
        levels_df = self.table.filter(col("feature").isin(*features))
        return levels_df.withColumn("_key", _level_key(col("feature"), col("level")))

    def _likely_counts(self, feature: str) -> DataFrame:
        """Estimate key counts for a stream, which cannot be counted up front.

        Assumes each level is as frequent as in this lookup, and null as frequent as all levels combined.
        """
        keys = array("_key", _level_key(lit(feature), lit(None)))
        return self._keyed(feature).select(
            explode(keys).alias("_key"), col("employees").alias("count")
        )
