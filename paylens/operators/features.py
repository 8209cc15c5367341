"""Build a target and a feature array per employee from a staff table and settings."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import compress
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    col,
    concat,
    from_json,
    greatest,
    lit,
    size,
    when,
)

from paylens.functions.dates import fractional_service_years
from paylens.functions.numbers import decimal_number, rounded, row_sum
from paylens.functions.pay import to_full_time_equivalent
from paylens.operators.cost_of_living import adjust_salary, with_price_differences
from paylens.operators.levels import LevelLookup, unpivot_features
from paylens.operators.outliers import trim_by_quantiles
from paylens.operators.profiles import profile_numeric_strings
from paylens.operators.scaling import Scaler, fit_min_max_scalers, numeric_columns
from paylens.settings import Features, Target, require


class Encoding(NamedTuple):
    """Layout of a compact feature array, which stores one entry per column regardless of cardinality.

    Each of the first ``level_columns`` entries holds the 1-based index of the active one-hot slot, or 0 if none is
    active. There are ``level_slots`` one-hot slots in total. The remaining entries hold the numeric slots' values.
    """

    level_columns: int = 0
    level_slots: int = 0

    def levels(self, features_col: str) -> list[Column]:
        return [
            col(features_col)[index].cast("int") for index in range(self.level_columns)
        ]

    def numbers(self, features_col: str) -> Column:
        return F.slice(features_col, self.level_columns + 1, size(features_col))

    def dense(self, features_col: str) -> Column:
        """Expand the compact array into a dense array with one value per slot."""
        segments, offset = [], lit(0)
        for level in self.levels(features_col):
            one_hot = array_append(array_repeat(lit(0.0), level - offset - 1), lit(1.0))
            segments.append(when(level > 0, one_hot).otherwise(array()))
            offset = greatest(offset, level)
        return concat(
            *segments,
            array_repeat(lit(0.0), self.level_slots - offset),
            self.numbers(features_col),
        )


@dataclass(frozen=True)
class FeatureMatrix:
    """Employee rows with ``target`` and compact ``features`` columns alongside the input columns."""

    rows: DataFrame
    slots: Sequence[str]
    encoding: Encoding
    skipped_benefits: Sequence[str]

    @property
    def dense_rows(self) -> DataFrame:
        """The rows with ``features`` expanded to a dense array."""
        return self.rows.withColumn("features", self.encoding.dense("features"))

    def only(self, slots: Sequence[str]) -> Self:
        """Return a matrix restricted to the given slots, preserving their existing order."""
        require(slots, "no feature was selected")
        unknown = sorted(set(slots) - set(self.slots))
        require(not unknown, f"the features have no slots {unknown}")
        slot_mask = np.array(list(map(set(slots).__contains__, self.slots)))
        level_mask, numeric_mask = np.split(slot_mask, [self.encoding.level_slots])
        new_indices = from_json(
            lit(str([0, *(np.cumsum(level_mask) * level_mask).tolist()])),
            "array<double>",
        )
        features = array(
            *[new_indices[level] for level in self.encoding.levels("features")],
            *[
                col("features")[self.encoding.level_columns + int(index)]
                for index in np.flatnonzero(numeric_mask)
            ],
        )
        encoding = self.encoding._replace(level_slots=int(level_mask.sum()))
        df = self.rows.withColumn("features", features)
        return replace(
            self,
            rows=df,
            slots=list(compress(self.slots, slot_mask)),
            encoding=encoding,
        )


def _require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    missing = sorted(set(columns) - set(df.columns))
    require(not missing, f"the table lacks the columns {missing}")


def _numeric_benefits(df: DataFrame, benefits: Sequence[str]) -> dict[str, Column]:
    """Return the fully numeric benefit columns. Including a benefit for only some employees would bias the target."""
    dtypes = dict(df.dtypes)
    string_cols = [name for name in benefits if dtypes[name] == "string"]
    profile = profile_numeric_strings(df, string_cols).collect() if string_cols else []
    skipped = {row.column_name for row in profile if not row.convertible}
    usable = [name for name in benefits if name not in skipped]
    return {
        name: (
            decimal_number(col(name))
            if name in string_cols
            else col(name).cast("double")
        )
        for name in usable
    }


def with_target(
    df: DataFrame, target: Target, prices_df: DataFrame | None = None
) -> tuple[DataFrame, list[str]]:
    """Add an untrimmed, unscaled ``target`` column, which is null if hours are zero or an input is missing.

    Also returns the benefit columns that were skipped because they contain non-numeric values.
    """
    _require_columns(df, target.columns)
    benefits = _numeric_benefits(df, target.benefits)
    salary = col(target.salary).cast("double")
    if target.location:
        require(prices_df is not None, "restating salary by location needs city prices")
        df = with_price_differences(df, prices_df, target.base_city, target.location)
        salary = adjust_salary(
            salary, col("rent_diff" if target.by_rent else "consumer_diff")
        )
    total_pay = row_sum([salary, *benefits.values()])
    if target.weekly_hours:
        total_pay = to_full_time_equivalent(
            total_pay, col(target.weekly_hours), target.full_time_hours
        )
    if target.places is not None:
        total_pay = rounded(total_pay, target.places)
    return df.withColumn("target", total_pay), [
        name for name in target.benefits if name not in benefits
    ]


def fit_label_encoding(df: DataFrame, columns: Sequence[str]) -> LevelLookup:
    """Assign 0-based codes to each column's non-null values, ordering strings by code point and numbers by value."""
    levels = LevelLookup.of(unpivot_features(df, columns), columns)
    if numeric_cols := numeric_columns(df.select(*columns)):
        return levels.coded(
            when(col("feature").isin(numeric_cols), col("level").try_cast("double")),
            "level",
        )
    return levels.coded("level")


def _one_hot_feature_names(lookup: LevelLookup, columns: Sequence[str]) -> list[str]:
    levels = lookup.table.filter(
        col("feature").isin(*columns) & (col("code") > 0)
    ).collect()
    levels.sort(key=lambda row: (columns.index(row.feature), row.code))
    return [f"{row.feature}_{row.level}" for row in levels]


def build_feature_matrix(
    staff_df: DataFrame,
    target: Target,
    features: Features,
    prices_df: DataFrame | None = None,
) -> FeatureMatrix:
    """Compute the target, drop incomplete rows, trim outliers, then encode and scale using the remaining rows."""
    _require_columns(staff_df, features.columns)
    df, skipped_benefits = with_target(staff_df, target, prices_df)
    df = df.withColumns(
        {name: fractional_service_years(col(name)) for name in features.service_text}
    )
    df = df.dropna(subset=["target", *features.required])
    if target.percentiles:
        df = trim_by_quantiles(df, "target", *target.percentiles)

    cols_to_scale = [
        *(features.numeric if features.scale_numeric else []),
        *(["target"] if target.scaled else []),
    ]
    exprs = {name: col(name).cast("double") for name in (*features.numeric, "target")}
    exprs |= {
        name: scaler.apply(exprs[name])
        for name, scaler in fit_min_max_scalers(df, cols_to_scale).items()
    }

    slots, slot_offset = [], 0
    if features.one_hot or features.coded:
        lookup = fit_label_encoding(df, [*features.one_hot, *features.coded])
        df, slots = lookup.attach(df, "code"), _one_hot_feature_names(
            lookup, features.one_hot
        )
        max_codes = {name: max(count - 1, 0) for name, count in lookup.counts.items()}
        for name in features.one_hot:
            exprs[name] = when(
                col(f"code_{name}") > 0, col(f"code_{name}") + float(slot_offset)
            ).otherwise(0.0)
            slot_offset += max_codes[name]
        for name in features.coded:
            exprs[name] = Scaler(
                0.0, max_codes[name] if features.scale_coded else 1.0
            ).apply(col(f"code_{name}"))

    df = df.withColumns(
        {
            "target": exprs["target"],
            "features": array(*map(exprs.get, features.columns)),
        }
    )
    encoding = Encoding(len(features.one_hot), len(slots))
    return FeatureMatrix(
        df, [*slots, *features.numeric, *features.coded], encoding, skipped_benefits
    )
