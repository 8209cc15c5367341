"""Numeric column scaling, with fitted statistics that can be reused to scale new rows or invert the transform."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, stddev_pop, stddev_samp, when
from pyspark.sql.types import NumericType


class Scaler(NamedTuple):
    """Scales values as ``(value - origin) / unit``. A constant column has unit 0 and scales to 0."""

    origin: float
    unit: float

    def apply(self, value: Column) -> Column:
        return (
            (value - self.origin) / self.unit
            if self.unit
            else when(value.isNotNull(), 0.0)
        )

    def undo(self, scaled: Column) -> Column:
        return scaled * self.unit + self.origin


class ColumnStatistics(NamedTuple):
    minimum: float
    maximum: float
    mean: float
    population_deviation: float
    sample_deviation: float

    @property
    def min_max(self) -> Scaler:
        return Scaler(self.minimum, self.maximum - self.minimum)

    @property
    def z_population(self) -> Scaler:
        return self._standard(self.population_deviation)

    @property
    def z_sample(self) -> Scaler:
        return self._standard(self.sample_deviation)

    def _standard(self, stddev: float) -> Scaler:
        return (
            Scaler(self.mean, stddev)
            if self.minimum < self.maximum
            else Scaler(self.minimum, 0.0)
        )


def column_statistics(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStatistics]:
    """Compute statistics over each column's non-null values in a single pass. All are 0 for an empty column."""
    results = _aggregate_per_column(
        df, columns, F.min, F.max, avg, stddev_pop, stddev_samp
    )
    return {name: ColumnStatistics(*values) for name, values in results.items()}


def fit_min_max_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaler]:
    """Fit scalers that map each column to [0, 1]. This is much cheaper than computing the full statistics."""
    return {
        name: Scaler(low, high - low)
        for name, (low, high) in _aggregate_per_column(
            df, columns, F.min, F.max
        ).items()
    }


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], *agg_fns: Callable
) -> dict[str, list[float]]:
    if not columns:
        return {}
    numeric_df = df.withColumns({name: col(name).cast("double") for name in columns})
    results = numeric_df.agg(
        *[array(*[agg_fn(name) for agg_fn in agg_fns]) for name in columns]
    ).first()
    return {
        name: [value or 0.0 for value in values]
        for name, values in zip(columns, results)
    }


def standardised_point(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the columns as an array of z-scores, using their mean and sample standard deviation in ``df``."""
    statistics = column_statistics(df, columns)
    return array(*[statistics[name].z_sample.apply(col(name)) for name in columns])


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
