"""Percentile trimming and Tukey's fences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from paylens.functions.numbers import rounded
from paylens.operators.quantiles import exact_quantiles

INNER_FENCE = 1.5
OUTER_FENCE = 3.0


def _quantile_literals(
    df: DataFrame, column: str, *probabilities: float
) -> list[Column]:
    return [
        lit(quantile).cast("double")
        for quantile in exact_quantiles(df, column, probabilities)
    ]


def trim_by_quantiles(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows between two exact quantiles of a column (inclusive) and add ``low_bound`` and ``high_bound``."""
    low_bound, high_bound = _quantile_literals(df, column, low, high)
    trimmed_df = df.filter(col(column).between(low_bound, high_bound))
    return trimmed_df.withColumns({"low_bound": low_bound, "high_bound": high_bound})


def iqr_fences(q1: Column, q3: Column, multiplier: float) -> tuple[Column, Column]:
    """Return fences ``multiplier`` IQRs beyond the quartiles, rounded so float error cannot misclassify a row."""
    margin = multiplier * (q3 - q1)
    return rounded(q1 - margin, 6), rounded(q3 + margin, 6)


def flag_outliers(df: DataFrame, column: str) -> DataFrame:
    """Add ``q1``, ``q3`` and flags for values on or beyond the inner (``possible``) or outer (``probable``) fence."""
    q1, q3 = _quantile_literals(df, column, 0.25, 0.75)

    def is_outlier(multiplier: float) -> Column:
        low, high = iqr_fences(q1, q3, multiplier)
        return coalesce((col(column) <= low) | (col(column) >= high), lit(False))

    return df.withColumns(
        {
            "q1": q1,
            "q3": q3,
            "possible": is_outlier(INNER_FENCE),
            "probable": is_outlier(OUTER_FENCE),
        }
    )


def drop_probable_outliers(flagged_df: DataFrame) -> DataFrame:
    """Filter out probable outliers and drop the columns added by ``flag_outliers``."""
    return flagged_df.filter(~col("probable")).drop("q1", "q3", "possible", "probable")
