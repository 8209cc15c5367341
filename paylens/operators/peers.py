"""Expected pay from peer groups: the mean pay of employees with the same team, grade, age and so on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from paylens.functions.numbers import row_mean
from paylens.functions.pay import numeric_pay_label, pay_label
from paylens.operators.levels import LevelLookup, unpivot_features

SCORE_COLUMNS = (
    "quasi_predicted",
    "raw_difference",
    "sd",
    "pay_label",
    "numeric_pay_label",
)


def peer_mean_columns(peer_columns: Sequence[str]) -> list[str]:
    """Return the names of the peer mean columns."""
    return [f"norm_salary_{name}" for name in peer_columns]


def compute_peer_means(
    df: DataFrame, pay_col: str, peer_columns: Sequence[str]
) -> LevelLookup:
    """Compute the mean pay (``norm_salary``) for each level of each peer column in a single pass."""
    return LevelLookup.of(
        unpivot_features(df, peer_columns, pay_col),
        peer_columns,
        norm_salary=avg(pay_col),
    )


def with_expected_pay(
    df: DataFrame, means: LevelLookup, key: str = "employee"
) -> DataFrame:
    """Add each peer mean and ``quasi_predicted``, the average of the row's non-null peer means."""
    joined_df = means.attach(df, "norm_salary", spread_by=key)
    return joined_df.withColumn(
        "quasi_predicted",
        row_mean([col(name) for name in peer_mean_columns(list(means.counts))]),
    )


def score_against_peers(
    df: DataFrame, pay_col: str, peer_columns: Sequence[str]
) -> DataFrame:
    """Drop rows with missing pay, then add the peer means and ``SCORE_COLUMNS``.

    ``sd`` is the difference from expected pay, min-max scaled to [-1, 1] across the table.
    """
    valid_df = df.dropna(subset=[pay_col])
    expected_df = with_expected_pay(
        valid_df, compute_peer_means(valid_df, pay_col, peer_columns)
    )
    residuals_df = expected_df.withColumn(
        "raw_difference", col(pay_col) - col("quasi_predicted")
    )

    residual = col("raw_difference")
    minimum, maximum = residuals_df.agg(F.min(residual), F.max(residual)).first()
    scaled_residual = (
        residual * 0
        if minimum == maximum
        else (residual - minimum) / (maximum - minimum)
    )
    return residuals_df.withColumn("sd", scaled_residual * 2 - 1).withColumns(
        {
            "pay_label": pay_label(col("sd")),
            "numeric_pay_label": numeric_pay_label(col("sd")),
        }
    )


def interleave_peer_mean_columns(
    columns: Sequence[str], peer_columns: Sequence[str]
) -> list[str]:
    """Return ``columns`` with each peer mean column inserted directly after its source column."""
    mean_columns = dict(zip(peer_columns, peer_mean_columns(peer_columns)))
    return [
        column
        for name in columns
        for column in (name, mean_columns.get(name))
        if column
    ]
