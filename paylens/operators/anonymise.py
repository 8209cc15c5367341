"""Surrogate labels for names that could identify people."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from paylens.operators.levels import LevelLookup, unpivot_features


def anonymise_columns(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Replace each value with '<column>_<i>', numbering a column's values by first appearance in ``key`` order.

    Nulls are labelled too, since a missing team can identify a person just as a named one can.
    """
    unpivoted = unpivot_features(df, columns, key, keep_nulls=True)
    levels = LevelLookup.of(unpivoted, columns, first_seen=F.min(key)).coded(
        "first_seen"
    )
    labels = {
        name: concat(lit(f"{name}_"), (col(f"code_{name}") + 1).cast("string"))
        for name in columns
    }
    return (
        levels.attach(df, "code", spread_by=key).withColumns(labels).select(*df.columns)
    )
