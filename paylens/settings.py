"""Target and feature settings for modelling jobs, validated on construction."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from paylens.functions.pay import FULL_TIME_HOURS

BASE_CITY = "london"


class SettingsError(ValueError):
    """Raised when a job's settings are incomplete or incompatible with its input table."""


class ConvergenceWarning(UserWarning):
    """Issued when a model reaches its iteration limit without converging."""


def warn_unconverged(model_name: str, max_iterations: int) -> None:
    warnings.warn(
        f"{model_name} did not converge within {max_iterations} steps; its last state is used",
        ConvergenceWarning,
        stacklevel=2,
    )


def require(condition: object, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class Target:
    """The target variable: salary adjusted for cost of living, plus benefits, scaled to full-time hours.

    Attributes:
        salary: Base salary column.
        benefits: Columns added to the salary. A string column is included only if all its values are numeric.
        weekly_hours: Optional column used to scale part-time pay to ``full_time_hours``.
        location: Optional column used to adjust the salary to the price level of ``base_city``.
        by_rent: Adjust by rent instead of consumer prices.
        places: Decimal places of the target, or None to leave it unrounded.
        percentiles: Keep only targets between these two quantiles.
        scaled: Scale the target to [0, 1].
    """

    salary: str
    benefits: Sequence[str] = ()
    weekly_hours: str | None = None
    full_time_hours: float | None = FULL_TIME_HOURS
    location: str | None = None
    base_city: str | None = BASE_CITY
    by_rent: bool = False
    places: int | None = 6
    percentiles: Sequence[float] | None = None
    scaled: bool = False

    def __post_init__(self):
        require(self.salary, "name the salary column")
        require(
            not isinstance(self.benefits, str), "benefits must be a list of columns"
        )
        require(
            not self.weekly_hours or (self.full_time_hours or 0) > 0,
            "weekly_hours needs full_time_hours above 0",
        )
        require(
            not self.location or self.base_city,
            "location needs a base_city to compare prices with",
        )
        if self.percentiles is not None:
            is_valid = (
                len(self.percentiles) == 2
                and 0 <= self.percentiles[0] <= self.percentiles[1] <= 1
            )
            require(is_valid, "percentiles must be two rising shares between 0 and 1")

    @property
    def columns(self) -> list[str]:
        return [
            name
            for name in (self.salary, *self.benefits, self.weekly_hours, self.location)
            if name
        ]


@dataclass(frozen=True)
class Features:
    """A model's input columns, in feature vector order.

    Attributes:
        one_hot: Columns to one-hot encode, dropping the first level.
        numeric: Columns used without encoding.
        coded: Columns to label encode, with levels indexed in sorted order.
        service_text: The subset of ``numeric`` stored as strings such as '3 years 4 months'.
        scale_numeric: Scale the numeric features to [0, 1].
        scale_coded: Scale the label-encoded features to [0, 1].
        one_hot_nulls: Keep rows with a null in a one-hot column, encoding the null as all zeros.
    """

    one_hot: Sequence[str] = ()
    numeric: Sequence[str] = ()
    coded: Sequence[str] = ()
    service_text: Sequence[str] = ()
    scale_numeric: bool = True
    scale_coded: bool = True
    one_hot_nulls: bool = True

    def __post_init__(self):
        column_groups = (self.one_hot, self.numeric, self.coded, self.service_text)
        require(
            not any(isinstance(group, str) for group in column_groups),
            "features must be given as lists of columns",
        )
        require(self.columns, "name at least one feature")
        require(
            len(set(self.columns)) == len(self.columns),
            "a column may be used as a feature only once",
        )
        require(
            set(self.service_text) <= set(self.numeric),
            "service_text columns must be listed as numeric too",
        )

    @property
    def columns(self) -> list[str]:
        return [*self.one_hot, *self.numeric, *self.coded]

    @property
    def required(self) -> list[str]:
        """The columns that must be non-null for a row to be included."""
        return [*self.numeric, *self.coded] if self.one_hot_nulls else self.columns


@dataclass(frozen=True)
class Study:
    """The input table, target and features of a modelling job.

    Set ``selection`` to the output directory of a ``select_features`` run to use only the features it selected.
    If ``train_column`` is set, models are trained and evaluated only on rows where it equals ``train_value``;
    encoding and scoring still apply to all rows.
    """

    table: str
    target: Target
    features: Features
    selection: str | None = None
    train_column: str | None = None
    train_value: str | None = None

    def __post_init__(self):
        require(self.table, "name the table")
        require(
            not self.train_column or self.train_value is not None,
            "train_column needs a train_value",
        )
