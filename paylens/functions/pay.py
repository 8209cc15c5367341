"""Normalise pay across periods and working hours, and classify it as underpaid, fair or overpaid."""

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_divide, try_element_at, when

FULL_TIME_HOURS = 35
WEEKS_PER_YEAR = 52
PAID_WEEKS_PER_MONTH = 4

# Classification thresholds for the pay difference after scaling to [-1, 1]. Pay is right-skewed, so a difference
# of zero maps to well below the midpoint of that range.
UNDERPAID_THRESHOLD = -0.6
OVERPAID_THRESHOLD = -0.45

PAY_THRESHOLD = 0.1

# Numeric encodings of pay labels and genders for use in models.
LABEL_CODES = {"underpaid": -1, "fairly_paid": 0, "overpaid": 1}
GENDER_CODES = {"Female": 2, "Male": 1}


def weekly_from_hourly(hourly: Column) -> Column:
    return hourly * FULL_TIME_HOURS


def annual_from_hourly(hourly: Column) -> Column:
    return weekly_from_hourly(hourly) * WEEKS_PER_YEAR


def monthly_from_hourly(hourly: Column) -> Column:
    return annual_from_hourly(hourly) / 12


def hourly_from_annual(annual: Column, weekly_hours: Column) -> Column:
    """Convert annual pay to an hourly rate; return null for zero hours."""
    return try_divide(annual, WEEKS_PER_YEAR * weekly_hours)


def hourly_from_monthly(monthly: Column, weekly_hours: Column) -> Column:
    """Convert monthly pay to an hourly rate, assuming four paid weeks per month; return null for zero hours."""
    return try_divide(monthly, PAID_WEEKS_PER_MONTH * weekly_hours)


def to_full_time_equivalent(
    amount: Column, weekly_hours: Column, full_time_hours: float = FULL_TIME_HOURS
) -> Column:
    """Scale ``amount`` to its full-time equivalent (FTE); return null for zero hours."""
    return try_divide(amount * full_time_hours, weekly_hours)


def pay_status(
    actual: Column, predicted: Column, threshold: float = PAY_THRESHOLD
) -> Column:
    """Classify pay as 'under' or 'over' if it is more than ``threshold * actual`` from the prediction, else 'fair'."""
    shortfall = predicted - actual
    return (
        when(shortfall > threshold * actual, "under")
        .when(shortfall < -threshold * actual, "over")
        .when(shortfall.isNotNull(), "fair")
    )


def numeric_pay_label(scaled_difference: Column) -> Column:
    """Return -1 for underpaid, 0 for fairly paid and 1 for overpaid."""
    return (
        when(scaled_difference < UNDERPAID_THRESHOLD, -1)
        .when(scaled_difference > OVERPAID_THRESHOLD, 1)
        .when(scaled_difference.isNotNull(), 0)
    )


def recode(value: Column, mapping: dict) -> Column:
    """Look up each value in ``mapping``; unmapped values become null."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), value)


def pay_label(scaled_difference: Column) -> Column:
    """Classify the scaled pay difference as 'underpaid', 'fairly_paid' or 'overpaid'."""
    return recode(
        numeric_pay_label(scaled_difference),
        {code: label for label, code in LABEL_CODES.items()},
    )
