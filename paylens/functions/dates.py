"""Parse dates and lengths of service from the formats used by payroll systems."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    unix_date,
    when,
    year,
)

from paylens.functions.numbers import rounded

SPREADSHEET_UNIX_EPOCH_SERIAL = 25569
SECONDS_PER_DAY = 86400

SERIAL_DATE_PATTERN = r"\A[0-9]{1,5}\z"
DAY_MONTH_YEAR_PATTERN = r"\A([0-9]{2})/([0-9]{2})/((?!0000)[0-9]{4})\z"
YEARS_AND_MONTHS_PATTERN = r"\A([0-9]+) years? ([0-9]+) months?\z"


def spreadsheet_date(text: Column) -> Column:
    """Parse a spreadsheet serial date or a valid dd/mm/yyyy string; return null for anything else."""
    serial_date = date_from_unix_date(
        text.try_cast("int") - SPREADSHEET_UNIX_EPOCH_SERIAL
    )
    dmy_date = regexp_replace(text, DAY_MONTH_YEAR_PATTERN, "$3-$2-$1").try_cast("date")
    return when(text.rlike(SERIAL_DATE_PATTERN), serial_date).when(
        text.rlike(DAY_MONTH_YEAR_PATTERN), dmy_date
    )


def midnight_utc(day: Column) -> Column:
    """Return the timestamp of midnight UTC on ``day``, regardless of the session time zone."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def year_ends_since(day: Column, as_of: datetime.date) -> Column:
    """Count the year ends (31 December) between ``day`` and ``as_of``, inclusive."""
    first_incomplete_year = as_of.year + ((as_of.month, as_of.day) == (12, 31))
    year_ends = first_incomplete_year - year(day)
    return when(year_ends < 0, 0).otherwise(year_ends)


def whole_service_years(text: Column) -> Column:
    """The leading number of text such as '3 years 4 months'; null if the first word is not all digits."""
    return regexp_extract(text, r"\A([0-9]+)(?: |\z)", 1).try_cast("int")


def fractional_service_years(text: Column) -> Column:
    """'3 years 4 months' as 3.33; any other form gives null."""
    years, months = (
        regexp_extract(text, YEARS_AND_MONTHS_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return rounded(years + months / 12, 2)
