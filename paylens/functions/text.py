"""String column helpers for extracting city names, normalising headers and parsing CSV."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    trim,
    when,
)

# Possessive quantifiers prevent recursion in the regex engine, so records and fields can be of any length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
CSV_RECORD_PATTERN = (
    rf"(?!\r?\n|\z){_RECORD_FIELD_PATTERN}(?:,{_RECORD_FIELD_PATTERN})*+"
)
CSV_FIELD_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"


def site_city(site: Column) -> Column:
    """Extract the city from a site name: the first word of 'Leeds - Mill Lane', or the last word of 'Hub Leeds'."""
    name = trim(site)
    return when(site.contains("-"), substring_index(name, " ", 1)).otherwise(
        substring_index(name, " ", -1)
    )


def city_key(location: Column) -> Column:
    """Return the lookup key for a location's prices: its first word, lowercased."""
    return lower(substring_index(location, " ", 1))


def column_name(header: Column) -> Column:
    """Normalise a raw header to a snake_case column name: 'Actual Salary (TP)' becomes 'actual_salary_tp'."""
    return btrim(regexp_replace(lower(header), "[^a-z0-9]+", "_"), lit("_"))


def split_csv_records(content: Column) -> Column:
    """Split CSV text into records, dropping the byte order mark and blank lines. Quoted line breaks are preserved."""
    return regexp_extract_all(
        regexp_replace(content, r"\A\x{FEFF}", ""), lit(CSV_RECORD_PATTERN), 0
    )


def csv_fields(record: Column) -> Column:
    """Split a CSV record into a variable-length array of unquoted fields."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(CSV_FIELD_PATTERN), 1
    )
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
