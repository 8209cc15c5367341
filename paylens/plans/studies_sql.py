"""Shared DuckDB SQL expressions and subqueries."""

from collections.abc import Iterable, Sequence

from paylens.plans.studies import NUMERIC_FEATURES_1_5


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def all_not_null(columns: Iterable[str]) -> str:
    return expand_template('"@" IS NOT NULL', columns, " AND ")


def unpivot_query(table: str, features: Sequence[str], id_expr: str) -> str:
    """Build a query that unpivots ``features`` into (``id_expr``, feature, level) rows, excluding null values."""
    select_template = f"""SELECT {id_expr}, '@' AS feature, "@"::VARCHAR AS level FROM {table} WHERE "@" IS NOT NULL"""
    return expand_template(select_template, features, " UNION ALL ")


def parse_number(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN trim({column})::DOUBLE END"


def five_year_band(years: str, max_years: int) -> str:
    when_clauses = " ".join(
        f"WHEN {years} BETWEEN {low} AND {low + 4} THEN '{low}-{low + 4}'"
        for low in range(1, max_years, 5)
    )
    return f"CASE WHEN {years} = 0 THEN '<1' {when_clauses} WHEN {years} IS NOT NULL THEN '{max_years}<' END"


def trim_query(table: str, column: str) -> str:
    """Build a query that keeps the rows between the 5th and 95th percentiles of ``column``."""
    lower_bound, upper_bound = (
        f"(SELECT round(quantile_cont({column}, {quantile}), 8) FROM {table})"
        for quantile in (0.05, 0.95)
    )
    return (
        f"SELECT * FROM {table} WHERE {column} BETWEEN {lower_bound} AND {upper_bound}"
    )


SERVICE_YEARS = """
CASE WHEN regexp_full_match(split_part(service_length, ' ', 1), '[0-9]+')
     THEN split_part(service_length, ' ', 1)::INT END
"""

PACKAGE = "(annual_salary + total_allowances + bonus_annual + commission_annual) * 35 / nullif(weekly_hours, 0)"

PACKAGE_RANGE_STARTS = f"""
SELECT *, round({PACKAGE}, 6) AS package, 10 * trunc(package / 10000)::BIGINT AS range_start,
       range_start || ' - ' || (range_start + 10) AS narrow_range
FROM staff_1_4
"""

COMPLETE_STAFF = f"SELECT * FROM staff_1_5 WHERE {all_not_null(NUMERIC_FEATURES_1_5)}"

SALARIED_STAFF = "SELECT *, salary_per_month_35ft AS salary FROM staff_a WHERE salary_per_month_35ft IS NOT NULL"
