"""DuckDB SQL equivalents of the data quality jobs."""

from paylens.plans.quality import INSPECTED_COLUMNS, NUMERIC_STRING_COLUMNS_A
from paylens.plans.studies_sql import expand_template, parse_number, unpivot_query
from paylens.sources.schemas import get_extract_table_name

_NON_NULL_COUNTS_TEMPLATE = """
SELECT '@' AS table_name, column_name, (SELECT count(*) FROM @) AS row_count, filled_count
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM @) ON COLUMNS(*) INTO NAME column_name VALUE filled_count)
"""

COLUMN_CATALOG = f"""
SELECT *, count(*) FILTER (table_name <> 'staff_extra') OVER (PARTITION BY column_name) = 3 AS shared_by_three,
       count(*) OVER (PARTITION BY column_name) = 4 AS shared_by_four
FROM ({expand_template(_NON_NULL_COUNTS_TEMPLATE, ["staff_a", "staff_1_4", "staff_1_5", "staff_extra"], " UNION ALL ")})
"""

NULL_SHARES = f"""
SELECT table_name, column_name, row_count, row_count - filled_count AS null_count,
       null_count / nullif(row_count, 0) AS null_share, null_share >= 0.4 AS too_sparse
FROM ({expand_template(_NON_NULL_COUNTS_TEMPLATE, ["payroll_a", "payroll_1_4", "payroll_1_5", "payroll_extra"], " UNION ALL ")})
WHERE column_name <> 'line_no'
"""

NUMERIC_TEXT_COUNTS = expand_template(
    f"""
    SELECT '@' AS column_name, count(number) AS number_count, count(*) - count(@) AS null_count,
           count(@) - count(number) AS other_count, other_count = 0 AS convertible, sum(number) AS number_sum
    FROM (SELECT @, {parse_number("@")} AS number FROM staff_a)
    """,
    NUMERIC_STRING_COLUMNS_A,
    " UNION ALL ",
)

_INSPECTED_VALUES = " UNION ALL ".join(
    unpivot_query(
        get_extract_table_name(client),
        columns,
        f"'{get_extract_table_name(client)}' AS table_name",
    )
    for client, columns in INSPECTED_COLUMNS.items()
)

VALUE_COUNTS = f"""
SELECT table_name, feature AS column_name, level, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, feature) AS share
FROM ({_INSPECTED_VALUES}) GROUP BY table_name, feature, level
"""

ANNUAL_PAY_RECONCILIATION = """
SELECT count(*) AS employees, count(annualised_salaries_fte - salary_annual_35_ft) AS compared,
       avg(annualised_salaries_fte - salary_annual_35_ft) AS mean_difference,
       sum(annualised_salaries_fte) AS total_client, sum(salary_annual_35_ft) AS total_derived
FROM staff_extra
"""
