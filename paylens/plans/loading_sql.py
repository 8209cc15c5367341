"""DuckDB reference queries for the load jobs."""

from paylens.plans import cleaning_sql
from paylens.plans.clients import AMOUNT_MARKERS_A, COLUMNS_X, IDENTIFYING_X
from paylens.plans.studies_sql import expand_template


def _upsert_query(source_query: str, target_table: str) -> str:
    return f"""
    WITH loaded AS (SELECT row_number() OVER (ORDER BY line_no) AS employee, * EXCLUDE (line_no) FROM ({source_query}))
    SELECT *, 'kept' AS load_action FROM {target_table} WHERE employee NOT IN (SELECT employee FROM loaded)
    UNION ALL BY NAME
    SELECT *, if(employee IN (SELECT employee FROM {target_table}), 'updated', 'inserted') AS load_action FROM loaded
    """


def _counts(client: str, extract_table: str, upsert_query: str) -> str:
    return f"""
    SELECT '{client}' AS client, (SELECT count(*) FROM {extract_table}) AS rows_read,
           count(*) FILTER (load_action <> 'kept') AS rows_loaded,
           count(*) FILTER (load_action = 'inserted') AS inserted,
           count(*) FILTER (load_action = 'updated') AS updated,
           count(*) AS rows_after
    FROM ({upsert_query})
    """


_AMOUNTS_AS_TEXT = ", ".join(
    f"coalesce(printf('%.2f', {name}), '{marker}') AS {name}"
    for name, marker in AMOUNT_MARKERS_A.items()
)

LOADED_1_4 = _upsert_query(cleaning_sql.CLEANED_1_4, "staff_1_4")
LOADED_1_5 = _upsert_query(
    cleaning_sql.CLEANED_1_5, "(SELECT * EXCLUDE (pay_label) FROM staff_1_5)"
)
LOADED_A = _upsert_query(
    f"SELECT * REPLACE ({_AMOUNTS_AS_TEXT}) FROM ({cleaning_sql.CLEANED_A})", "staff_a"
)
LOADED_EXTRA = _upsert_query(cleaning_sql.CLEANED_EXTRA, "staff_extra")

EXTRACT_LOAD_COUNTS = " UNION ALL ".join(
    [
        _counts("1.4", "payroll_1_4", LOADED_1_4),
        _counts("1.5", "payroll_1_5", LOADED_1_5),
        _counts("a", "payroll_a", LOADED_A),
        _counts("extra", "payroll_extra", LOADED_EXTRA),
    ]
)

ALL_LOAD_COUNTS = f"""
WITH counts AS ({EXTRACT_LOAD_COUNTS})
SELECT * FROM counts
UNION ALL
SELECT 'x', rows_after, rows_after, rows_after, 0, rows_after FROM counts WHERE client = 'a'
"""

ANONYMISED = f"""
WITH firsts AS (
    SELECT *, {expand_template('min(employee) OVER (PARTITION BY "@") AS first_@', IDENTIFYING_X)},
           regexp_extract(service_length, '^([0-9]+) years? ([0-9]+) months?$', ['y', 'm']) AS service
    FROM staff_a
), masked AS (
    SELECT * REPLACE (
        row_number() OVER (ORDER BY employee) AS employee,
        {expand_template(""" '@_' || dense_rank() OVER (ORDER BY first_@) AS "@" """, IDENTIFYING_X)},
        round(TRY_CAST(service.y AS DOUBLE) + TRY_CAST(service.m AS DOUBLE) / 12, 2) AS service_length
    ) FROM firsts
)
SELECT employee, {expand_template('"@"', COLUMNS_X)} FROM masked
"""

COMPILED = """
SELECT 'a' AS client, employee, division, city AS location, gender,
       salary_annual_35ft AS salary_annual, hourly_equivalent AS salary_hourly
FROM staff_a
UNION ALL SELECT '1.4', employee, division, location, gender, annual_salary, hourly_salary FROM staff_1_4
UNION ALL SELECT '1.5', employee, division, location, gender, annual_salary, hourly_salary FROM staff_1_5
"""
