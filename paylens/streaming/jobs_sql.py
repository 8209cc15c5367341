"""DuckDB SQL for the expected contents of the streaming jobs' tables after all files have been processed."""

from paylens.plans.equity_sql import PAY_STATUS, gender_pay_aggregates
from paylens.plans.studies import PEER_COLUMNS_1_4
from paylens.plans.studies_sql import PACKAGE, expand_template

CURRENT_PEOPLE = """
SELECT payroll_number, line_no, division, team, job_title, location, coalesce(gender, 'Unknown') AS gender,
       hourly_equivalent, round_even(hourly_equivalent * 35 * 52 * 100, 0) / 100 AS salary_annual_35ft
FROM payroll_a
WHERE payroll_number IS NOT NULL AND hourly_equivalent IS NOT NULL AND location IN (SELECT site FROM site_list)
QUALIFY line_no = max(line_no) OVER (PARTITION BY payroll_number)
"""

DIVISION_PAY_RATIOS = f"""
SELECT division, {gender_pay_aggregates("package")}
FROM (SELECT *, hourly_pay * 35 * 52 + aggregate_bonus AS package FROM payroll_1_5)
WHERE full_pay_relevant_employee AND gender IN ('Female', 'Male') AND division IS NOT NULL AND package IS NOT NULL
GROUP BY division
"""

LINE_STATUSES = f"""
WITH staff AS (SELECT *, {PACKAGE} AS package FROM staff_1_4), lines AS (
    SELECT *, salary_pa AS annual_salary, total_allowances_inc_commission_for_apr_per_month AS total_allowances,
           pt AS weekly_hours, {PACKAGE} AS actual
    FROM payroll_1_4
), expected AS (
    SELECT line_no, gender, actual,
           list_avg([{expand_template("(SELECT avg(package) FROM staff WHERE staff.@ = lines.@)", PEER_COLUMNS_1_4)}]) AS predicted
    FROM lines WHERE actual IS NOT NULL
)
SELECT *, {PAY_STATUS} AS status FROM expected
"""

CHOSEN_PAGES = """
WITH fetches AS (
    SELECT DISTINCT page_id, lower(city) AS city, fetched_at, ends_with(url, '-United-Kingdom') AS is_second,
           NOT contains(regexp_extract_all(html, '(?is)<title[^>]*>(.*?)</title>', 1)[1], 'Cannot') AS usable
    FROM price_pages
), candidates AS (
    SELECT * FROM fetches
    QUALIFY row_number() OVER (PARTITION BY city, is_second ORDER BY fetched_at DESC, page_id DESC) = 1
), chosen AS (
    SELECT *, if(is_second, 'second', 'first') AS outcome FROM candidates WHERE usable
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY is_second) = 1
)
SELECT city, fetches, coalesce(outcome, 'not_found') AS outcome, page_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM (SELECT city, count(*) AS fetches FROM fetches GROUP BY city) LEFT JOIN chosen USING (city)
"""
