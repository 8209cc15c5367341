"""DuckDB SQL for the results of the distribution jobs."""

from paylens.plans.distributions import (
    BOX_FEATURES,
    COUNTED_BANDS,
    COUNTED_FEATURES,
    MEAN_FEATURES,
)
from paylens.plans.preparation_sql import BANDS
from paylens.plans.studies_sql import (
    SALARIED_STAFF,
    SERVICE_YEARS,
    five_year_band,
    parse_number,
    unpivot_query,
)

GROUP_MEANS = f"""
SELECT feature, level, count(*) AS employees, avg(salary) AS mean_salary
FROM ({unpivot_query(f"({SALARIED_STAFF})", MEAN_FEATURES, "salary")}) GROUP BY ALL
"""

GENDER_COUNTS = f"""
SELECT feature, level, gender, count(*) AS employees
FROM ({unpivot_query("staff_a", COUNTED_FEATURES, "gender")}) WHERE gender IS NOT NULL GROUP BY ALL
"""

BAND_COUNTS = f"""
WITH banded AS (SELECT bands.*, gender FROM ({BANDS}) bands JOIN staff_a USING (employee))
SELECT feature, level, gender, count(*) AS employees
FROM ({unpivot_query("banded", COUNTED_BANDS, "gender")}) WHERE gender IS NOT NULL GROUP BY ALL
"""


def _box_stats_query(source_query: str, group_by: str) -> str:
    return f"""
    WITH quartered AS (
        SELECT *, quantile_cont(salary, 0.25) OVER w AS q1, quantile_cont(salary, 0.75) OVER w AS q3
        FROM ({source_query}) WINDOW w AS (PARTITION BY {group_by})
    ), fenced AS (
        SELECT *, salary BETWEEN round(q1 - 1.5 * (q3 - q1), 6) AND round(q3 + 1.5 * (q3 - q1), 6) AS inside
        FROM quartered
    )
    SELECT {group_by}, count(*) AS employees, q1, median(salary) AS median, q3,
           min(salary) FILTER (inside) AS whisker_low, max(salary) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS outliers, avg(salary) AS mean
    FROM fenced GROUP BY {group_by}, q1, q3
    """


SERVICE_BOX_STATS = _box_stats_query(
    f"""
    SELECT {SERVICE_YEARS} AS years, {five_year_band("years", 30)} AS service_band, gender, salary
    FROM ({SALARIED_STAFF}) WHERE years IS NOT NULL AND gender IS NOT NULL
    """,
    "service_band, gender",
)

FEATURE_BOX_STATS = _box_stats_query(
    unpivot_query(
        f"({SALARIED_STAFF} AND gender IS NOT NULL)", BOX_FEATURES, "gender, salary"
    ),
    "feature, level, gender",
)

SCATTER_COUNTS = f"""
WITH paid AS ({SALARIED_STAFF}), measures AS (
    SELECT salary, 'service_years' AS measure, {SERVICE_YEARS} AS x, 1 AS width FROM paid
    UNION ALL SELECT salary, 'career_level', {parse_number("career_level")}, 1 FROM paid
    UNION ALL SELECT salary, 'total_gross', {parse_number("total_gross")}, 500 FROM paid
    UNION ALL SELECT salary, 'ees_nic', ees_nic, 50 FROM paid
    UNION ALL SELECT salary, 'company_tenure', company_tenure, 1 FROM paid
)
SELECT measure, floor(x / width)::BIGINT * width AS x_from, floor(salary / 500)::BIGINT * 500 AS salary_from,
       count(*) AS employees
FROM measures WHERE x IS NOT NULL GROUP BY ALL
"""

TOP_TITLE_HOLDERS = """
WITH titled AS (
    SELECT employee, job_title, gender, salary_per_month_35ft AS salary,
           avg(salary) OVER (PARTITION BY job_title) AS title_mean
    FROM staff_a WHERE job_title IS NOT NULL
)
SELECT * FROM titled WHERE round(title_mean, 6) = (SELECT max(round(title_mean, 6)) FROM titled)
"""

HIGH_EARNERS = """
SELECT employee, main_band_range, rank_band, gender, annualised_salaries_fte, salary_annual_35_ft, total_allowances
FROM staff_extra WHERE annualised_salaries_fte > 80000
"""
