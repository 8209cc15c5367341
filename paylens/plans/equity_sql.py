"""DuckDB SQL for the results of the peer-comparison and gender pay jobs."""

from collections.abc import Sequence

from paylens.plans.cleaning_sql import CLEANED_A
from paylens.plans.loading_sql import COMPILED
from paylens.plans.prices_sql import with_adjusted_salaries
from paylens.plans.studies import PEER_COLUMNS_1_4, PEER_COLUMNS_1_5, PEER_COLUMNS_A
from paylens.plans.studies_sql import (
    PACKAGE,
    SALARIED_STAFF,
    trim_query,
    expand_template,
)

PAY_STATUS = """
CASE WHEN predicted - actual > 0.1 * actual THEN 'under' WHEN predicted - actual < -0.1 * actual THEN 'over'
     WHEN predicted IS NOT NULL THEN 'fair' END
"""


def gender_pay_aggregates(pay_column: str) -> str:
    """Return SQL aggregates for headcount and mean pay by gender, and the female-to-male pay ratio."""
    return f"""
    count(*) FILTER (gender = 'Female') AS women, count(*) FILTER (gender = 'Male') AS men,
    avg({pay_column}) FILTER (gender = 'Female') AS female_mean, avg({pay_column}) FILTER (gender = 'Male') AS male_mean,
    female_mean / nullif(male_mean, 0) AS pay_ratio
    """


def _peer_labels_query(
    source_query: str, pay_column: str, peer_columns: Sequence[str]
) -> str:
    return f"""
    WITH compared AS (
        SELECT employee, gender, {pay_column},
               {expand_template(f"if(@ IS NULL, NULL, avg({pay_column}) OVER (PARTITION BY @)) AS norm_salary_@", peer_columns)}
        FROM ({source_query}) WHERE {pay_column} IS NOT NULL
    ), expected AS (
        SELECT *, list_avg([{expand_template("norm_salary_@", peer_columns)}]) AS quasi_predicted,
               {pay_column} - quasi_predicted AS raw_difference
        FROM compared
    ), scaled AS (
        SELECT *, 2 * (raw_difference - min(raw_difference) OVER ())
                  / coalesce(nullif(max(raw_difference) OVER () - min(raw_difference) OVER (), 0), 1) - 1 AS sd
        FROM expected
    )
    SELECT *, CASE WHEN sd < -0.6 THEN 'underpaid' WHEN sd > -0.45 THEN 'overpaid'
                   WHEN sd IS NOT NULL THEN 'fairly_paid' END AS pay_label,
           (sd > -0.45)::INT - (sd < -0.6)::INT AS numeric_pay_label
    FROM scaled
    """


PEER_LABELS_1_4 = _peer_labels_query(
    f"SELECT *, {PACKAGE} AS package FROM staff_1_4", "package", PEER_COLUMNS_1_4
)
PEER_LABELS_1_5 = _peer_labels_query(
    "SELECT * FROM staff_1_5", "annual_salary", PEER_COLUMNS_1_5
)
PEER_LABELS_A = _peer_labels_query(SALARIED_STAFF, "salary", PEER_COLUMNS_A)

CLOSEST_TO_EXPECTED = f"""
SELECT employee, salary, quasi_predicted FROM ({PEER_LABELS_A})
QUALIFY round(abs(raw_difference), 6) = min(round(abs(raw_difference), 6)) OVER ()
"""

LABEL_DISTRIBUTION = f"""
SELECT pay_label, gender, count(*) AS employees, count(*) / sum(count(*)) OVER (PARTITION BY gender) AS gender_share,
       min(sd) AS sd_min, quantile_cont(sd, 0.25) AS q1, median(sd) AS median, quantile_cont(sd, 0.75) AS q3,
       max(sd) AS sd_max
FROM ({PEER_LABELS_1_5}) WHERE sd IS NOT NULL AND gender IS NOT NULL GROUP BY pay_label, gender
"""

EQUITY_METRICS = f"""
WITH scored AS (
    SELECT if(gender IN ('Female', 'Male'), gender, 'Other') AS own_group, package AS actual,
           quasi_predicted AS predicted, {PAY_STATUS} AS status
    FROM ({PEER_LABELS_1_4}) WHERE quasi_predicted IS NOT NULL
), figures AS (
    SELECT coalesce(own_group, 'All') AS gender_group, count(*) AS employees,
           {expand_template("count(*) FILTER (status = '@') AS @_count", ["under", "fair", "over"])},
           avg(actual) AS mean_actual, avg(predicted) AS mean_predicted,
           sum(actual) AS total_actual, sum(predicted) AS total_predicted,
           sum(predicted - actual) AS total_difference,
           if(min(actual) < max(actual), 1 - avg((actual - predicted) ** 2) / var_pop(actual), NULL) AS r2
    FROM scored GROUP BY ROLLUP (own_group) HAVING count(*) > 0
)
SELECT * EXCLUDE (r2),
       {expand_template("mean_@ / (SELECT nullif(mean_@, 0) FROM figures WHERE gender_group = 'Male') AS @_ratio",
             ["actual", "predicted"])},
       r2
FROM figures
"""

CLIENT_GENDER_RATIOS = f"""
SELECT coalesce(own_client, 'all') AS client, location, {gender_pay_aggregates("salary_annual")}
FROM (SELECT * RENAME (client AS own_client) FROM ({COMPILED}))
WHERE location IS NOT NULL AND salary_annual IS NOT NULL AND gender IN ('Female', 'Male')
GROUP BY location, ROLLUP (own_client)
"""

DIVISION_GENDER_RATIOS = f"""
WITH restated AS MATERIALIZED (
    SELECT *, round(consumer_salary, 6) AS adjusted FROM ({with_adjusted_salaries(f"({CLEANED_A})")})
)
SELECT division, women, men, pay_ratio, adjusted_ratio
FROM (
    SELECT division, {gender_pay_aggregates("salary")},
           avg(adjusted) FILTER (gender = 'Female') / nullif(avg(adjusted) FILTER (gender = 'Male'), 0)
           AS adjusted_ratio
    FROM ({trim_query("restated", "adjusted")})
    WHERE division IS NOT NULL AND gender IN ('Female', 'Male') GROUP BY division
)
"""
