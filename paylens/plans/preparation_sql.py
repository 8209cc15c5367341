"""DuckDB SQL equivalents of the data preparation jobs."""

from paylens.plans.preparation import CATEGORICAL_FEATURES_A
from paylens.plans.prices_sql import with_adjusted_salaries
from paylens.plans.studies import NUMERIC_FEATURES_1_5, STUDY_1_4, STUDY_A
from paylens.plans.studies_sql import (
    PACKAGE,
    PACKAGE_RANGE_STARTS,
    SERVICE_YEARS,
    trim_query,
    expand_template,
    all_not_null,
    five_year_band,
    parse_number,
    unpivot_query,
)
from paylens.settings import Features

BANDS = f"""
WITH figures AS (
    SELECT *, {SERVICE_YEARS} AS service_years, salary_per_month_35ft AS pay, floor(pay / 1000)::BIGINT AS thousands,
           if(company_tenure < 1, 0, floor(company_tenure)) AS whole_tenure,
           CASE WHEN pay < 1500 THEN '<1500' WHEN pay < 2000 THEN '1500-2000'
                WHEN pay < 10000 THEN thousands || '000-' || (thousands + 1) || '000'
                WHEN pay < 15000 THEN '10000-15000' WHEN pay >= 15000 THEN '15000<' END AS pay_band_gapless
    FROM staff_a
)
SELECT employee, service_years, {five_year_band("service_years", 30)} AS service_band,
       {five_year_band("company_tenure", 25)} AS tenure_band,
       {five_year_band("whole_tenure", 25)} AS tenure_band_gapless,
       replace(pay_band_gapless, '9000-10000', '15000<') AS pay_band, pay_band_gapless,
       {parse_number("total_bonus_amount")} AS bonus, bonus IS NOT NULL AS has_bonus,
       {expand_template(parse_number("@") + " AS @", ["role_level", "career_level", "hours_per_week"])}
FROM figures
"""

PACKAGE_RANGES = f"""
SELECT employee, round(annual_salary * 35 / nullif(weekly_hours, 0), 6) AS salary_fte, package, narrow_range,
       CASE WHEN range_start BETWEEN 220 AND 9999 THEN '220 - 9999'
            WHEN range_start BETWEEN 10 AND 219 THEN broad_start || ' - ' || (broad_start + 29) END AS broad_range
FROM (SELECT *, (range_start - 10) // 30 * 30 + 10 AS broad_start FROM ({PACKAGE_RANGE_STARTS}))
"""

TRIMMED_STAFF = f"""
SELECT employee, gender, ft_pay_amount,
       (SELECT quantile_cont(ft_pay_amount, 0.05) FROM staff_a) AS low_bound,
       (SELECT quantile_cont(ft_pay_amount, 0.95) FROM staff_a) AS high_bound
FROM ({trim_query("staff_a", "ft_pay_amount")})
"""

_OUTLIER_PREDICATE_TEMPLATE = "coalesce(salary <= round(q1 - @ * (q3 - q1), 6) OR salary >= round(q3 + @ * (q3 - q1), 6), false)"

OUTLIER_FLAGS = f"""
SELECT *, {expand_template(_OUTLIER_PREDICATE_TEMPLATE, ["1.5"])} AS possible, {expand_template(_OUTLIER_PREDICATE_TEMPLATE, ["3"])} AS probable
FROM (
    SELECT employee, salary_per_month_35ft AS salary,
           quantile_cont(salary, 0.25) OVER () AS q1, quantile_cont(salary, 0.75) OVER () AS q3
    FROM staff_a
)
"""

_RAW_VALUE_TEMPLATE = (
    "SELECT employee, '@' AS column_name, @::DOUBLE AS raw_value FROM staff_1_5"
)

SCALED_FEATURES = f"""
SELECT *, if(min(raw_value) OVER w = max(raw_value) OVER w, 0 * raw_value,
             (raw_value - min(raw_value) OVER w) / (max(raw_value) OVER w - min(raw_value) OVER w)) AS min_max,
       if(min(raw_value) OVER w = max(raw_value) OVER w, 0 * raw_value,
          (raw_value - avg(raw_value) OVER w) / stddev_pop(raw_value) OVER w) AS z_population,
       if(min(raw_value) OVER w = max(raw_value) OVER w, 0 * raw_value,
          (raw_value - avg(raw_value) OVER w) / stddev_samp(raw_value) OVER w) AS z_sample
FROM ({expand_template(_RAW_VALUE_TEMPLATE, NUMERIC_FEATURES_1_5, " UNION ALL ")})
WINDOW w AS (PARTITION BY column_name)
"""

LABEL_CODES = f"""
SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY level) - 1 AS code, count(*) AS employees
FROM ({unpivot_query("staff_a", CATEGORICAL_FEATURES_A, "employee")}) GROUP BY feature, level
"""


def _feature_matrix_query(target_query: str, features: Features) -> str:
    (one_hot_column,) = features.one_hot
    code_exprs = expand_template(
        'dense_rank() OVER (ORDER BY "@" NULLS LAST) - 1 AS code_@',
        [one_hot_column, *features.coded],
    )
    scaled_exprs = expand_template(
        "coalesce((@ - min(@) OVER ()) / nullif(max(@) OVER () - min(@) OVER (), 0), 0)",
        [*features.numeric, *[f"code_{name}" for name in features.coded]],
    )
    return f"""
    WITH complete AS (SELECT * FROM ({target_query}) WHERE {all_not_null(["target", *features.numeric, *features.coded])}),
    coded AS (
        SELECT *, {code_exprs}, count(DISTINCT {one_hot_column}) OVER () AS levels FROM ({trim_query("complete", "target")})
    )
    SELECT employee, target,
           list_concat([(slot = code_{one_hot_column})::DOUBLE FOR slot IN range(1, levels)], [{scaled_exprs}]) AS features
    FROM coded
    """


_BONUS = parse_number("total_bonus_amount")
_TARGETS_A = f"""
SELECT *, round(consumer_salary + if(count({_BONUS}) OVER () = count(total_bonus_amount) OVER (), {_BONUS}, 0), 6)
          AS target
FROM ({with_adjusted_salaries("staff_a")})
"""

FEATURE_MATRIX_1_4 = _feature_matrix_query(
    f"SELECT *, round({PACKAGE}, 6) AS target FROM staff_1_4", STUDY_1_4.features
)
FEATURE_MATRIX_A = _feature_matrix_query(_TARGETS_A, STUDY_A.features)
