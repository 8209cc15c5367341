"""DuckDB SQL for the results of the cleaning jobs."""

from paylens.plans import clients
from paylens.plans.studies_sql import expand_template, all_not_null
from paylens.sources.schemas import ALLOWANCE_COLUMNS, EXTRACT_COLUMNS


def _round_to_pence(amount: str) -> str:
    return f"round_even(({amount}) * 100, 0) / 100"


def _parse_date(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{1,5}}') THEN DATE '1899-12-30' + {column}::INT
                    WHEN regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                    THEN try_strptime({column}, '%d/%m/%Y')::DATE END"""


def _columns(client: str, *excluded: str) -> list[str]:
    return [name for name in EXTRACT_COLUMNS[client] if name not in excluded]


def _with_sparse_flags(table: str, columns: list[str]) -> str:
    return f"""SELECT *, {expand_template('avg(("@" IS NULL)::INT) OVER () >= 0.4 AS sparse_@', columns)} FROM {table}"""


def _completeness_predicate(columns: list[str]) -> str:
    return expand_template('(sparse_@ OR "@" IS NOT NULL)', columns, " AND ")


def _output_select_list(
    column_types: dict[str, str], columns: list[str], null_check_columns: list[str]
) -> str:
    expressions = {
        name: (
            _round_to_pence(name)
            if column_types.get(name, "double") == "double"
            else f'"{name}"'
        )
        for name in columns
    }
    return ", ".join(
        (
            f'CASE WHEN NOT sparse_{name} THEN {expr} END AS "{name}"'
            if name in null_check_columns
            else f'{expr} AS "{name}"'
        )
        for name, expr in expressions.items()
    )


CLEANED_1_4 = f"""
SELECT line_no,
       {_round_to_pence("total_allowances_inc_commission_for_apr_per_month")} AS total_allowances,
       {_round_to_pence("commission_annual")} AS commission_annual, commission_annual > 0 AS commission_tf,
       {_round_to_pence("bonus_annual")} AS bonus_annual, bonus_annual > 0 AS bonus_tf,
       {_round_to_pence("total_bonus_recipients_only")} AS total_bonus_commission,
       {_round_to_pence("pt")} AS weekly_hours,
       {_round_to_pence("salary_pa")} AS annual_salary,
       {_round_to_pence("actual_salary_tp")} AS monthly_salary,
       {_round_to_pence("salary_pa / (52 * nullif(pt, 0))")} AS hourly_salary,
       division, team, location, category, support_banding, fee_earner_banding, gender, age, ethnic_category
FROM payroll_1_4
WHERE {all_not_null(_columns("1.4", "start_date_of_last_position"))}
"""

CLEANED_1_5 = f"""
WITH dated AS (
    SELECT *, {_parse_date("continuous_service_date")} AS joined, {_parse_date("birth_date")} AS born FROM payroll_1_5
)
SELECT line_no,
       {_round_to_pence("hourly_pay")} AS hourly_salary,
       {_round_to_pence("hourly_pay * 35 * 52")} AS annual_salary,
       {_round_to_pence("hourly_pay * 35 * 52 + aggregate_bonus")} AS total_package,
       if(bonus_without_voucher > 0 OR aggregate_bonus > 0, 'True', 'False') AS bonus_tf,
       {_round_to_pence("bonus_without_voucher")} AS bonus_non_voucher,
       {_round_to_pence("aggregate_bonus")} AS total_bonus,
       {_round_to_pence("full_time_equivalent")} AS full_time_equivalent,
       gender, location, division, category, post_name, job_level, job_group,
       joined::TIMESTAMP AS length_service,
       greatest(2022 - year(joined), 0)::INT AS years_service,
       greatest(2022 - year(born), 0)::INT AS age,
       ethnic_origin, ethnic_grouping, white_vs_bame AS white_bame
FROM dated
WHERE full_pay_relevant_employee AND {all_not_null(["joined", "born", *_columns("1.5", *clients.IGNORED_1_5)])}
"""

_DERIVED_COLUMNS_A = [
    "city",
    "salary_per_week_35ft",
    "salary_per_month_35ft",
    "salary_annual_35ft",
]
_RAW_NULL_CHECK_COLUMNS_A = _columns("a", *clients.IGNORED_A, *clients.AMOUNT_MARKERS_A)
_NULL_CHECK_COLUMNS_A = _RAW_NULL_CHECK_COLUMNS_A + _DERIVED_COLUMNS_A
_OUTPUT_COLUMNS_A = [
    *_columns("a", *clients.IGNORED_A, *clients.UNPUBLISHED_A),
    *_DERIVED_COLUMNS_A,
    "salary_plus_bonus_35ft",
]
_CLEANING_CTES_A = f"""
WITH lines AS (
    SELECT *, min(line_no) OVER (PARTITION BY {expand_template('"@"', _columns("a"))}) AS first_line_no,
           coalesce(location IN (SELECT site FROM site_list), false) AS listed
    FROM payroll_a
), derived AS (
    SELECT * REPLACE ({expand_template("coalesce(@, 'Unknown') AS @", clients.UNKNOWN_IF_MISSING_A)}),
           string_split(location, ' ')[if(contains(location, '-'), 1, -1)] AS city,
           hourly_equivalent * 35 AS salary_per_week_35ft,
           salary_per_week_35ft * 52 AS salary_annual_35ft,
           salary_annual_35ft / 12 AS salary_per_month_35ft,
           salary_annual_35ft + total_bonus_amount AS salary_plus_bonus_35ft
    FROM lines WHERE line_no = first_line_no AND listed
), flagged AS ({_with_sparse_flags("derived", _NULL_CHECK_COLUMNS_A)})
"""

CLEANED_A = f"""
{_CLEANING_CTES_A}
SELECT line_no, {_output_select_list({**EXTRACT_COLUMNS["a"], "city": "string"}, _OUTPUT_COLUMNS_A, _NULL_CHECK_COLUMNS_A)}
FROM flagged WHERE {_completeness_predicate(_NULL_CHECK_COLUMNS_A)}
"""

REJECTED_LINES_A = f"""
{_CLEANING_CTES_A}
SELECT line_no, 'duplicate' AS reason, first_line_no, NULL AS null_columns FROM lines WHERE line_no > first_line_no
UNION ALL
SELECT line_no, 'site', NULL, NULL FROM lines WHERE line_no = first_line_no AND NOT listed
UNION ALL
SELECT line_no, 'incomplete', NULL,
       concat_ws(',', {expand_template("""if(sparse_@ OR "@" IS NOT NULL, NULL, '@')""", sorted(_RAW_NULL_CHECK_COLUMNS_A))})
FROM flagged WHERE NOT ({_completeness_predicate(_NULL_CHECK_COLUMNS_A)})
"""

_DERIVED_COLUMNS_EXTRA = [
    "total_allowances",
    "hourly_pay",
    "salary_per_week",
    "salary_per_month",
    "salary_annual_35_ft",
]
_NULL_CHECK_COLUMNS_EXTRA = (
    _columns("extra", *clients.IGNORED_EXTRA) + _DERIVED_COLUMNS_EXTRA
)
_OUTPUT_COLUMNS_EXTRA = [
    name for name in _NULL_CHECK_COLUMNS_EXTRA if name not in clients.UNPUBLISHED_EXTRA
]

CLEANED_EXTRA = f"""
WITH paid AS (
    SELECT * REPLACE ({expand_template("coalesce(@, 0) AS @", ALLOWANCE_COLUMNS)}) FROM payroll_extra
), derived AS (
    SELECT *, {" + ".join(ALLOWANCE_COLUMNS)} AS total_allowances,
           monthly_pay_basic / (4 * nullif(actual_worked_hours, 0)) AS hourly_pay,
           hourly_pay * 35 AS salary_per_week,
           salary_per_week * 52 AS salary_annual_35_ft,
           salary_annual_35_ft / 12 AS salary_per_month
    FROM paid
), flagged AS ({_with_sparse_flags("derived", _NULL_CHECK_COLUMNS_EXTRA)})
SELECT line_no, {_output_select_list(EXTRACT_COLUMNS["extra"], _OUTPUT_COLUMNS_EXTRA, _NULL_CHECK_COLUMNS_EXTRA)}
FROM flagged WHERE {_completeness_predicate(_NULL_CHECK_COLUMNS_EXTRA)}
"""
