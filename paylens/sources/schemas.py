"""Schemas of the raw inputs, as mappings from column name to Spark type."""

from collections.abc import Mapping


def _parse_columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# The allowances that the public-sector employer pays on top of basic pay.
ALLOWANCE_COLUMNS = (
    "z1_allowance",
    "z2_allowance",
    "flexi_allowance",
    "flexi_comms_off",
    "doi_flexi",
    "driver_flexi",
    "market_allowance",
    "shift_disturbance_allowance",
    "sat_prem_x_5",
    "sun_premium",
    "additional_hours_p_t",
    "deputising_allowance",
    "skill_supplement",
    "typing_proficiency",
    "overtime",
    "childcare",
    "service_related_pay",
    "location_allowance",
    "all_included_premium",
    "all_other_included_items",
    "flexibility_allowance",
)

# The schema of each client's extract. Stored extracts also have a leading line_no column.
EXTRACT_COLUMNS = {
    "1.4": _parse_columns("""
        staff_ref bigint, total_allowances_inc_commission_for_apr_per_month double, commission_annual double,
        bonus_annual double, total_bonus_recipients_only double, pt double, salary_pa double,
        actual_salary_tp double, hours_pw double, mat int, start_date_of_last_position string,
        cost_centre string, contract_type string, division string, team string, location string,
        category string, support_banding string, fee_earner_banding string, gender string,
        ethnic_category string, age int
    """),
    "1.5": _parse_columns("""
        employee_ref bigint, relevant_employee boolean, full_pay_relevant_employee boolean, hourly_pay double,
        bonus_without_voucher double, aggregate_bonus double, gender string, location string,
        new_location string, division string, department string, category string, full_time_equivalent double,
        continuous_service_date string, birth_date string, post_name string, ethnic_origin string,
        ethnic_grouping string, job_level string, job_group int, white_vs_bame string,
        qualification_date string, notes string
    """),
    "a": _parse_columns("""
        payroll_number bigint, manager_payroll_number bigint, effective_status string, division string,
        groups string, area string, team string, location string, job_title string, status string,
        category string, join_date string, company_tenure double, service_length string, pay_amount double,
        hourly_equivalent double, notice_rule string, ethnic_origin string, nationality string, gender string,
        disabled string, work_style string, hours_per_week string, days_per_week double, contract string,
        appointment_type string, marital_status string, qualified_solicitor string, career_level string,
        role_level string, benefit_level string, full_time_equivalent double, currency string, ft_hours double,
        ft_pay_amount double, wp_description string, career_effective_date string, career_change_reason string,
        pay_from_date string, pay_change_reason string, non_executive_director string, payroll_name string,
        tax double, net_pay double, basic_pay_nl_uk double, payroll string, post_name string,
        arc_pension double, auto_daily_rate double, auto_hourly_rate double, ees_nic double, total_gross double,
        total_bonus_amount double, pension_level string, ees_pension double, leaving_date string,
        car_allowance double, hr_comment string
    """),
    "extra": {
        **_parse_columns("""
            unique_id bigint, main_band_range string, rank_band string, pay_point int, monthly_pay_basic double,
            gender string, disability string, age int, actual_worked_hours double, full_time_equivalent double,
            ft_pt string, service_start_date int, length_of_service double, ethnicity string,
            ethnic_origin string
        """),
        **dict.fromkeys(ALLOWANCE_COLUMNS, "double"),
        **_parse_columns(
            "annualised_salaries_fte double, spec_location_allowance double, temporary_rank string"
        ),
    },
}

PRICE_PAGE_COLUMNS = _parse_columns(
    "page_id bigint, city string, url string, fetched_at timestamp, html string"
)


def get_stored_extract_columns(client: str) -> dict[str, str]:
    return {"line_no": "bigint", **EXTRACT_COLUMNS[client]}


def get_extract_table_name(client: str) -> str:
    """Return the table name for a client's raw extract."""
    return f"payroll_{client.replace('.', '_')}"


def get_staff_table_name(client: str) -> str:
    """Return the table name for a client's loaded employee records."""
    return f"staff_{client.replace('.', '_')}"
