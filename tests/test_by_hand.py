"""Test jobs on synthetic rows against hand-computed results. No column list or formula is reused from the library."""

import datetime

import pandas as pd
import pytest

from paylens.plans import cleaning, equity, preparation
from tests.tables import read_export, write_rows

CLEANED_COLUMNS_1_4 = """total_allowances commission_annual commission_tf bonus_annual bonus_tf total_bonus_commission
    weekly_hours annual_salary monthly_salary hourly_salary division team location category support_banding
    fee_earner_banding gender age ethnic_category""".split()
CLEANED_COLUMNS_1_5 = """hourly_salary annual_salary total_package bonus_tf bonus_non_voucher total_bonus full_time_equivalent
    gender location division category post_name job_level job_group length_service years_service age ethnic_origin
    ethnic_grouping white_bame""".split()
CLEANED_COLUMNS_A = """division groups area team location job_title status category join_date company_tenure service_length
    pay_amount hourly_equivalent notice_rule ethnic_origin nationality gender disabled work_style hours_per_week
    days_per_week contract appointment_type marital_status qualified_solicitor career_level role_level benefit_level
    full_time_equivalent currency ft_hours ft_pay_amount wp_description career_effective_date career_change_reason
    pay_from_date pay_change_reason non_executive_director payroll_name tax net_pay basic_pay_nl_uk payroll post_name
    arc_pension auto_daily_rate auto_hourly_rate ees_nic total_gross total_bonus_amount city salary_per_week_35ft
    salary_per_month_35ft salary_annual_35ft salary_plus_bonus_35ft""".split()
CLEANED_COLUMNS_EXTRA = """main_band_range rank_band pay_point monthly_pay_basic gender disability age actual_worked_hours
    full_time_equivalent ft_pt service_start_date length_of_service ethnicity ethnic_origin z1_allowance z2_allowance
    flexi_allowance flexi_comms_off doi_flexi driver_flexi market_allowance shift_disturbance_allowance sat_prem_x_5
    sun_premium additional_hours_p_t deputising_allowance skill_supplement typing_proficiency overtime childcare
    service_related_pay location_allowance all_included_premium all_other_included_items flexibility_allowance
    annualised_salaries_fte total_allowances hourly_pay salary_per_week salary_per_month salary_annual_35_ft""".split()

FULL_TIME = {
    "weekly_hours": 35.0,
    "total_allowances": 0.0,
    "bonus_annual": 0.0,
    "commission_annual": 0.0,
}


@pytest.fixture
def table(tmp_path, small_source):
    """Return a function that writes a table from column names and rows; other columns use ``shared_values`` or defaults."""

    def write_table(name: str, columns: str, *rows: tuple, **shared_values) -> str:
        records = [
            shared_values | dict(zip(columns.split(), row, strict=True)) for row in rows
        ]
        return write_rows(tmp_path / "source", small_source, name, records)

    return write_table


def collect_sorted_rows(df, columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(columns.split()).collect()))


@pytest.fixture
def extract_1_4(table) -> str:
    return table(
        "payroll_1_4",
        "line_no salary_pa pt bonus_annual commission_annual cost_centre location mat",
        (30, 36_400.0, 35.0, 0.125, 0.0, "007", "North", 0),
        (10, 26_000.0, 0.0, -5.0, 10.0, "", "North", 1),
        (20, 52_000.0, 40.0, 0.0, 0.0, None, "South", 0),
    )


def test_cleaning_client_1_4(spark, extract_1_4, tmp_path):
    cleaned_df = cleaning.clean_client_1_4(spark, extract_1_4, tmp_path / "out")
    assert cleaned_df.columns == ["line_no", *CLEANED_COLUMNS_1_4]
    assert collect_sorted_rows(
        cleaned_df, "line_no hourly_salary bonus_annual bonus_tf commission_tf"
    ) == [(10, None, -5.0, False, True), (30, 20.0, 0.12, True, False)]
    assert sorted(
        read_export(tmp_path / "out" / "distinct_values").itertuples(index=False)
    ) == [("location", "North"), ("location", "South"), ("mat", "0"), ("mat", "1")]


def test_cleaning_client_1_5(spark, table):
    folder = table(
        "payroll_1_5",
        "line_no full_pay_relevant_employee hourly_pay aggregate_bonus continuous_service_date birth_date",
        (1, True, 10.0, 500.0, "43831", "31/12/1990"),
        (2, True, 20.0, 0.0, "01/06/2022", "25569"),
        (3, False, 10.0, 0.0, "43831", "25569"),
        (4, True, 10.0, 0.0, "31/02/2020", "25569"),
        bonus_without_voucher=0.0,
    )
    cleaned_df = cleaning.clean_client_1_5(spark, folder)
    assert cleaned_df.columns == ["line_no", *CLEANED_COLUMNS_1_5]
    assert collect_sorted_rows(
        cleaned_df, "line_no annual_salary total_package bonus_tf years_service age"
    ) == [
        (1, 18_200.0, 18_700.0, "True", 2, 32),
        (2, 36_400.0, 36_400.0, "False", 0, 52),
    ]
    assert cleaned_df.selectExpr("date(min(length_service))").first()[
        0
    ] == datetime.date(2020, 1, 1)


def test_cleaning_client_a(spark, table):
    table("site_list", "site", ("Leeds - Mill",), ("Hub York",))
    folder = table(
        "payroll_a",
        "line_no payroll_number location hourly_equivalent gender total_bonus_amount team area",
        (5, 1, "Leeds - Mill", 12.0, None, None, "T", None),
        (2, 1, "Leeds - Mill", 12.0, None, None, "T", None),
        (3, 2, "Leeds - Mill", 12.0, None, None, "T", None),
        (4, 3, "Hub York", 30.0, "Male", 400.0, "T", "A"),
        (6, 4, "Hub York", 30.0, "Male", 400.0, None, "A"),
        (7, 5, "Elsewhere", 30.0, "Male", 400.0, "T", "A"),
    )
    cleaned_df = cleaning.clean_client_a(spark, folder)
    assert cleaned_df.columns == ["line_no", *CLEANED_COLUMNS_A]
    assert collect_sorted_rows(
        cleaned_df,
        "line_no city gender area salary_per_month_35ft salary_plus_bonus_35ft",
    ) == [
        (2, "Leeds", "Unknown", None, 1820.0, None),
        (3, "Leeds", "Unknown", None, 1820.0, None),
        (4, "York", "Male", None, 4550.0, 55_000.0),
    ]


def test_cleaning_public_sector_client(spark, table):
    null_allowances = dict.fromkeys(CLEANED_COLUMNS_EXTRA[14:35])
    folder = table(
        "payroll_extra",
        "line_no monthly_pay_basic actual_worked_hours overtime childcare",
        (1, 1920.0, 40.0, -10.0, 25.0),
        (2, 1920.0, 0.0, None, None),
        (3, 1200.0, 10.0, None, None),
        **null_allowances,
    )
    cleaned_df = cleaning.clean_client_extra(spark, folder)
    assert cleaned_df.columns == ["line_no", *CLEANED_COLUMNS_EXTRA]
    assert collect_sorted_rows(
        cleaned_df,
        "line_no total_allowances childcare hourly_pay salary_per_week salary_annual_35_ft",
    ) == [(1, 15.0, 25.0, 12.0, 420.0, 21_840.0), (3, 0.0, 0.0, 30.0, 1050.0, 54_600.0)]


def test_peer_labels(spark, table):
    folder = table(
        "staff_1_4",
        "employee annual_salary weekly_hours team category",
        (1, 100.0, 35.0, "A", "X"),
        (2, 150.0, 17.5, "A", "Y"),
        (3, 500.0, 35.0, "B", "Y"),
        (4, 900.0, 35.0, None, None),
        (5, 900.0, 0.0, "A", "X"),
        **FULL_TIME | {"division": None, "age": None},
    )
    scored_df = equity.quasi_labels_1_4(spark, folder)
    assert collect_sorted_rows(
        scored_df,
        "package norm_salary_team norm_salary_category quasi_predicted sd pay_label",
    ) == [
        (100.0, 200.0, 100.0, 150.0, -1.0, "underpaid"),
        (300.0, 200.0, 400.0, 300.0, 0.0, "overpaid"),
        (500.0, 500.0, 400.0, 450.0, 1.0, "overpaid"),
        (900.0, None, None, None, None, None),
    ]


def test_scored_export_places_each_peer_mean_after_its_grouping_column(
    spark, table, tmp_path
):
    folder = table(
        "staff_1_5",
        "employee annual_salary age",
        (1, 10.0, 30),
        (2, 30.0, 30),
        (3, 80.0, 40),
    )
    equity.quasi_labels_1_5(spark, folder, tmp_path / "out")
    export = read_export(tmp_path / "out" / "scored").sort_values("employee")
    for (
        name
    ) in "location division post_name job_level job_group category age years_service".split():
        assert export.columns[export.columns.get_loc(name) + 1] == f"norm_salary_{name}"
    assert export.norm_salary_age.tolist() == ["20.0", "20.0", "80.0"] and set(
        CLEANED_COLUMNS_1_5
    ) < set(export)


def test_feature_matrix(spark, table):
    folder = table(
        "staff_1_4",
        "employee annual_salary category age team",
        (1, 1.0, "trimmed", 99, "trimmed"),
        (2, 20.0, "b", 20, "z"),
        (3, 30.0, "B", 30, "y"),
        (4, 40.0, None, 60, "x"),
        (5, 50.0, "a", 20, "x"),
        (6, 999.0, "trimmed", 1, "trimmed"),
        **FULL_TIME,
    )
    assert collect_sorted_rows(
        preparation.feature_matrix_1_4(spark, folder), "target features"
    ) == [
        (20.0, [0, 1, 0, 1, 0]),
        (30.0, [0, 0, 0.25, 0.5, 0]),
        (40.0, [0, 0, 1, 0, 0]),
        (50.0, [1, 0, 0, 0, 0]),
    ]


def test_tukey_outlier_fences(spark, table, tmp_path):
    salaries = [None, 70.0, 90.0, 100.0, 105.0, 110.0, 115.0, 120.0, 179.0, 180.0]
    folder = table("staff_a", "employee salary_per_month_35ft", *enumerate(salaries))
    outliers_df = preparation.tukey_outliers(spark, folder, tmp_path / "out").where(
        "possible"
    )
    assert collect_sorted_rows(outliers_df, "salary q1 q3 probable") == [
        (70, 100, 120, False),
        (179, 100, 120, False),
        (180, 100, 120, True),
    ]
    assert sorted(
        pd.read_parquet(tmp_path / "out" / "without_probable_outliers").employee
    ) == list(range(9))
