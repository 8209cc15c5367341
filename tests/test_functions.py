"""Test column expressions on edge cases and boundary values."""

import datetime
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from paylens.functions import bands, dates, markup, numbers, pay, text

DAY = datetime.date

CASES = {
    "halves to even": (
        partial(numbers.rounded, places=2),
        "double",
        {0.125: 0.12, 0.375: 0.38, -0.125: -0.12},
    ),
    "decimal text": (
        numbers.decimal_number,
        "string",
        {
            " +1.50 ": 1.5,
            "-3": -3.0,
            "1e3": None,
            "NaN": None,
            "1,200": None,
            "": None,
            "5.": None,
            "7\n": None,
        },
    ),
    "spreadsheet dates": (
        dates.spreadsheet_date,
        "string",
        {
            "43831": DAY(2020, 1, 1),
            "0": DAY(1899, 12, 30),
            "29/02/2020": DAY(2020, 2, 29),
            "29/02/2021": None,
            "1/1/2020": None,
            "123456": None,
            " 43831": None,
            "01/01/0000": None,
            "tbc": None,
        },
    ),
    "year ends": (
        partial(dates.year_ends_since, as_of=DAY(2021, 3, 1)),
        "date",
        {
            DAY(1990, 6, 15): 31,
            DAY(2020, 12, 31): 1,
            DAY(2021, 1, 1): 0,
            DAY(2030, 1, 1): 0,
        },
    ),
    "year ends on a year end": (
        partial(dates.year_ends_since, as_of=DAY(2021, 12, 31)),
        "date",
        {DAY(1990, 6, 15): 32, DAY(2021, 12, 31): 1},
    ),
    "whole years": (
        dates.whole_service_years,
        "string",
        {"3 years": 3, "12": 12, "3.5 years": None, " 3": None},
    ),
    "fractional years": (
        dates.fractional_service_years,
        "string",
        {
            "3 years 4 months": 3.33,
            "1 year 1 month": 1.08,
            "7 months": None,
            "3 years 4 months ": None,
        },
    ),
    "service bands": (
        bands.service_band,
        "int",
        {0: "<1", 1: "1-5", 5: "1-5", 6: "6-10", 30: "26-30", 31: "30<"},
    ),
    "legacy tenure": (
        bands.legacy_tenure_band,
        "double",
        {0.0: "<1", 0.5: "25<", 5.5: "25<", 25.0: "21-25"},
    ),
    "tenure": (
        bands.tenure_band,
        "double",
        {-1.0: "<1", 0.5: "<1", 5.5: "1-5", 25.9: "21-25", 26.0: "25<"},
    ),
    "legacy pay bands": (
        bands.legacy_pay_band,
        "double",
        {8999.99: "8000-9000", 9000.0: "15000<", 1e4: "10000-15000"},
    ),
    "pay bands": (
        bands.pay_band,
        "double",
        {1499.99: "<1500", 1500.0: "1500-2000", 9e3: "9000-10000", 15e3: "15000<"},
    ),
    "narrow ranges": (
        bands.narrow_range,
        "double",
        {39999.9: "30 - 40", 4e4: "40 - 50", -5.0: "0 - 10", -1e4: "-10 - 0"},
    ),
    "broad ranges": (
        bands.broad_range,
        "double",
        {9999.0: None, 39999.0: "10 - 39", 22e4: "220 - 9999", 1e7: None},
    ),
    "pay labels": (
        pay.pay_label,
        "double",
        {
            -0.61: "underpaid",
            -0.6: "fairly_paid",
            -0.45: "fairly_paid",
            -0.44: "overpaid",
        },
    ),
    "site cities": (
        text.site_city,
        "string",
        {"Leeds - Mill": "Leeds", "Hub York": "York", "Port-Ash Quay": "Port-Ash"},
    ),
    "city keys": (
        text.city_key,
        "string",
        {"Éire Desk": "éire", " Leeds": "", "YORK": "york"},
    ),
    "headers": (
        text.column_name,
        "string",
        {"PT?": "pt", "Total Bonus\n(Recipients\nonly)": "total_bonus_recipients_only"},
    ),
    "cell texts": (
        markup.cell_text,
        "string",
        {
            " <b a='>'>Fish</b> &amp;lt; chips&nbsp;": "Fish &lt; chips",
            "1 < 2 &#163;&#xA3;&apos;": "1 < 2 ££'",
        },
    ),
    "pounds": (
        markup.pounds,
        "string",
        {"1,200.50\xa0£": 1200.5, "£3": 3.0, "3": None, "? £": None, "£ 3": None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression_handles_edge_cases_and_nulls(spark, case):
    function, data_type, expected = CASES[case]
    df = spark.createDataFrame(
        [(value,) for value in [*expected, None]], f"value {data_type}"
    )
    assert dict(df.select("value", function(col("value"))).collect()) == {
        **expected,
        None: None,
    }


def test_status_is_fair_exactly_on_the_threshold(spark):
    df = spark.createDataFrame(
        [(110.0,), (110.5,), (90.0,), (89.5,), (None,)], "predicted double"
    )
    statuses = df.select(pay.pay_status(lit(100.0), col("predicted")))
    assert [row[0] for row in statuses.collect()] == [
        "fair",
        "under",
        "fair",
        "over",
        None,
    ]


def test_formatted_money_has_no_separators_exponents_or_negative_zero(spark):
    df = spark.createDataFrame([(12345678.5,), (-0.001,), (None,)], "amount double")
    formatted = df.select(
        numbers.format_money(numbers.rounded(col("amount"), 2), "N/A")
    )
    assert [row[0] for row in formatted.collect()] == ["12345678.50", "0.00", "N/A"]


def test_midnight_is_utc_in_any_session_time_zone(spark, session_setting):
    session_setting("spark.sql.session.timeZone", "Asia/Tokyo")
    assert (
        spark.range(1)
        .select(unix_seconds(dates.midnight_utc(lit(DAY(1970, 1, 2)))))
        .first()[0]
        == 86400
    )
