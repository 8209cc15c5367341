"""Default study settings and datasets shared across each client's analyses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paylens.functions import bands
from paylens.functions.dates import whole_service_years
from paylens.functions.numbers import decimal_number
from paylens.operators.features import FeatureMatrix, build_feature_matrix, with_target
from paylens.operators.peers import peer_mean_columns, compute_peer_means
from paylens.runtime import repartition_small_scan
from paylens.settings import Features, Study, Target, require
from paylens.sources.city_documents import parse_city_prices, read_documents
from paylens.sources.outputs import read_metrics
from paylens.sources.tables import read_table

MONTHLY_PAY = "salary_per_month_35ft"
TRIM_QUANTILES = (0.05, 0.95)

# The columns that define each client's peer groups.
PEER_COLUMNS_1_4 = ("category", "team", "division", "age")
PEER_COLUMNS_1_5 = (
    "location",
    "division",
    "post_name",
    "job_level",
    "job_group",
    "category",
    "age",
    "years_service",
)
PEER_COLUMNS_A = (
    "division",
    "area",
    "team",
    "location",
    "job_title",
    "category",
    "company_tenure",
    "service_length",
    "notice_rule",
    "contract",
    "appointment_type",
    "benefit_level",
    "payroll_name",
    "payroll",
    "post_name",
    "city",
    "role_level",
    "career_level",
)

# Client 1.4's role columns and client 1.5's numeric features. Hourly salary and total package are derived from the
# other features, so analyses that invert a covariance matrix exclude them.
ROLE_COLUMNS_1_4 = ("category", "team", "division")
NUMERIC_FEATURES_1_5 = (
    "hourly_salary",
    "annual_salary",
    "total_package",
    "bonus_non_voucher",
    "total_bonus",
    "full_time_equivalent",
    "job_group",
    "years_service",
    "age",
)
INDEPENDENT_FEATURES_1_5 = tuple(
    name
    for name in NUMERIC_FEATURES_1_5
    if name not in ("hourly_salary", "total_package")
)
SCORED_FEATURES_1_5 = (*INDEPENDENT_FEATURES_1_5, *peer_mean_columns(PEER_COLUMNS_1_5))

PACKAGE_1_4 = Target(
    "annual_salary",
    ("total_allowances", "bonus_annual", "commission_annual"),
    "weekly_hours",
)
EXACT_PACKAGE_1_4 = replace(PACKAGE_1_4, places=None)

STUDY_1_4 = Study(
    "staff_1_4",
    replace(PACKAGE_1_4, percentiles=TRIM_QUANTILES),
    Features(one_hot=("category",), numeric=("age",), coded=("team", "division")),
)
ROLE_STUDY_1_4 = replace(
    STUDY_1_4, features=Features(one_hot=ROLE_COLUMNS_1_4, numeric=("age",))
)
STUDY_1_5 = Study(
    "staff_1_5",
    Target("annual_salary", ("total_bonus",), percentiles=TRIM_QUANTILES),
    Features(
        one_hot=("division", "category"),
        numeric=("age", "years_service"),
        coded=("job_group", "post_name", "job_level"),
    ),
)
STUDY_A = Study(
    "staff_a",
    Target(
        MONTHLY_PAY,
        ("total_bonus_amount",),
        location="location",
        percentiles=TRIM_QUANTILES,
    ),
    Features(
        one_hot=("job_title",),
        numeric=("company_tenure",),
        coded=(
            "division",
            "groups",
            "area",
            "team",
            "category",
            "appointment_type",
            "qualified_solicitor",
            "benefit_level",
            "non_executive_director",
            "post_name",
        ),
    ),
)
STUDY_EXTRA = Study(
    "staff_extra",
    Target(
        "salary_annual_35_ft",
        ("total_allowances",),
        places=2,
        percentiles=TRIM_QUANTILES,
        scaled=True,
    ),
    Features(
        one_hot=("main_band_range",),
        numeric=("age", "length_of_service", "pay_point"),
        one_hot_nulls=False,
    ),
)
BENCHMARK_STUDY_EXTRA = Study(
    "staff_extra",
    Target("annualised_salaries_fte", ("total_allowances",), places=None),
    Features(
        numeric=("service_start_date", "pay_point"),
        coded=("main_band_range",),
        scale_numeric=False,
        scale_coded=False,
    ),
    train_column="gender",
    train_value="Male",
)
GROUP_STUDY_EXTRA = replace(
    BENCHMARK_STUDY_EXTRA,
    features=Features(
        one_hot=("main_band_range",),
        numeric=("service_start_date", "pay_point"),
        scale_numeric=False,
        one_hot_nulls=False,
    ),
)

# Default study for each client.
STUDIES = {"1.4": STUDY_1_4, "1.5": STUDY_1_5, "a": STUDY_A, "extra": STUDY_EXTRA}


def read_prices(spark: SparkSession, source: str) -> DataFrame:
    return parse_city_prices(
        repartition_small_scan(read_documents(spark, source), "city")
    )


def prepare_feature_matrix(
    spark: SparkSession, source: str, study: Study
) -> FeatureMatrix:
    """Build a study's feature matrix, with ``in_group`` flagging the rows eligible for training.

    City prices are read only if the target needs them.
    """
    prices = read_prices(spark, source) if study.target.location else None
    staff = read_table(spark, source, study.table)
    in_group = lit(True)
    if study.train_column:
        require(
            study.train_column in staff.columns,
            f"the table lacks the column {study.train_column}",
        )
        in_group = col(study.train_column).eqNullSafe(study.train_value)
    matrix = build_feature_matrix(
        staff.withColumn("in_group", in_group), study.target, study.features, prices
    )
    return (
        matrix.only(read_metrics(spark, study.selection, "selection")["selected"])
        if study.selection
        else matrix
    )


def with_package(df: DataFrame, target: Target, output_column: str) -> DataFrame:
    """Add the target as ``output_column`` and drop rows where it is null."""
    return (
        with_target(df, target)[0]
        .withColumnRenamed("target", output_column)
        .dropna(subset=[output_column])
    )


def read_staff_with_pay_range_1_4(spark: SparkSession, source: str) -> DataFrame:
    """Read client 1.4's employees with a non-null age, adding their full-time package's narrow range as ``label``."""
    staff = with_package(
        read_table(spark, source, "staff_1_4"), PACKAGE_1_4, "package"
    ).dropna(subset=["age"])
    return staff.withColumn("label", bands.narrow_range(col("package")))


def read_complete_staff_1_5(spark: SparkSession, source: str) -> DataFrame:
    """Read client 1.5's employees, dropping rows with a null in any of the nine numeric features."""
    return read_table(spark, source, "staff_1_5").dropna(subset=NUMERIC_FEATURES_1_5)


def read_scored_staff_1_5(spark: SparkSession, source: str) -> DataFrame:
    """Read client 1.5's employees with non-null independent features and peer columns, adding peer mean salaries."""
    staff = read_table(spark, source, "staff_1_5").dropna(
        subset=[*INDEPENDENT_FEATURES_1_5, *PEER_COLUMNS_1_5]
    )
    return compute_peer_means(staff, "annual_salary", PEER_COLUMNS_1_5).attach(
        staff, "norm_salary"
    )


def with_numeric_columns_and_bands(staff_a: DataFrame) -> DataFrame:
    """Parse client a's numeric string columns and add bands for service, tenure and monthly pay."""
    parsed_columns = {
        name: decimal_number(col(name))
        for name in ("role_level", "career_level", "hours_per_week")
    }
    parsed_staff = staff_a.withColumns(
        {
            **parsed_columns,
            "bonus": decimal_number(col("total_bonus_amount")),
            "service_years": whole_service_years(col("service_length")),
        }
    )
    return parsed_staff.withColumns(
        {
            "has_bonus": col("bonus").isNotNull(),
            "service_band": bands.service_band(col("service_years")),
            "tenure_band": bands.legacy_tenure_band(col("company_tenure")),
            "tenure_band_gapless": bands.tenure_band(col("company_tenure")),
            "pay_band": bands.legacy_pay_band(col(MONTHLY_PAY)),
            "pay_band_gapless": bands.pay_band(col(MONTHLY_PAY)),
        }
    )
