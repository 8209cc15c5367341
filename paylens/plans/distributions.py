"""Jobs that compute the pay and headcount distributions used in the exploratory charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from paylens.functions.numbers import decimal_number, rounded
from paylens.operators.distributions import (
    bin_start,
    box_summary,
    kernel_density,
    scatter_counts,
)
from paylens.operators.levels import unpivot_features
from paylens.operators.lookup import join_lookup
from paylens.operators.profiles import rows_at_minimum
from paylens.plans.studies import (
    MONTHLY_PAY,
    PEER_COLUMNS_A,
    with_numeric_columns_and_bands,
)
from paylens.runtime import checkpoint
from paylens.sources.tables import read_table

# Client a's grouping columns for the mean pay tables, count charts, density charts and box plots.
MEAN_FEATURES = tuple(name for name in PEER_COLUMNS_A if name != "company_tenure")
COUNTED_FEATURES = (
    "division",
    "groups",
    "area",
    "team",
    "location",
    "status",
    "category",
    "notice_rule",
    "ethnic_origin",
    "nationality",
    "gender",
    "disabled",
    "work_style",
    "contract",
    "appointment_type",
    "marital_status",
    "qualified_solicitor",
    "benefit_level",
    "career_change_reason",
    "pay_change_reason",
    "payroll_name",
    "payroll",
    "post_name",
    "city",
    "role_level",
    "career_level",
    "hours_per_week",
)
DENSITY_FEATURES = (
    "city",
    "division",
    "status",
    "category",
    "work_style",
    "contract",
    "benefit_level",
)
BOX_FEATURES = (
    "city",
    "division",
    "groups",
    "location",
    "marital_status",
    "payroll",
    "payroll_name",
    "qualified_solicitor",
    "work_style",
)
COUNTED_BANDS = (
    "service_band",
    "tenure_band",
    "tenure_band_gapless",
    "pay_band",
    "pay_band_gapless",
    "has_bonus",
)

# Bin width for each measure plotted against monthly pay.
SCATTER_BIN_WIDTHS = {
    "service_years": 1,
    "career_level": 1,
    "total_gross": 500,
    "ees_nic": 50,
    "company_tenure": 1,
}
PAY_BIN_WIDTH = 500

PERCENTILES = (5, 25, 50, 75, 95)


def _read_staff(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "staff_a").withColumn("salary", col(MONTHLY_PAY))


def _read_salaried_staff(spark: SparkSession, source: str) -> DataFrame:
    return _read_staff(spark, source).filter(col("salary").isNotNull())


def group_mean_pay(
    spark: SparkSession, source: str, features: Sequence[str] = MEAN_FEATURES
) -> DataFrame:
    """Build a lookup table of client a's mean monthly pay for each value of the peer columns."""
    grouped = unpivot_features(
        _read_salaried_staff(spark, source), features, "salary"
    ).groupBy("feature", "level")
    return grouped.agg(
        count("*").alias("employees"), avg("salary").alias("mean_salary")
    )


def _counts_by_gender(staff_df: DataFrame, features: Sequence[str]) -> DataFrame:
    unpivoted_df = unpivot_features(
        staff_df.filter(col("gender").isNotNull()), features, "gender"
    )
    return unpivoted_df.groupBy("feature", "level", "gender").agg(
        count("*").alias("employees")
    )


def category_counts_by_gender(
    spark: SparkSession, source: str, features: Sequence[str] = COUNTED_FEATURES
) -> DataFrame:
    """Count client a's employees by gender for each value of the categorical features."""
    return _counts_by_gender(_read_staff(spark, source), features)


def band_counts_by_gender(spark: SparkSession, source: str) -> DataFrame:
    """Count client a's employees by gender for each service band, tenure band, monthly pay band and bonus status."""
    return _counts_by_gender(
        with_numeric_columns_and_bands(_read_staff(spark, source)), COUNTED_BANDS
    )


def pay_box_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics for client a's monthly pay by service band and gender."""
    group_columns = ["service_band", "gender"]
    return box_summary(
        with_numeric_columns_and_bands(_read_staff(spark, source)).dropna(
            subset=group_columns
        ),
        group_columns,
        "salary",
    )


def pay_box_by_feature(
    spark: SparkSession, source: str, features: Sequence[str] = BOX_FEATURES
) -> DataFrame:
    """Compute box plot statistics for client a's monthly pay by gender for each value of the categorical features."""
    unpivoted_df = unpivot_features(
        _read_salaried_staff(spark, source).filter(col("gender").isNotNull()),
        features,
        "gender",
        "salary",
    )
    return box_summary(unpivoted_df, ["feature", "level", "gender"], "salary")


def pay_density(
    spark: SparkSession,
    source: str,
    features: Sequence[str] = DENSITY_FEATURES,
    points: int = 200,
) -> DataFrame:
    """Estimate kernel densities of client a's monthly pay for women, men and all staff per group, on a shared grid."""
    staff_df = _read_salaried_staff(spark, source)
    max_salary = staff_df.agg(F.max("salary")).first()[0] or 0.0
    gender_group = when(col("gender").isin("Female", "Male"), col("gender"))
    exploded_df = staff_df.withColumn(
        "gender", explode(array(gender_group, lit("All")))
    ).dropna(subset=["gender"])
    unpivoted_df = unpivot_features(
        exploded_df, features, "employee", "gender", "salary"
    )
    return kernel_density(
        unpivoted_df, ["feature", "level", "gender"], "salary", max_salary, points
    )


def pay_scatter_bins(spark: SparkSession, source: str) -> DataFrame:
    """Compute 2D histograms of client a's monthly pay against five measures, in place of scatter plots."""
    staff_df = with_numeric_columns_and_bands(_read_staff(spark, source))
    staff_df = staff_df.withColumn("total_gross", decimal_number(col("total_gross")))
    x_bins = {
        name: bin_start(col(name), width) for name, width in SCATTER_BIN_WIDTHS.items()
    }
    return scatter_counts(
        staff_df, x_bins, bin_start(col("salary"), PAY_BIN_WIDTH), "salary_from"
    )


def approx_pay_quantiles(
    spark: SparkSession, source: str, accuracy: int = 2000
) -> DataFrame:
    """Approximate client a's monthly pay percentiles in one pass, overall and by division, team and gender.

    The rank error is at most the group size divided by ``accuracy``.
    """
    staff_df = _read_salaried_staff(spark, source).withColumn("all", lit("all"))
    percentiles_df = (
        unpivot_features(staff_df, ["all", "division", "team", "gender"], "salary")
        .groupBy("feature", "level")
        .agg(
            count("*").alias("employees"),
            percentile_approx(
                "salary", [percentile / 100 for percentile in PERCENTILES], accuracy
            ).alias("salaries"),
        )
    )
    estimates = explode(map_from_arrays(lit(list(PERCENTILES)), "salaries")).alias(
        "pct", "salary"
    )
    return percentiles_df.select("*", estimates).select(
        "feature", "level", "pct", "employees", "salary"
    )


def top_paid_job_title(spark: SparkSession, source: str) -> DataFrame:
    """Return client a's employees whose job title has the highest mean pay, including ties."""
    staff_df = (
        _read_staff(spark, source)
        .select("employee", "job_title", "gender", "salary")
        .dropna(subset=["job_title"])
    )
    title_means_df = checkpoint(
        staff_df.groupBy("job_title").agg(avg("salary").alias("title_mean"))
    )
    top_titles_df = rows_at_minimum(title_means_df, -rounded(col("title_mean"), 6))
    return join_lookup(staff_df, top_titles_df, ["job_title"], "employee").filter(
        col("title_mean").isNotNull()
    )


def high_earners(spark: SparkSession, source: str, above: float = 80_000) -> DataFrame:
    """Return the public-sector employees whose annualised salary exceeds the given threshold."""
    return (
        read_table(spark, source, "staff_extra")
        .filter(col("annualised_salaries_fte") > above)
        .select(
            "employee",
            "main_band_range",
            "rank_band",
            "gender",
            "annualised_salaries_fte",
            "salary_annual_35_ft",
            "total_allowances",
        )
    )
