"""Jobs that preprocess stored tables for modelling: binning, outlier detection, scaling, encoding and splitting."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from paylens.functions.bands import broad_range, narrow_range
from paylens.operators.features import fit_label_encoding, with_target
from paylens.operators.outliers import (
    flag_outliers,
    trim_by_quantiles,
    drop_probable_outliers,
)
from paylens.operators.sampling import (
    assign_stratified_folds,
    draw,
    in_test_set,
    sample_exact,
)
from paylens.operators.scaling import (
    ColumnStatistics,
    column_statistics,
    numeric_columns,
)
from paylens.plans.studies import (
    TRIM_QUANTILES,
    MONTHLY_PAY,
    PACKAGE_1_4,
    STUDY_1_4,
    STUDY_A,
    prepare_feature_matrix,
    with_numeric_columns_and_bands,
)
from paylens.settings import Study, Target
from paylens.sources.outputs import Outputs, read_metrics
from paylens.sources.tables import read_table

# Client a's categorical columns used as model features.
CATEGORICAL_FEATURES_A = (
    "division",
    "groups",
    "area",
    "team",
    "location",
    "job_title",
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
    "payroll_name",
    "payroll",
    "post_name",
)

TEST_FRACTIONS = {
    "test_quarter": 1 / 4,
    "test_half": 1 / 2,
    "test_seventh": 1 / 7,
    "test_fifth": 1 / 5,
}


def service_and_pay_bands(spark: SparkSession, source: str) -> DataFrame:
    """Parse client a's numeric strings, and bin service, tenure and pay using the legacy and gapless bands."""
    return with_numeric_columns_and_bands(read_table(spark, source, "staff_a")).select(
        "employee",
        "service_years",
        "service_band",
        "tenure_band",
        "tenure_band_gapless",
        "pay_band",
        "pay_band_gapless",
        "bonus",
        "has_bonus",
        "role_level",
        "career_level",
        "hours_per_week",
    )


def package_ranges(
    spark: SparkSession, source: str, package: Target = PACKAGE_1_4
) -> DataFrame:
    """Compute client 1.4's full-time equivalent salaries and packages, with each package's narrow and broad range."""
    staff_df = read_table(spark, source, "staff_1_4")
    for name, target in {
        "salary_fte": replace(package, benefits=()),
        "package": package,
    }.items():
        staff_df = with_target(staff_df, target)[0].withColumnRenamed("target", name)
    return staff_df.select(
        "employee",
        "salary_fte",
        "package",
        narrow_range(col("package")).alias("narrow_range"),
        broad_range(col("package")).alias("broad_range"),
    )


def percentile_trim(
    spark: SparkSession, source: str, percentiles: Sequence[float] = TRIM_QUANTILES
) -> DataFrame:
    """Return client a's employees whose full-time pay lies between two exact percentiles."""
    staff_df = read_table(spark, source, "staff_a").select(
        "employee", "gender", "ft_pay_amount"
    )
    return trim_by_quantiles(staff_df, "ft_pay_amount", *percentiles)


def tukey_outliers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flag possible and probable outliers in client a's monthly pay, and write the table without probable outliers."""
    flagged_df = flag_outliers(read_table(spark, source, "staff_a"), MONTHLY_PAY)
    Outputs(spark, output, "tukey_outliers").table(
        "without_probable_outliers", drop_probable_outliers(flagged_df)
    )
    return flagged_df.select(
        "employee", col(MONTHLY_PAY).alias("salary"), "q1", "q3", "possible", "probable"
    )


def sample_employees(
    spark: SparkSession, source: str, size: int = 400, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of client a's employees."""
    staff_df = read_table(spark, source, "staff_a").select(
        "employee", "division", "job_title", "gender", MONTHLY_PAY
    )
    return sample_exact(staff_df, "employee", size, seed)


def scale_numeric_columns(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    statistics_from: str | None = None,
) -> DataFrame:
    """Apply min-max and z-score scaling to client 1.5's numeric columns, and save the statistics to the output folder.

    To reuse a previous run's statistics on new rows, pass that run's output folder as ``statistics_from``.
    """
    staff_df = read_table(spark, source, "staff_1_5")
    if statistics_from:
        saved_statistics = read_metrics(spark, statistics_from, "statistics")
        statistics = {
            name: ColumnStatistics(**fields)
            for name, fields in saved_statistics.items()
        }
    else:
        statistics = column_statistics(
            staff_df, numeric_columns(staff_df.drop("employee"))
        )
    Outputs(spark, output, "scale_numeric_columns").figures(
        "statistics",
        {name: column_stats._asdict() for name, column_stats in statistics.items()},
    )
    scaled_structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("double").alias("raw_value"),
            column_stats.min_max.apply(col(name)).alias("min_max"),
            column_stats.z_population.apply(col(name)).alias("z_population"),
            column_stats.z_sample.apply(col(name)).alias("z_sample"),
        )
        for name, column_stats in statistics.items()
    ]
    return staff_df.select("employee", inline(array(*scaled_structs)))


def label_dictionary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    columns: Sequence[str] = CATEGORICAL_FEATURES_A,
) -> DataFrame:
    """Write and return the label encoding table that maps client a's categorical values to integer codes."""
    encoding_df = fit_label_encoding(
        read_table(spark, source, "staff_a"), columns
    ).table
    return Outputs(spark, output, "label_dictionary").table(
        "dictionary", encoding_df.select("feature", "level", "code", "employees")
    )


def split_and_folds(
    spark: SparkSession, source: str, folds: int = 5, seed: int = 0
) -> DataFrame:
    """Assign client 1.5's employees to reproducible test sets of four sizes and to folds stratified by pay label."""
    staff_df = read_table(spark, source, "staff_1_5").select(
        "employee", "pay_label", draw("employee", seed).alias("draw")
    )
    test_flags = [
        in_test_set("employee", fraction, f"{name} {seed}").alias(name)
        for name, fraction in TEST_FRACTIONS.items()
    ]
    return assign_stratified_folds(
        staff_df, "pay_label", ["draw", "employee"], folds
    ).select("employee", "pay_label", *test_flags, "fold")


def _build_output_matrix(
    spark: SparkSession, source: str, study: Study, writer: Outputs
) -> DataFrame:
    matrix = prepare_feature_matrix(spark, source, study)
    writer.figures(
        "layout", {"slots": matrix.slots, "skipped_benefits": matrix.skipped_benefits}
    )
    return matrix.dense_rows.select("employee", "target", "features")


def feature_matrix_1_4(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    study: Study = STUDY_1_4,
) -> DataFrame:
    """Build client 1.4's encoded and scaled feature matrix, with trimmed full-time packages as the target.

    Reports the feature slot names.
    """
    return _build_output_matrix(
        spark, source, study, Outputs(spark, output, "feature_matrix_1_4")
    )


def feature_matrix_a(
    spark: SparkSession, source: str, output: str | None = None, study: Study = STUDY_A
) -> DataFrame:
    """Build client a's encoded feature matrix, with trimmed pay adjusted to the base city's prices as the target.

    Reports the feature slot names and skipped benefits.
    """
    return _build_output_matrix(
        spark, source, study, Outputs(spark, output, "feature_matrix_a")
    )
