"""Pay equity jobs: peer group comparisons and gender pay ratios."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from paylens.functions.numbers import rounded
from paylens.functions.pay import PAY_THRESHOLD, pay_status
from paylens.operators.distributions import QUARTILES
from paylens.operators.equity import equity_summary, gender_pay, pay_ratio
from paylens.operators.features import with_target
from paylens.operators.outliers import trim_by_quantiles
from paylens.operators.peers import (
    SCORE_COLUMNS,
    interleave_peer_mean_columns,
    peer_mean_columns,
    compute_peer_means,
    score_against_peers,
    with_expected_pay,
)
from paylens.operators.profiles import rows_at_minimum
from paylens.operators.quantiles import group_quantiles, rank_values
from paylens.plans.clients import canonical_a, kept_lines_a
from paylens.plans.loading import compiled
from paylens.plans.studies import (
    TRIM_QUANTILES,
    EXACT_PACKAGE_1_4,
    MONTHLY_PAY,
    PEER_COLUMNS_1_4,
    PEER_COLUMNS_1_5,
    PEER_COLUMNS_A,
    read_prices,
    with_package,
)
from paylens.runtime import checkpoint
from paylens.settings import BASE_CITY, Target
from paylens.sources.extracts import read_extract
from paylens.sources.outputs import Outputs
from paylens.sources.tables import read_table


def _select_peer_scores(
    scored_df: DataFrame, pay_column: str, peer_columns: Sequence[str]
) -> DataFrame:
    return scored_df.select(
        "employee",
        "gender",
        pay_column,
        *peer_mean_columns(peer_columns),
        *SCORE_COLUMNS
    )


def _read_salaried_staff_a(
    spark: SparkSession, source: str, peer_columns: Sequence[str]
) -> DataFrame:
    staff_df = read_table(spark, source, "staff_a").filter(col(MONTHLY_PAY).isNotNull())
    return staff_df.select(
        *dict.fromkeys(["employee", "gender", *peer_columns]),
        col(MONTHLY_PAY).alias("salary")
    )


def quasi_labels_1_4(
    spark: SparkSession,
    source: str,
    package: Target = EXACT_PACKAGE_1_4,
    peer_columns: Sequence[str] = PEER_COLUMNS_1_4,
) -> DataFrame:
    """Label client 1.4's employees as underpaid, fairly paid or overpaid by full-time package relative to peers."""
    staff_df = with_package(read_table(spark, source, "staff_1_4"), package, "package")
    return _select_peer_scores(
        score_against_peers(staff_df, "package", peer_columns), "package", peer_columns
    )


def quasi_labels_1_5(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    peer_columns: Sequence[str] = PEER_COLUMNS_1_5,
) -> DataFrame:
    """Score client 1.5's salaries against peer means. The CSV export keeps all source columns and the stored label."""
    staff_df = read_table(spark, source, "staff_1_5").withColumnRenamed(
        "pay_label", "stored_pay_label"
    )
    scored_df = score_against_peers(staff_df, "annual_salary", peer_columns)
    export_df = scored_df.select(
        *interleave_peer_mean_columns(staff_df.columns, peer_columns), *SCORE_COLUMNS
    )
    Outputs(spark, output, "quasi_labels_1_5").csv(scored=export_df)
    return _select_peer_scores(scored_df, "annual_salary", peer_columns)


def quasi_labels_a(
    spark: SparkSession, source: str, peer_columns: Sequence[str] = PEER_COLUMNS_A
) -> DataFrame:
    """Label client a's employees as underpaid, fairly paid or overpaid by monthly pay relative to 18 peer groups."""
    staff_df = _read_salaried_staff_a(spark, source, peer_columns)
    return _select_peer_scores(
        score_against_peers(staff_df, "salary", peer_columns), "salary", peer_columns
    )


def closest_to_expected_pay(
    spark: SparkSession, source: str, peer_columns: Sequence[str] = PEER_COLUMNS_A
) -> DataFrame:
    """Return client a's employees paid closest to their peer-based expected pay, as a reference for fair pay."""
    staff_df = _read_salaried_staff_a(spark, source, peer_columns)
    expected_pay_df = with_expected_pay(
        staff_df, compute_peer_means(staff_df, "salary", peer_columns)
    )
    expected_pay_df = checkpoint(
        expected_pay_df.select("employee", "salary", "quasi_predicted")
    )
    return rows_at_minimum(
        expected_pay_df, rounded(F.abs(col("salary") - col("quasi_predicted")), 6)
    )


def pay_label_spread_by_gender(
    spark: SparkSession, source: str, peer_columns: Sequence[str] = PEER_COLUMNS_1_5
) -> DataFrame:
    """Compute client 1.5's headcounts and scaled pay difference quantiles by pay label and gender."""
    group_columns = ["pay_label", "gender"]
    scored_df = score_against_peers(
        read_table(spark, source, "staff_1_5"), "annual_salary", peer_columns
    )
    ranked_df = rank_values(
        scored_df.filter(col("gender").isNotNull()), group_columns, "sd"
    )
    quantiles = {"sd_min": 0.0, **QUARTILES, "sd_max": 1.0}
    gender_share = col("employees") / F.sum("employees").over(
        Window.partitionBy("gender")
    )
    return group_quantiles(ranked_df, group_columns, quantiles).select(
        *group_columns, "employees", gender_share.alias("gender_share"), *quantiles
    )


def equity_report(
    spark: SparkSession,
    source: str,
    pay_threshold: float = PAY_THRESHOLD,
    package: Target = EXACT_PACKAGE_1_4,
    peer_columns: Sequence[str] = PEER_COLUMNS_1_4,
) -> DataFrame:
    """Summarise client 1.4's pay by gender: pay status counts, ratios to men's pay, and actual versus expected pay."""
    staff_df = with_package(read_table(spark, source, "staff_1_4"), package, "actual")
    expected_pay_df = with_expected_pay(
        staff_df, compute_peer_means(staff_df, "actual", peer_columns)
    )
    scored_df = expected_pay_df.withColumnRenamed(
        "quasi_predicted", "predicted"
    ).dropna(subset=["predicted"])
    return equity_summary(
        scored_df.withColumn(
            "status", pay_status(col("actual"), col("predicted"), pay_threshold)
        )
    )


def cross_client_gender_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Compare women's and men's mean annual pay by location, per client and for 'all' clients combined."""
    employees_df = compiled(spark, source).withColumn(
        "client", explode(array("client", lit("all")))
    )
    return gender_pay(employees_df, ["client", "location"], "salary_annual")


def extract_to_gender_ratio(
    spark: SparkSession,
    source: str,
    base_city: str = BASE_CITY,
    percentiles: Sequence[float] = TRIM_QUANTILES,
) -> DataFrame:
    """Compute gender pay ratios by division from client a's raw extract, before and after cost-of-living adjustment."""
    required_columns = ["division", "gender", "hourly_equivalent", "total_bonus_amount"]
    extract = read_extract(spark, source, "a")
    sites_df = read_table(spark, source, "site_list")
    cleaned_df = canonical_a(*kept_lines_a(extract, sites_df, required_columns))
    staff_df = cleaned_df.select(
        col("line_no").alias("employee"), "division", "gender", "location", MONTHLY_PAY
    )
    target = Target(MONTHLY_PAY, location="location", base_city=base_city)
    adjusted_df = checkpoint(
        with_target(staff_df, target, read_prices(spark, source))[0]
    )
    trimmed_df = trim_by_quantiles(adjusted_df, "target", *percentiles)
    ratios_df = gender_pay(
        trimmed_df,
        ["division"],
        MONTHLY_PAY,
        pay_ratio("target").alias("adjusted_ratio"),
    )
    return ratios_df.drop("female_mean", "male_mean")
