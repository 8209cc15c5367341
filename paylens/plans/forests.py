"""Random forest jobs that predict justifiable pay, salary ranges and pay labels."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from paylens.functions.bands import narrow_range
from paylens.functions.numbers import to_feature_array
from paylens.functions.pay import GENDER_CODES, PAY_THRESHOLD, pay_status, recode
from paylens.models import linear
from paylens.models.boosting import Boosting
from paylens.models.classification import accuracy, class_report
from paylens.models.forests import Forest, Lesson, classify, regress
from paylens.operators.equity import equity_summary
from paylens.operators.features import FeatureMatrix
from paylens.operators.sampling import in_modulo_test_set, in_test_set
from paylens.plans.regression import (
    COMPARED_FOREST,
    TEST_EVERY,
    cross_validate,
    report_fit,
    report_selection,
    stored_matrix,
)
from paylens.plans.studies import (
    BENCHMARK_STUDY_EXTRA,
    NUMERIC_FEATURES_1_5,
    GROUP_STUDY_EXTRA,
    PACKAGE_1_4,
    ROLE_STUDY_1_4,
    read_complete_staff_1_5,
    prepare_feature_matrix,
)
from paylens.runtime import checkpoint, run_concurrently
from paylens.settings import Study
from paylens.sources.outputs import Outputs
from paylens.sources.tables import create_small_dataframe

TEST_FRACTION = 0.25
PAY_FOREST = Forest(trees=500)
RANGE_FOREST = Forest(trees=100, subset="sqrt")
RANGE_STUDY = replace(ROLE_STUDY_1_4, target=PACKAGE_1_4)
LABEL_MODELS = {"tree": Forest(trees=1), "forest": Forest(trees=10, subset="sqrt")}


def _is_training_row(is_test: Column) -> Column:
    return col("in_group") & ~is_test


def _predict_pay_status(
    matrix: FeatureMatrix,
    is_test: Column,
    forest: Forest,
    threshold: float,
    writer: Outputs,
) -> DataFrame:
    """Add ``actual``, ``predicted`` and ``status`` to all rows, and report fit metrics and pay equity by gender.

    Predictions are null if the matrix has no feature slots, as there is nothing to train on.
    """
    split = Lesson(_is_training_row(is_test) & lit(bool(matrix.slots)), lit(True))
    scored_df, importances = regress(matrix.rows, [split], forest, matrix.encoding)
    scored_df = checkpoint(
        scored_df.drop("features").withColumnRenamed("target", "actual")
    )
    scored_df = scored_df.withColumn(
        "status", pay_status(col("actual"), col("predicted"), threshold)
    )
    report_fit(
        writer,
        scored_df,
        train=_is_training_row(is_test),
        test=_is_training_row(~is_test),
        all=lit(True),
    )
    writer.figures("importances", dict(zip(matrix.slots, importances)))
    writer.table("by_gender", equity_summary(scored_df))
    return scored_df


def _select_feature_names(
    matrix: FeatureMatrix, is_test: Column, writer: Outputs
) -> list[str]:
    splits = linear.train_and_test(
        matrix.rows.filter("in_group"), is_test, matrix.encoding
    )
    return report_selection(writer, matrix.slots, linear.selection_candidates(*splits))


def forest_pay_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    study: Study = ROLE_STUDY_1_4,
    forest: Forest = PAY_FOREST,
    pay_threshold: float = PAY_THRESHOLD,
) -> DataFrame:
    """Predict each employee's justifiable package and pay status with a random forest on selected features.

    Reports the feature selection, R-squared, feature importances, and counts, ratios and totals by gender. Falls back
    to all features if none is selected, and records this in the ``features`` report.
    """
    matrix = stored_matrix(spark, source, study, "gender")
    writer = Outputs(spark, output, "forest_pay_status")
    is_test = in_test_set("employee", TEST_FRACTION, forest.seed)
    selected = _select_feature_names(matrix, is_test, writer)
    writer.figures(
        "features", {"used": selected or matrix.slots, "none_selected": not selected}
    )
    scored_df = _predict_pay_status(
        matrix.only(selected) if selected else matrix,
        is_test,
        forest,
        pay_threshold,
        writer,
    )
    return scored_df.select(
        "employee", "gender", "actual", is_test.alias("is_test"), "predicted", "status"
    )


def male_benchmark_pay_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    study: Study = BENCHMARK_STUDY_EXTRA,
    forest: Forest = PAY_FOREST,
    pay_threshold: float = PAY_THRESHOLD,
) -> DataFrame:
    """Predict each employee's pay and pay status with a model trained on the benchmark group (men by default).

    Reports R-squared, feature importances, and counts, ratios and totals by gender.
    """
    matrix = stored_matrix(spark, source, study, "gender")
    writer = Outputs(spark, output, "male_benchmark_pay_status")
    is_test = in_test_set("employee", TEST_FRACTION, forest.seed)
    scored_df = _predict_pay_status(matrix, is_test, forest, pay_threshold, writer)
    return scored_df.select(
        "employee",
        "gender",
        "actual",
        _is_training_row(is_test).alias("is_train"),
        "predicted",
        "status",
    )


def benchmark_group_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    study: Study = GROUP_STUDY_EXTRA,
    forest: Forest = PAY_FOREST,
    pay_threshold: float = PAY_THRESHOLD,
    folds: int = 10,
    repeats: int = 3,
    boosting: Boosting = Boosting(),
    compared_forest: Forest = COMPARED_FOREST,
) -> DataFrame:
    """Select features and compare regressors on the benchmark group (men by default), then score all employees.

    The forest is trained on the selected features only, so predictions are null if none is selected. Reports the eight
    selection fits, the cross-validated comparison on all features, R-squared, and counts, ratios and totals by gender.
    """
    matrix = stored_matrix(spark, source, study, "gender")
    writer = Outputs(spark, output, "benchmark_group_study")
    writer.table(
        "comparison",
        cross_validate(matrix, folds, repeats, boosting, compared_forest, forest.seed),
    )
    is_test = in_modulo_test_set("employee", TEST_EVERY)
    selected = _select_feature_names(matrix, is_test, writer)
    selected_matrix = matrix.only(selected) if selected else replace(matrix, slots=[])
    return _predict_pay_status(
        selected_matrix, is_test, forest, pay_threshold, writer
    ).select(
        "employee",
        "gender",
        "actual",
        _is_training_row(is_test).alias("is_train"),
        lit(sorted(selected)).cast("array<string>").alias("selected_features"),
        "predicted",
        "status",
    )


def salary_range_forest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    study: Study = RANGE_STUDY,
    forest: Forest = RANGE_FOREST,
) -> DataFrame:
    """Train on odd employee IDs, predict salary ranges for even IDs, and write a classification report."""
    matrix = prepare_feature_matrix(spark, source, study)
    is_test = in_modulo_test_set("employee", 2)
    label = narrow_range(col("target")).alias("label")
    split = Lesson(_is_training_row(is_test), is_test)
    labelled_df = checkpoint(
        matrix.rows.select("employee", label, "features", "in_group")
    )
    scored_df = checkpoint(
        classify(labelled_df, [split], forest, matrix.encoding).rows.drop("features")
    )
    Outputs(spark, output, "salary_range_forest").table(
        "class_report", class_report(scored_df)
    )
    return scored_df.select(
        "employee",
        col("label").alias("actual_range"),
        col("predicted").alias("predicted_range"),
    )


def pay_label_trees(spark: SparkSession, source: str) -> DataFrame:
    """Return feature importances for client 1.5's pay label from a decision tree and a small random forest.

    Both models use the numeric features and gender.
    """
    features = [*NUMERIC_FEATURES_1_5, "gender"]
    staff_df = read_complete_staff_1_5(spark, source).withColumn(
        "gender", recode(col("gender"), GENDER_CODES)
    )
    labelled_df = staff_df.dropna(subset=["gender", "pay_label"]).select(
        "employee",
        col("pay_label").alias("label"),
        to_feature_array(features).alias("features"),
    )

    def compute_importances(model: str) -> list[tuple]:
        scored_df, importances = classify(
            labelled_df, [Lesson(lit(True), lit(True))], LABEL_MODELS[model]
        )
        row_count, train_accuracy = scored_df.agg(count("*"), accuracy()).first()
        return [
            (model, feature, row_count, importance, train_accuracy)
            for feature, importance in zip(features, importances)
        ]

    tree_rows, forest_rows = run_concurrently(
        spark, [partial(compute_importances, model) for model in LABEL_MODELS]
    )
    schema = "model string, feature string, row_count bigint, importance double, accuracy double"
    return create_small_dataframe(spark, tree_rows + forest_rows, schema)
