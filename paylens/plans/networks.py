"""Neural network pay models for client a: 'fair' excludes protected attributes and 'all' includes them."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    floor,
    lit,
    posexplode,
    transform,
    when,
)

from paylens.functions.numbers import rounded
from paylens.models import kmeans
from paylens.models.attribution import shapley_values
from paylens.models.blocks import Blocks, distinct_sample, apply_matrix_udf
from paylens.models.moments import moments_by, pool_moments
from paylens.models.network import TrainingSpec, Network, Training, train_networks
from paylens.operators.distributions import QUARTILES
from paylens.operators.features import fit_label_encoding
from paylens.operators.ordering import with_row_number
from paylens.operators.outliers import flag_outliers, drop_probable_outliers
from paylens.operators.quantiles import group_quantiles, rank_values
from paylens.operators.sampling import sample_exact
from paylens.operators.scaling import Scaler, fit_min_max_scalers
from paylens.operators.upsert import union_all
from paylens.plans.studies import MONTHLY_PAY, with_numeric_columns_and_bands
from paylens.runtime import checkpoint, run_concurrently, task_count
from paylens.sources.outputs import Outputs
from paylens.sources.tables import create_small_dataframe, read_table

# Features that may justify a pay difference, followed by those used only by the 'all' model.
FAIR_INPUTS = (
    "division",
    "groups",
    "area",
    "team",
    "location",
    "job_title",
    "category",
    "days_per_week",
    "contract",
    "appointment_type",
    "qualified_solicitor",
    "career_change_reason",
    "payroll_name",
    "payroll",
    "post_name",
    "role_level",
    "career_level",
    "service_years",
    "service_band",
    "tenure_band",
)
ADDITIONAL_INPUTS = (
    "status",
    "notice_rule",
    "ethnic_origin",
    "nationality",
    "gender",
    "disabled",
    "work_style",
    "marital_status",
    "benefit_level",
    "has_bonus",
)
MODEL_INPUTS = {"fair": FAIR_INPUTS, "all": FAIR_INPUTS + ADDITIONAL_INPUTS}

EPOCHS = 70
# Computing attributions takes milliseconds per row, so these tasks get far fewer rows than scan tasks.
EXPLAINED_ROWS_PER_TASK = (50, 100_000)


class TrainingData(NamedTuple):
    """Rows with scaled ``target`` and ``features``, the target scaler, and the label encoding table."""

    rows: DataFrame
    pay_scale: Scaler
    dictionary: DataFrame


def prepare_training_data(spark: SparkSession, source: str) -> TrainingData:
    """Build min-max scaled training data for client a, excluding probable outliers.

    Categorical features are label-encoded in sorted order, and missing values are filled with 0 before scaling.
    """
    staff_df = read_table(spark, source, "staff_a").filter(col(MONTHLY_PAY).isNotNull())
    feature_names = MODEL_INPUTS["all"]
    staff_df = with_numeric_columns_and_bands(staff_df).select(
        "employee", col(MONTHLY_PAY).alias("actual"), *feature_names
    )
    staff_df = drop_probable_outliers(flag_outliers(staff_df, "actual"))

    string_columns = [name for name, dtype in staff_df.dtypes if dtype == "string"]
    encoding = fit_label_encoding(staff_df, string_columns)
    features = [
        col(f"code_{name}" if name in string_columns else name)
        .cast("double")
        .alias(name)
        for name in feature_names
    ]
    encoded_df = encoding.attach(staff_df, "code").select(
        "employee", col("gender").alias("stated"), "actual", *features
    )
    encoded_df = checkpoint(encoded_df.fillna(0.0, feature_names))

    scalers = fit_min_max_scalers(encoded_df, ["actual", *feature_names])
    scaled_df = encoded_df.select(
        "employee",
        col("stated").alias("gender"),
        "actual",
        scalers["actual"].apply(col("actual")).alias("target"),
        array(*[scalers[name].apply(col(name)) for name in feature_names]).alias(
            "features"
        ),
    )
    return TrainingData(scaled_df, scalers["actual"], encoding.table)


def _build_training_spec(model: str, held_out: int = -1) -> TrainingSpec:
    return TrainingSpec(range(len(MODEL_INPUTS[model])), held_out)


def _model_features(model: str) -> Column:
    return F.slice("features", 1, len(MODEL_INPUTS[model]))


def _fit_on_all_rows(
    examples: TrainingData, epochs: int, training: Training
) -> dict[str, Network]:
    results = train_networks(
        examples.rows,
        lit(0),
        [_build_training_spec(model) for model in MODEL_INPUTS],
        epochs,
        training=training,
    )
    return {model: result.network for model, result in zip(MODEL_INPUTS, results)}


def _predict_pay(examples: TrainingData, model: str, network: Network) -> Column:
    return rounded(
        examples.pay_scale.undo(
            apply_matrix_udf(network.predict, "double", _model_features(model))
        ),
        6,
    )


def fair_vs_all_pay(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    epochs: int = EPOCHS,
    training: Training = Training(),
) -> DataFrame:
    """Predict monthly pay with both models, and label employees earning below the 'fair' prediction as underpaid.

    Writes the label encoding table, and headcounts and pay quartiles by label and gender.
    """
    examples = prepare_training_data(spark, source)
    predictions = [
        _predict_pay(examples, model, network).alias(f"{model}_prediction")
        for model, network in _fit_on_all_rows(examples, epochs, training).items()
    ]
    label = when(col("fair_prediction") > col("actual"), "underpaid").otherwise(
        "overpaid"
    )
    scored_df = checkpoint(
        examples.rows.select("employee", "gender", "actual", *predictions)
    )
    scored_df = scored_df.withColumn("pay_label", label)

    group_columns = ["pay_label", "gender"]
    writer = Outputs(spark, output, "fair_vs_all_pay")
    writer.table("dictionary", examples.dictionary)
    writer.table(
        "by_gender",
        group_quantiles(
            rank_values(scored_df, group_columns, "actual"), group_columns, QUARTILES
        ),
    )
    return scored_df


def _read_numbered_staff(spark: SparkSession, source: str) -> tuple[DataFrame, int]:
    staff_df = prepare_training_data(spark, source).rows.select(
        "employee", "target", "features"
    )
    return with_row_number(staff_df, ["employee"], "place"), staff_df.count()


def neural_loss_history(
    spark: SparkSession,
    source: str,
    epochs: int = 200,
    patience: int = 10,
    training: Training = Training(),
) -> DataFrame:
    """Return both models' training and validation loss per epoch, with early stopping on validation loss.

    The first 70% of employees are used for training and the rest for validation.
    """
    staff_df, row_count = _read_numbered_staff(spark, source)
    train_size = row_count * 7 // 10
    specs = [_build_training_spec(model, held_out=1) for model in MODEL_INPUTS]
    results = train_networks(
        staff_df,
        (col("place") > train_size).cast("int"),
        specs,
        epochs,
        patience,
        training,
    )
    history = [
        (model, epoch, train_size, row_count - train_size, *losses)
        for model, result in zip(MODEL_INPUTS, results)
        for epoch, losses in enumerate(result.losses, start=1)
    ]
    schema = "model string, epoch int, train_rows bigint, validation_rows bigint, train_loss double, validation_loss double"
    return create_small_dataframe(spark, history, schema)


def _consecutive_fold(size: int, folds: int) -> Column:
    """Assign contiguous, 1-based folds in ``place`` order. Sizes differ by at most one, with larger folds first."""
    base_size, num_larger_folds = divmod(size, folds)
    row_index = col("place") - 1
    small_fold_index = floor((row_index - num_larger_folds) / max(base_size, 1))
    return (
        when(
            row_index < num_larger_folds * (base_size + 1),
            floor(row_index / (base_size + 1)),
        ).otherwise(small_fold_index)
        + 1
    )


def neural_cross_validation(
    spark: SparkSession,
    source: str,
    folds: int = 10,
    epochs: int = EPOCHS,
    training: Training = Training(),
) -> DataFrame:
    """Cross-validate both models to measure the predictive value of protected attributes.

    Returns the test MSE per fold, alongside the MSE of a baseline that predicts the training mean.
    """
    staff_df, row_count = _read_numbered_staff(spark, source)
    fold_column = _consecutive_fold(row_count, folds)
    (fold_moments,) = moments_by(staff_df, array("target"), [fold_column])

    def compute_baseline_mse(fold: int) -> float | None:
        test = fold_moments[fold]
        train = pool_moments(
            moments for fold_id, moments in fold_moments.items() if fold_id != fold
        )
        return (
            test.scatter[0, 0] / test.size + (test.mean[0] - train.mean[0]) ** 2
            if train
            else None
        )

    runs = [(model, fold) for model in MODEL_INPUTS for fold in fold_moments]
    results = train_networks(
        staff_df,
        fold_column,
        [_build_training_spec(*run) for run in runs],
        epochs,
        training=training,
    )
    scores = [
        (
            model,
            fold,
            fold_moments[fold].size,
            result.losses[-1][1],
            compute_baseline_mse(fold),
        )
        for (model, fold), result in zip(runs, results)
    ]
    return create_small_dataframe(
        spark,
        scores,
        "model string, fold int, test_rows bigint, mse double, baseline_mse double",
    )


def _fit_background_clusters(
    rows: DataFrame, num_clusters: int, seed: int
) -> dict[str, kmeans.Clustering]:
    """Fit k-means on each model's features, sharing one copy of the data and each pass over it."""
    with Blocks(rows, col("features")) as blocks:
        if not blocks.size:
            return {}
        sample_tasks = [
            partial(
                distinct_sample, rows, _model_features(model), kmeans.INIT_SAMPLE_SIZE
            )
            for model in MODEL_INPUTS
        ]
        initial_centres = [
            kmeans.initialise_centres(sample, num_clusters, seed)
            for sample in run_concurrently(rows.sparkSession, sample_tasks)
        ]
        return dict(
            zip(
                MODEL_INPUTS,
                kmeans.fit_kmeans(
                    blocks, initial_centres, order_axis=0, tolerance=1e-3
                ),
            )
        )


def _explain_model(
    examples: TrainingData,
    model: str,
    network: Network,
    sample_size: int | None,
    background: kmeans.Clustering | None,
    seed: int,
) -> DataFrame:
    """Compute one model's predictions, base value and feature attributions in pounds.

    Uses a sample of employees, or all employees if ``sample_size`` is None.
    """
    staff_df = examples.rows
    features = _model_features(model)
    scaler = examples.pay_scale
    attributions = array().cast("array<double>")
    base_value = lit(None).cast("double")
    row_count = 0
    if background:
        row_count = int(background.sizes.sum())
        weights = background.sizes / row_count
        attributions = shapley_values(
            network, background.means, weights, features, seed
        )
        base_value = scaler.undo(
            lit(float(weights @ network.predict(background.means)))
        )

    selected_df = (
        staff_df
        if sample_size is None
        else sample_exact(staff_df, "employee", sample_size, f"{model} {seed}")
    )
    num_partitions = task_count(
        staff_df.sparkSession, sample_size or row_count, *EXPLAINED_ROWS_PER_TASK
    )
    return (
        selected_df.repartition(num_partitions, "employee")
        .withColumn("values", attributions)
        .select(
            lit(model).alias("model"),
            "employee",
            "actual",
            _predict_pay(examples, model, network).alias("prediction"),
            base_value.alias("base_value"),
            transform("values", lambda value: value * scaler.unit).alias(
                "attributions"
            ),
        )
    )


def _explode_attributions(explanations_df: DataFrame) -> DataFrame:
    """Explode ``attributions`` into one row per ``feature`` and its ``attribution``.

    ``FAIR_INPUTS`` come first in both models, so one list of feature names works for both.
    """
    exploded_df = explanations_df.select(
        "*", posexplode("attributions").alias("slot", "attribution")
    )
    return exploded_df.withColumn(
        "feature", lit(list(MODEL_INPUTS["all"]))[col("slot")]
    )


def _explain_models(
    examples: TrainingData,
    writer: Outputs,
    sample_size: int | None,
    num_clusters: int,
    epochs: int,
    training: Training,
) -> DataFrame:
    networks = _fit_on_all_rows(examples, epochs, training)
    backgrounds = _fit_background_clusters(examples.rows, num_clusters, training.seed)
    per_model_dfs = run_concurrently(
        examples.rows.sparkSession,
        [
            partial(
                _explain_model,
                examples,
                model,
                network,
                sample_size,
                backgrounds.get(model),
                training.seed,
            )
            for model, network in networks.items()
        ],
    )
    explanations_df = checkpoint(union_all(per_model_dfs))
    mean_abs_attribution = avg(F.abs("attribution")).alias("mean_absolute_attribution")
    writer.table(
        "mean_effects",
        _explode_attributions(explanations_df)
        .groupBy("model", "feature")
        .agg(mean_abs_attribution),
    )
    return explanations_df


def pay_attribution(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sample_size: int = 400,
    background_size: int = 40,
    epochs: int = EPOCHS,
    training: Training = Training(),
) -> DataFrame:
    """Compute Shapley values in pounds for each model and feature, for a sample of employees.

    The background dataset is the k-means centres of all employees. Reports the mean absolute attribution per feature.
    """
    writer = Outputs(spark, output, "pay_attribution")
    explanations_df = _explain_models(
        prepare_training_data(spark, source),
        writer,
        sample_size,
        background_size,
        epochs,
        training,
    )
    return _explode_attributions(explanations_df).select(
        "model", "employee", "feature", "attribution", "base_value", "prediction"
    )


def explain_all_employees(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    background_size: int = 40,
    epochs: int = EPOCHS,
    training: Training = Training(),
) -> DataFrame:
    """Return both models' predictions and Shapley values in pounds for every employee.

    The ``inputs`` report lists feature names in ``attributions`` order. Also reports the mean absolute attribution per
    feature.
    """
    writer = Outputs(spark, output, "explain_all_employees")
    writer.figures("inputs", MODEL_INPUTS)
    return _explain_models(
        prepare_training_data(spark, source),
        writer,
        None,
        background_size,
        epochs,
        training,
    )
