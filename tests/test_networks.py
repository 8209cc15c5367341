"""Test networks against numerical gradients and simple baselines, and attributions against exact Shapley values."""

import tracemalloc
from itertools import permutations
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from paylens.models import kmeans
from paylens.models import network as training_steps
from paylens.models.attribution import mean_marginal_contributions, shapley_values
from paylens.models.blocks import Blocks, distinct_sample
from paylens.models.network import (
    HIDDEN_UNITS,
    TrainingSpec,
    Network,
    Training,
    loss_gradient,
    train_networks,
)
from paylens.plans import networks
from tests.tables import load, r_squared, read_metrics


def make_random_network(num_inputs: int) -> Network:
    return Network(
        np.random.default_rng(0).normal(size=(num_inputs + 2) * HIDDEN_UNITS + 1)
    )


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(1)
    network = make_random_network(3)
    inputs = rng.random((20, 3))
    targets = rng.random(20)
    direction = rng.normal(size=len(network.weights))
    loss_plus, loss_minus = (
        np.mean(
            (Network(network.weights + step * direction).predict(inputs) - targets) ** 2
        )
        for step in (1e-7, -1e-7)
    )
    assert loss_gradient(network, inputs, targets) @ direction == pytest.approx(
        (loss_plus - loss_minus) / 2e-7, rel=1e-5
    )


def test_held_out_rows_do_not_affect_weights(spark, as_if_large):
    df = spark.range(600).selectExpr(
        "id AS employee", "array(id / 600, id % 7 / 7) AS features", "id % 3 AS fold"
    )
    results = [
        train_networks(
            df.withColumn("target", expr(target)),
            col("fold"),
            [TrainingSpec([0, 1], held_out=2)],
            epochs=7,
        )
        for target in ("features[0]", "if(fold = 2, 9, features[0])")
    ]
    (clean_fit,), (corrupted_fit,) = results
    np.testing.assert_allclose(
        clean_fit.network.weights, corrupted_fit.network.weights, atol=1e-7
    )
    assert clean_fit.losses[-1][1] < 0.1 < 50 < corrupted_fit.losses[-1][1]


def test_seeded_training_is_independent_of_parallelism(spark, monkeypatch):
    df = spark.range(5000).selectExpr(
        "id AS employee", "array(id / 5000, cos(id)) AS features", "sin(id) AS target"
    )
    weights = []
    for cores in (2, 11):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        (result,) = train_networks(
            df.repartition(cores),
            lit(0),
            [TrainingSpec([0, 1])],
            3,
            training=Training(seed=5),
        )
        weights.append(result.network.weights)
    np.testing.assert_array_equal(*weights)


def make_replica_rows() -> np.ndarray:
    """Return training rows for one model replica: target, fold and three inputs."""
    inputs = np.random.default_rng(4).random((2000, 3))
    return np.column_stack([inputs.mean(axis=1), np.arange(2000) % 7, inputs]).astype(
        np.float32
    )


def test_batched_fold_training_matches_separate_training(monkeypatch):
    specs = [TrainingSpec(range(2 + fold % 2), fold) for fold in range(7)]
    tasks = [
        (spec, training_steps._initial_state(len(spec.slots), 0)) for spec in specs
    ]
    separate_results = [
        training_steps._run_local_epoch(
            [task], Training(), False, 0, make_replica_rows()
        )[0]
        for task in tasks
    ]
    monkeypatch.setattr(
        training_steps, "loss_gradient", gradient_spy := Mock(wraps=loss_gradient)
    )
    batched_results = training_steps._run_local_epoch(
        tasks, Training(), False, 0, make_replica_rows()
    )
    assert gradient_spy.call_count < 2000 / 16
    for (_, _, expected), (_, _, actual) in zip(separate_results, batched_results):
        np.testing.assert_allclose(actual[0], expected[0], atol=1e-5)


def test_dead_units_are_skipped_without_affecting_weights():
    spec = TrainingSpec(range(3))
    initial_state = training_steps._initial_state(3, 0)
    Network(initial_state.weights).layers[1][20:] = -5
    (state,) = training_steps._run_adam_epoch(
        [(spec, initial_state)], make_replica_rows(), Training(), 0
    )
    assert state.alive[:20].any() and not state.alive[20:].any()
    (pruned_state,), (full_state,) = (
        training_steps._run_adam_epoch(
            [(spec, state._replace(alive=active_mask))],
            make_replica_rows(),
            Training(),
            1,
        )
        for active_mask in (state.alive, initial_state.alive)
    )
    np.testing.assert_allclose(pruned_state.weights, full_state.weights, atol=1e-6)


def test_training_steps_reuse_buffers(monkeypatch):
    peak_bytes = []

    def trace_loss_gradient(*args) -> np.ndarray:
        tracemalloc.start()
        gradient = loss_gradient(*args)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return gradient

    monkeypatch.setattr(training_steps, "loss_gradient", trace_loss_gradient)
    training_steps._run_adam_epoch(
        [(TrainingSpec(range(3)), training_steps._initial_state(3, 0))],
        make_replica_rows(),
        Training(),
        0,
    )
    assert len(peak_bytes) == 2000 / 16
    assert max(peak_bytes) < np.zeros((16, HIDDEN_UNITS), np.float32).nbytes


def test_both_networks_score_close_to_least_squares_baseline(
    spark, any_source, tmp_path
):
    scored = networks.fair_vs_all_pay(spark, any_source, tmp_path).toPandas()
    pay = load(any_source, "staff_a").set_index("employee").salary_per_month_35ft
    q1, q3 = pay.quantile([0.25, 0.75])
    assert set(scored.employee) == set(
        pay.index[pay.between(4 * q1 - 3 * q3, 4 * q3 - 3 * q1, inclusive="neither")]
    )
    assert (
        (scored.pay_label == "underpaid") == (scored.fair_prediction > scored.actual)
    ).all()

    scored = scored.merge(
        networks.prepare_training_data(spark, any_source)
        .rows.select("employee", "features")
        .toPandas()
    )
    for model, inputs in networks.MODEL_INPUTS.items():
        design_matrix = np.column_stack(
            [np.stack(scored.features)[:, : len(inputs)], np.ones(len(scored))]
        )
        baseline_r2 = r_squared(
            scored.actual,
            design_matrix @ np.linalg.lstsq(design_matrix, scored.actual)[0],
        )
        assert (
            r_squared(scored.actual, scored[f"{model}_prediction"]) > baseline_r2 - 0.05
        )
        assert (
            scored.groupby([row.tobytes() for row in design_matrix])[
                f"{model}_prediction"
            ]
            .nunique()
            .max()
            == 1
        )

    report = (
        pd.read_parquet(tmp_path / "by_gender")
        .dropna(subset="gender")
        .set_index(["pay_label", "gender"])
    )
    np.testing.assert_allclose(
        report["median"].sort_index(),
        scored.groupby(["pay_label", "gender"]).actual.median(),
    )
    assert "team" in set(pd.read_parquet(tmp_path / "dictionary").feature)


def test_loss_history_ends_at_early_stopping_epoch(spark, source):
    targets = (
        networks.prepare_training_data(spark, source)
        .rows.toPandas()
        .sort_values("employee")
        .target
    )
    train_size = len(targets) * 7 // 10
    history = (
        networks.neural_loss_history(spark, source).toPandas().sort_values("epoch")
    )
    assert set(zip(history.train_rows, history.validation_rows)) == {
        (train_size, len(targets) - train_size)
    }
    assert set(history.model) == {"fair", "all"}
    for _, model_history in history.groupby("model"):
        losses = model_history.validation_loss.to_numpy()
        stop_epochs = [
            epoch
            for epoch in range(1, len(losses) + 1)
            if epoch - 1 - losses[:epoch].argmin() >= 10
        ]
        assert model_history.epoch.tolist() == list(
            range(1, min([*stop_epochs, 200]) + 1)
        )
        assert 0 < losses.min() < targets[train_size:].var() / 2


def test_cross_validation_uses_consecutive_folds(spark, source):
    targets = (
        networks.prepare_training_data(spark, source)
        .rows.toPandas()
        .sort_values("employee")
        .target.to_numpy()
    )
    folds = np.array_split(np.arange(len(targets)), 10)
    scores = (
        networks.neural_cross_validation(spark, source).toPandas().sort_values("fold")
    )
    assert len(scores) == 20
    for _, model_scores in scores.groupby("model"):
        assert model_scores.test_rows.tolist() == [len(fold) for fold in folds]
        baselines = [
            np.mean((targets[fold] - np.delete(targets, fold).mean()) ** 2)
            for fold in folds
        ]
        np.testing.assert_allclose(model_scores.baseline_mse, baselines)
        assert model_scores.mse.mean() < model_scores.baseline_mse.mean() / 2


def test_attributions_are_close_to_exact_shapley_values(spark):
    rng = np.random.default_rng(2)
    network = make_random_network(6)
    background = rng.random((4, 6))
    weights = np.array([0.5, 0.3, 0.199, 0.001])
    inputs = rng.random((5, 6))
    background[:, 5] = inputs[:, 5] = 0.5
    expected = np.zeros(inputs.shape)
    for order in permutations(range(6)):
        masked_inputs = np.repeat(background[None], len(inputs), axis=0)
        for feature_idx in order:
            previous_prediction = network.predict(masked_inputs) @ weights
            masked_inputs[:, :, feature_idx] = inputs[:, None, feature_idx]
            expected[:, feature_idx] += (
                network.predict(masked_inputs) @ weights - previous_prediction
            ) / 720

    df = spark.createDataFrame(pd.DataFrame({"inputs": list(inputs)}))
    actual = np.array(
        [
            row[0]
            for row in df.select(
                shapley_values(network, background, weights, "inputs")
            ).collect()
        ]
    )
    assert np.abs(actual - expected).sum() < 0.05 * np.abs(expected).sum()
    assert not actual[:, 5].any()


def compute_expected_attributions(
    network: Network,
    baseline: np.ndarray,
    feature_orders: np.ndarray,
    inputs: np.ndarray,
) -> np.ndarray:
    attributions = np.zeros(inputs.shape)
    for order in feature_orders:
        masked_inputs = np.tile(baseline, (len(inputs), 1))
        for feature_idx in order:
            previous_prediction = network.predict(masked_inputs)
            masked_inputs[:, feature_idx] = inputs[:, feature_idx]
            attributions[:, feature_idx] += (
                network.predict(masked_inputs) - previous_prediction
            ) / len(feature_orders)
    return attributions


def test_marginal_contributions_match_full_network_evaluation():
    rng = np.random.default_rng(3)
    network = make_random_network(6)
    args = (
        network,
        rng.random(6),
        rng.random((8, 6)).argsort(axis=1),
        rng.random((1100, 6)),
    )
    np.testing.assert_allclose(
        mean_marginal_contributions(*args),
        compute_expected_attributions(*args),
        atol=1e-11,
    )


def test_attributions_include_unit_active_only_between_baseline_and_input():
    network = Network(np.zeros(4 * HIDDEN_UNITS + 1))
    hidden_weights, hidden_bias, output_weights, _ = network.layers
    hidden_weights[:, 0], hidden_bias[0], output_weights[0] = (2, -2), -1, 1
    actual = mean_marginal_contributions(
        network, np.zeros(2), np.array([[0, 1], [1, 0]]), np.ones((1, 2))
    )
    assert actual.tolist() == [[0.5, -0.5]]


def test_background_clusters_share_blocks_and_match_separate_fits(spark, monkeypatch):
    features = list(np.random.default_rng(5).random((3000, 30)))
    df = spark.createDataFrame(
        pd.DataFrame({"employee": range(3000), "features": features})
    )
    monkeypatch.setattr(networks, "Blocks", blocks_spy := Mock(wraps=Blocks))
    actual = networks._fit_background_clusters(df, 4, seed=0)
    assert blocks_spy.call_count == 1
    for model in networks.MODEL_INPUTS:
        inputs = networks._model_features(model)
        initial_centres = kmeans.initialise_centres(
            distinct_sample(df, inputs, kmeans.INIT_SAMPLE_SIZE), 4
        )
        with Blocks(df, inputs) as blocks:
            (expected,) = kmeans.fit_kmeans(
                blocks, [initial_centres], order_axis=0, tolerance=1e-3
            )
        np.testing.assert_array_equal(actual[model].sizes, expected.sizes)
        np.testing.assert_allclose(actual[model].means, expected.means)


def test_attributions_add_up_to_the_prediction(spark, source, tmp_path):
    explanations = networks.pay_attribution(
        spark, source, tmp_path, epochs=10
    ).toPandas()
    employee_totals = explanations.groupby(["model", "employee"]).agg(
        inputs=("feature", "nunique"),
        total=("attribution", "sum"),
        base=("base_value", "max"),
        to=("prediction", "max"),
    )
    assert employee_totals.inputs.value_counts().to_dict() == {20: 400, 30: 400}
    np.testing.assert_allclose(
        employee_totals.base + employee_totals.total, employee_totals.to, rtol=1e-7
    )
    assert len(pd.read_parquet(tmp_path / "mean_effects")) == 50


def test_attributions_cover_every_employee(spark, awkward_source, tmp_path):
    explanations = networks.explain_all_employees(
        spark, awkward_source, tmp_path, epochs=5
    ).toPandas()
    predictions = (
        networks.fair_vs_all_pay(spark, awkward_source, epochs=5)
        .toPandas()
        .set_index("employee")
    )
    effects = (
        pd.read_parquet(tmp_path / "mean_effects")
        .set_index(["model", "feature"])
        .mean_absolute_attribution
    )
    assert list(explanations) == [
        "model",
        "employee",
        "actual",
        "prediction",
        "base_value",
        "attributions",
    ]
    for model, inputs in read_metrics(tmp_path, "inputs").items():
        model_rows = explanations[explanations.model == model].set_index("employee")
        assert (
            model_rows.prediction.to_dict()
            == predictions[f"{model}_prediction"].to_dict()
        )
        np.testing.assert_allclose(
            model_rows.base_value + np.stack(model_rows.attributions).sum(axis=1),
            model_rows.prediction,
            rtol=1e-7,
        )
        np.testing.assert_allclose(
            effects[model][inputs],
            np.abs(np.stack(model_rows.attributions)).mean(axis=0),
        )
