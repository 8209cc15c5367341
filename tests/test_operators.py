"""Test DataFrame operators on small inputs, edge cases and skewed data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from paylens.operators.cleaning import drop_incomplete_rows, flag_duplicates
from paylens.operators.features import build_feature_matrix, fit_label_encoding
from paylens.operators.lookup import join_lookup
from paylens.operators.ordering import with_row_number, with_group_row_index
from paylens.operators.outliers import flag_outliers, trim_by_quantiles
from paylens.operators.peers import score_against_peers
from paylens.operators.quantiles import group_quantiles, exact_quantiles, rank_values
from paylens.operators.scaling import column_statistics
from paylens.operators.upsert import SchemaMismatchError, upsert
from paylens.settings import Features, SettingsError, Target
from tests.tables import assert_same_rows

RNG = np.random.default_rng(0)
QUANTILES = [0, 0.05, 0.25, 0.5, 0.95, 1]
DISTRIBUTIONS = {
    "one value": np.array([3.5]),
    "both signs and zeros": np.concatenate(
        [RNG.normal(0, 1e3, 500), np.zeros(200), [-0.0, 1e300, -1e-300]]
    ),
    "a third tied": np.concatenate(
        [RNG.lognormal(10, 1, 2000).round(2), np.full(1000, 22026.47)]
    ),
    "all but equal": np.append(1e9 + RNG.integers(0, 900, 1000) * 1e-6, 1.001e9),
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_quantiles_are_exact(spark, shape):
    df = spark.createDataFrame(
        [(value,) for value in [*DISTRIBUTIONS[shape].tolist(), None]], "pay double"
    )
    np.testing.assert_allclose(
        exact_quantiles(df, "pay", QUANTILES),
        np.quantile(DISTRIBUTIONS[shape], QUANTILES),
        rtol=1e-14,
    )


def test_group_quantiles_are_exact_across_range_partitions(spark, as_if_large):
    df = spark.createDataFrame(
        pd.concat(
            pd.DataFrame({"shape": k, "pay": v}) for k, v in DISTRIBUTIONS.items()
        )
    )
    probabilities = {f"p{i}": probability for i, probability in enumerate(QUANTILES)}
    for shape, size, *actual in group_quantiles(
        rank_values(df, ["shape"], "pay"), ["shape"], probabilities
    ).collect():
        assert size == len(DISTRIBUTIONS[shape])
        np.testing.assert_allclose(
            actual, np.quantile(DISTRIBUTIONS[shape], QUANTILES), rtol=1e-14
        )


def test_trimming_and_outlier_flags_handle_boundary_values(spark):
    assert trim_by_quantiles(spark.range(61), "id", 0.05, 0.95).agg(
        F.min("id"), F.max("id")
    ).first() == (3, 57)
    df = spark.createDataFrame(
        [-4.0, -1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 6.9, 9.9, None], "double"
    ).toDF("pay")
    flags = {
        row.pay: (row.possible, row.probable)
        for row in flag_outliers(df, "pay").collect()
        if row.possible
    }
    assert flags == {-4.0: (True, True), -1.0: (True, False), 9.9: (True, False)}


def test_row_numbers_are_contiguous_across_range_partitions(spark, as_if_large):
    df = spark.range(5000).selectExpr(
        "xxhash64(id) AS key", "if(id % 3 = 0, NULL, id % 40) AS team"
    )
    expected = df.toPandas().sort_values("key")
    expected["number"] = range(1, 5001)
    assert_same_rows(
        with_row_number(df, ["key"], "number").drop("team"),
        expected.drop(columns="team"),
    )
    expected["number"] = expected.groupby("team", dropna=False).cumcount()
    assert_same_rows(
        with_group_row_index(df, ["team"], ["key"], "number").drop("team"),
        expected.drop(columns="team"),
    )


def get_max_partition_size(df) -> int:
    return max(df.rdd.glom().map(len).collect())


def test_large_lookup_join_avoids_skew_on_hot_and_null_keys(spark, as_if_large):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    joined_df = join_lookup(
        df,
        spark.range(20_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        spread_by="id",
    )
    assert_same_rows(
        joined_df, df.withColumn("value", expr("if(key < 20000, -key, NULL)"))
    )
    assert get_max_partition_size(joined_df) < 7000


def test_large_label_encoding_avoids_skew_on_null_and_unseen_categories(
    spark, as_if_large
):
    encoding = fit_label_encoding(
        spark.range(1000, 2000).selectExpr("string(id) AS team"), ["team"]
    )
    team = expr(
        "CASE employee % 3 WHEN 0 THEN 'new' WHEN 1 THEN string(1000 + employee % 1000) END"
    )
    encoded_df = encoding.attach(
        spark.range(30_000).toDF("employee").withColumn("team", team), "code"
    )
    assert (
        encoded_df.where(
            "code_team <=> if(employee % 3 = 1, employee % 1000, NULL)"
        ).count()
        == 30_000
    )
    assert get_max_partition_size(encoded_df) < 7000


def test_columns_at_least_forty_percent_missing_are_set_to_null(spark):
    df = spark.range(100).select(
        "id", *[when(col("id") >= n, 1).alias(f"lacks_{n}") for n in (39, 40, 41)]
    )
    cleaned_df = drop_incomplete_rows(df, df.columns)
    assert cleaned_df.agg(*[count(name) for name in cleaned_df.columns]).first() == (
        61,
        61,
        0,
        0,
    )


def test_flag_duplicates_distinguishes_null_from_empty_string_but_not_signed_zeros(
    spark,
):
    rows = [
        (5, None, "", 0.0),
        (2, None, "", -0.0),
        (3, "", None, 0.0),
        (4, "", "", 0.0),
        (9, None, "", 0.0),
    ]
    flagged_df = flag_duplicates(
        spark.createDataFrame(rows, "line long, a string, b string, c double"),
        "line",
        "first",
    )
    assert dict(flagged_df.select("line", "first").collect()) == {
        2: None,
        3: None,
        4: None,
        5: 2,
        9: 2,
    }


def test_upsert_matches_columns_by_name_and_preserves_unmatched_rows(spark):
    existing_df = spark.createDataFrame(
        [(key, "old", "seen") for key in (0, 1, 2, 9)],
        "key long, name string, note string",
    )
    incoming_df = spark.createDataFrame(
        [(None, 1), ("new", 3)], "name string, key long"
    )
    assert sorted(
        upsert(existing_df, incoming_df, "key", not_loaded=["note"]).collect()
    ) == [
        (0, "old", "seen", "kept"),
        (1, None, None, "updated"),
        (2, "old", "seen", "kept"),
        (3, "new", None, "inserted"),
        (9, "old", "seen", "kept"),
    ]
    with pytest.raises(SchemaMismatchError, match="note"):
        upsert(existing_df, incoming_df, "key")


def test_equal_differences_scale_to_minimum_and_rows_without_peers_have_null_label(
    spark,
):
    staff = [(1, 0.0, 5.0), (2, -0.0, 5.0), (3, None, 9.0)]
    df = spark.createDataFrame(staff, "employee long, age double, pay double")
    scored_df = score_against_peers(df, "pay", ["age"]).select(
        "employee", "sd", "pay_label"
    )
    assert sorted(scored_df.collect()) == [
        (1, -1.0, "underpaid"),
        (2, -1.0, "underpaid"),
        (3, None, None),
    ]


def test_scaling_is_invertible_and_constants_scale_to_zero(spark):
    df = spark.range(7).selectExpr("0.1D AS flat", "id * id AS pay")
    for name, statistics in column_statistics(df, df.columns).items():
        for scaler in (
            statistics.min_max,
            statistics.z_population,
            statistics.z_sample,
        ):
            scaled = scaler.apply(col(name))
            max_error, max_magnitude = df.agg(
                F.max(F.abs(scaler.undo(scaled) - col(name))), F.max(F.abs(scaled))
            ).first()
            assert max_error < 1e-12 and (max_magnitude == 0) == (name == "flat")


@pytest.mark.parametrize("large", [False, True])
def test_label_encoding_orders_numbers_by_value_and_strings_by_code_point(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    df = spark.createDataFrame(
        [(10, "10"), (9, "9"), (-1, "a"), (None, "B")], "grade int, team string"
    )
    codes_df = fit_label_encoding(df, df.columns).table.orderBy("feature", "code")
    assert [row.level for row in codes_df.collect()] == [
        "-1",
        "9",
        "10",
        "10",
        "9",
        "B",
        "a",
    ]


def test_feature_matrix_applies_target_and_feature_settings(spark):
    staff_df = spark.createDataFrame(
        [
            (1, 100.0, " 5.5", "1", "York Mill", "b", "z", "1 years 6 months"),
            (2, 200.0, "10", "none", "Nowhere", None, "y", "2 years 0 months"),
            (3, 300.0, "0", "2", None, "a", "x", "0 years 3 months"),
            (4, 400.0, "0", "2", None, "c", "x", "soon"),
        ],
        "employee long, pay double, bonus string, car string, site string, grade string, team string, service string",
    )
    prices_df = spark.createDataFrame(
        [
            ("leeds", "rent", "Rent", "Flat", 30.0),
            ("york", "rent", "Rent", "Flat", 20.0),
        ],
        "city string, basket string, category string, item_type string, cost double",
    )
    matrix = build_feature_matrix(
        staff_df,
        Target(
            "pay", ["bonus", "car"], location="site", base_city="Leeds", by_rent=True
        ),
        Features(
            ["grade"],
            ["service"],
            ["team"],
            service_text=["service"],
            scale_numeric=False,
        ),
        prices_df,
    )
    assert (matrix.slots, matrix.skipped_benefits) == (
        ["grade_b", "service", "team"],
        ["car"],
    )
    assert sorted(matrix.dense_rows.select("target", "features").collect()) == [
        (155.5, [1, 1.5, 1]),
        (210.0, [0, 2, 0.5]),
        (300.0, [0, 0.25, 0]),
    ]
    with pytest.raises(SettingsError, match="hours"):
        build_feature_matrix(
            staff_df, Target("pay", weekly_hours="hours"), Features(numeric=["pay"])
        )


def test_compact_features_stay_narrow_and_expand_to_matching_dense_vectors(spark):
    staff_df = spark.range(24_000).selectExpr(
        "id employee", "1D pay", "id % 3 grade", "id % 12000 team", "id age"
    )
    matrix = build_feature_matrix(
        staff_df,
        Target("pay"),
        Features(["grade", "team"], ["age"], scale_numeric=False),
    )
    assert len(matrix.slots) == 2 + 11_999 + 1
    assert matrix.rows.where("employee = 5").first().features == [2, 7, 5]
    dense_vector = matrix.dense_rows.where("employee = 5").first().features
    nonzero_features = {
        name: value
        for name, value in zip(matrix.slots, dense_vector, strict=True)
        if value
    }
    assert nonzero_features == {"grade_2": 1, "team_5": 1, "age": 5}
    selected_df = matrix.only(["team_6", "grade_2", "team_4"]).dense_rows.where(
        "employee IN (4, 5, 6)"
    )
    assert [row.features for row in selected_df.orderBy("employee").collect()] == [
        [0, 1, 0],
        [1, 0, 0],
        [0, 0, 1],
    ]


@pytest.mark.parametrize(
    "settings",
    [
        lambda: Target(""),
        lambda: Target("pay", benefits="bonus"),
        lambda: Target("pay", weekly_hours="hours", full_time_hours=None),
        lambda: Target("pay", location="site", base_city=None),
        lambda: Target("pay", percentiles=(5, 95)),
        lambda: Features(),
        lambda: Features(one_hot=["team"], coded=["team"]),
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(SettingsError):
        settings()
