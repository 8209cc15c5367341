"""k-nearest neighbours (k-NN) jobs for employee classification and similarity search."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from paylens.functions.numbers import to_feature_array, rounded
from paylens.models.cells import METRICS
from paylens.models.classification import accuracy, class_report, confusion_counts
from paylens.models.neighbours import NeighbourIndex, SearchConfig, exclude_self_matches
from paylens.models.role_neighbours import find_neighbours_by_role
from paylens.models.voting import classify, majority_vote
from paylens.operators.features import fit_label_encoding
from paylens.operators.levels import LevelLookup
from paylens.operators.lookup import join_lookup
from paylens.operators.ordering import with_row_number
from paylens.operators.sampling import assign_stratified_folds, in_modulo_test_set
from paylens.operators.scaling import standardised_point
from paylens.operators.upsert import union_all
from paylens.plans.studies import (
    NUMERIC_FEATURES_1_5,
    ROLE_COLUMNS_1_4,
    read_complete_staff_1_5,
    read_staff_with_pay_range_1_4,
)
from paylens.runtime import checkpoint, run_concurrently
from paylens.sources.extracts import read_extract

SMALL_K_VALUES = (2, 3, 4, 5, 6)


def _read_points_1_5(spark: SparkSession, source: str) -> DataFrame:
    return read_complete_staff_1_5(spark, source).select(
        col("employee").alias("id"),
        to_feature_array(NUMERIC_FEATURES_1_5).alias("point"),
        col("pay_label").alias("label"),
    )


def _read_labelled_points_1_5(spark: SparkSession, source: str) -> DataFrame:
    return _read_points_1_5(spark, source).filter(col("label").isNotNull())


def _fill_missing_k(metrics_df: DataFrame, most_neighbours: int) -> DataFrame:
    """Return ``metrics_df`` with a row for each k, even if no employee was scored."""
    k_values_df = metrics_df.sparkSession.range(1, most_neighbours + 1, numPartitions=1)
    return k_values_df.select(col("id").cast("int").alias("k")).join(
        metrics_df, "k", "left"
    )


def knn_pay_label(
    spark: SparkSession, source: str, counts: Sequence[int] = SMALL_K_VALUES
) -> DataFrame:
    """Predict pay labels for client 1.5's held-out and unlabelled employees by k-NN majority vote, for each k."""
    points_df = _read_points_1_5(spark, source)
    is_train = col("label").isNotNull() & ~in_modulo_test_set("id", 5)
    predictions_df = classify(
        points_df.filter(is_train), points_df.filter(~is_train), counts
    )
    return predictions_df.dropna(subset=["predicted"]).select(
        col("id").alias("employee"),
        "k",
        col("label").alias("pay_label"),
        col("predicted").alias("predicted_label"),
        "vote_share",
    )


def knn_accuracy_by_k(
    spark: SparkSession, source: str, most_neighbours: int = 10
) -> DataFrame:
    """Compute training and test accuracy of the k-NN pay label classifier for each k."""
    points_df = _read_labelled_points_1_5(spark, source)
    is_test = in_modulo_test_set("id", 4)
    metrics_df = (
        classify(points_df.filter(~is_test), points_df, range(1, most_neighbours + 1))
        .groupBy("k")
        .agg(
            count_if(~is_test).alias("train_rows"),
            count_if(is_test).alias("test_rows"),
            accuracy(~is_test).alias("train_accuracy"),
            accuracy(is_test).alias("test_accuracy"),
        )
    )
    return _fill_missing_k(metrics_df, most_neighbours).fillna(
        0, ["train_rows", "test_rows"]
    )


def knn_grid_search(
    spark: SparkSession, source: str, most_neighbours: int = 24, folds: int = 5
) -> DataFrame:
    """Find the best k for the pay label classifier by stratified cross-validation.

    A single neighbour search is reused for all folds and values of k.
    """
    points_df = checkpoint(
        assign_stratified_folds(
            _read_labelled_points_1_5(spark, source), "label", ["id"], folds
        )
    )
    points_df = points_df.withColumnRenamed("fold", "tag")
    predictions_df = classify(points_df, points_df, range(1, most_neighbours + 1))
    scores_df = predictions_df.groupBy("k", col("tag").alias("fold")).agg(
        accuracy().alias("accuracy")
    )
    scores_df = checkpoint(
        scores_df.withColumn(
            "mean_accuracy", avg("accuracy").over(Window.partitionBy("k"))
        )
    )
    best_k = scores_df.agg(
        min_by("k", struct(-rounded(col("mean_accuracy"), 9), "k"))
    ).first()[0]
    return scores_df.withColumn("is_best", col("k") == best_k)


def knn_confusion_matrix(
    spark: SparkSession, source: str, counts: Sequence[int] = SMALL_K_VALUES
) -> DataFrame:
    """Compute the k-NN pay label classifier's full confusion matrix and misclassification count for each k."""
    points_df = _read_labelled_points_1_5(spark, source)
    is_test = in_modulo_test_set("id", 5)
    observed_df = confusion_counts(
        classify(points_df.filter(~is_test), points_df.filter(is_test), counts),
        by=["k"],
    )
    labels_df = (
        points_df.select("label")
        .distinct()
        .select(explode(lit(list(counts))).alias("k"), "label")
    )
    label_pairs_df = labels_df.toDF("k", "true_label").join(
        labels_df.toDF("k", "predicted_label"), "k"
    )
    error_count = when(
        col("true_label") != col("predicted_label"), col("employees")
    ).otherwise(0)
    confusion_df = label_pairs_df.join(
        observed_df, label_pairs_df.columns, "left"
    ).fillna({"employees": 0})
    return confusion_df.withColumn(
        "misclassified", F.sum(error_count).over(Window.partitionBy("k"))
    )


def knn_class_report(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    """Compute k-NN precision, recall and F1 for each pay label, plus a support-weighted summary."""
    points_df = _read_labelled_points_1_5(spark, source)
    is_test = in_modulo_test_set("id", 4)
    return class_report(
        classify(points_df.filter(~is_test), points_df.filter(is_test), [k])
    )


def approx_nearest_neighbours(
    spark: SparkSession, source: str, k: int = 10, thoroughness: float = 0.6
) -> DataFrame:
    """Find approximate nearest neighbours for client 1.5's employees, pruning the least promising index cells."""
    points_df = _read_points_1_5(spark, source).drop("label")
    neighbours_df = exclude_self_matches(
        NeighbourIndex.build(points_df, SearchConfig(k + 1)).nearest(
            points_df, thoroughness
        ),
        k,
    )
    return neighbours_df.select(
        "id", posexplode("neighbours").alias("place", "found")
    ).select(
        col("id").alias("employee"),
        (col("place") + 1).alias("neighbour_no"),
        col("found.id").alias("neighbour"),
        "found.distance",
    )


def nearest_peer_distances(
    spark: SparkSession,
    source: str,
    peer_columns: Sequence[str] = ("post_name", "location"),
) -> DataFrame:
    """Find each employee's nearest neighbour in the same post and location, by Euclidean and Manhattan distance.

    Peer groups are separated by a large offset in an extra dimension. The neighbour join then partitions them like any
    other region of the feature space, combining small groups and splitting large ones.
    """
    staff_df = read_complete_staff_1_5(spark, source)
    point = standardised_point(staff_df, NUMERIC_FEATURES_1_5)
    # Z-scores are bounded by sqrt(row count), so this is an upper bound on the distance between peers.
    max_distance = 2 * len(NUMERIC_FEATURES_1_5) * math.sqrt(staff_df.count())

    staff_df = staff_df.dropna(subset=peer_columns).select(
        col("employee").alias("id"), point.alias("point"), *peer_columns
    )
    groups_df = (
        staff_df.groupBy(*peer_columns)
        .agg((count("*") - 1).alias("peers"))
        .filter(col("peers") > 0)
    )
    joined_df = join_lookup(
        staff_df,
        with_row_number(groups_df, ["peers", *peer_columns], "group"),
        peer_columns,
        "id",
    )
    points_df = checkpoint(
        joined_df.dropna(subset=["group"]).select(
            "id",
            "peers",
            array_prepend("point", col("group") * 2 * max_distance).alias("point"),
            lit(max_distance).alias("reach"),
        )
    )

    def find_nearest_peers(metric: str) -> DataFrame:
        neighbours_df = NeighbourIndex.build(
            points_df, SearchConfig(2, METRICS[metric], places=9)
        ).nearest(points_df)
        peer = col("neighbours")[0]
        return exclude_self_matches(neighbours_df, 1).select(
            col("id").alias("employee"),
            lit(metric).alias("metric"),
            "peers",
            peer.id.alias("nearest"),
            peer.distance.alias("distance"),
        )

    return union_all(
        run_concurrently(
            spark, [partial(find_nearest_peers, metric) for metric in METRICS]
        )
    )


def _with_role_vector(df: DataFrame, encoding: LevelLookup, key: str) -> DataFrame:
    """Add a ``point`` vector of age and label-encoded role columns, and flag unseen categories in ``unseen_level``."""
    codes = {name: col(f"code_{name}") for name in ROLE_COLUMNS_1_4}
    unseen_flags = [
        col(name).isNotNull() & code.isNull() for name, code in codes.items()
    ]
    return encoding.attach(df, "code", spread_by=key).withColumns(
        {
            "point": array(
                "age", *[coalesce(code, lit(0)) for code in codes.values()]
            ).cast("array<double>"),
            "unseen_level": greatest(*unseen_flags),
        }
    )


def salary_range_knn(
    spark: SparkSession, source: str, most_neighbours: int = 10
) -> DataFrame:
    """Compute k-NN training and test accuracy for each k, predicting client 1.4's salary range from role and age."""
    staff_df = read_staff_with_pay_range_1_4(spark, source)
    is_test = col("is_test")
    points_df = _with_role_vector(
        staff_df, fit_label_encoding(staff_df, ROLE_COLUMNS_1_4), "employee"
    ).select(
        col("employee").alias("id"),
        "point",
        "label",
        in_modulo_test_set("employee", 2).alias("is_test"),
    )
    queries_df = points_df.groupBy("point", "label", "is_test").agg(
        F.min("id").alias("id"), count("*").alias("size")
    )
    neighbours_df = find_neighbours_by_role(
        points_df.filter(~is_test),
        checkpoint(queries_df),
        len(ROLE_COLUMNS_1_4),
        most_neighbours,
    )
    metrics_df = (
        majority_vote(neighbours_df, range(1, most_neighbours + 1))
        .groupBy("k")
        .agg(
            accuracy(~is_test, col("size")).alias("train_accuracy"),
            accuracy(is_test, col("size")).alias("test_accuracy"),
        )
    )
    return _fill_missing_k(metrics_df, most_neighbours)


def score_new_extract(spark: SparkSession, source: str, k: int = 2) -> DataFrame:
    """Predict salary ranges for a new extract, including unseen roles, by k-NN on client 1.4's stored staff."""
    staff_df = read_staff_with_pay_range_1_4(spark, source)
    encoding = fit_label_encoding(staff_df, ROLE_COLUMNS_1_4)
    train_df = _with_role_vector(staff_df, encoding, "employee").withColumnRenamed(
        "employee", "id"
    )
    extract_df = (
        read_extract(spark, source, "1.4")
        .filter(col("age").isNotNull())
        .select("line_no", "age", *ROLE_COLUMNS_1_4)
    )
    encoded_df = _with_role_vector(extract_df, encoding, "line_no")

    queries_df = checkpoint(
        encoded_df.groupBy("point").agg(F.min("line_no").alias("id"))
    )
    neighbours_df = find_neighbours_by_role(
        train_df, queries_df, len(ROLE_COLUMNS_1_4), k
    )
    predictions_df = majority_vote(neighbours_df, [k]).select(
        "point", col("predicted").alias("predicted_range")
    )
    scored_df = join_lookup(
        encoded_df, checkpoint(predictions_df), ["point"], "line_no"
    )
    return scored_df.select("line_no", "predicted_range", "unseen_level")
