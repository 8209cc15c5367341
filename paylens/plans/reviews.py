"""Jobs that score client 1.5 against peer means and train models on the scored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paylens.functions.numbers import to_feature_array
from paylens.models.classification import accuracy, confusion_counts
from paylens.models.voting import classify
from paylens.operators.peers import peer_mean_columns, score_against_peers
from paylens.operators.sampling import in_modulo_test_set
from paylens.plans.clusters import with_two_clusters
from paylens.plans.factors import components
from paylens.plans.loading import load_client
from paylens.plans.studies import NUMERIC_FEATURES_1_5, PEER_COLUMNS_1_5
from paylens.runtime import checkpoint
from paylens.sources.outputs import Outputs
from paylens.sources.tables import read_table


def load_score_classify_1_5(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    store: str | None = None,
    peer_columns: Sequence[str] = PEER_COLUMNS_1_5,
    k: int = 3,
) -> DataFrame:
    """Load client 1.5's extract, recompute the pay labels and predict them with k-nearest neighbours.

    Features are the numeric columns, peer means and expected pay; the label's direct inputs are excluded. Every fourth
    employee is held out for testing. Writes the scored table, train and test accuracy, and the confusion matrix.
    """
    writer = Outputs(spark, output, "load_score_classify_1_5")
    staff = load_client(spark, source, "1.5", store)
    scored_staff = writer.table(
        "scored", score_against_peers(staff, "annual_salary", peer_columns)
    )

    feature_columns = [
        *NUMERIC_FEATURES_1_5,
        *peer_mean_columns(peer_columns),
        "quasi_predicted",
    ]
    is_test = col("is_test")
    labelled_points = scored_staff.dropna(subset=feature_columns).select(
        col("employee").alias("id"),
        to_feature_array(feature_columns).alias("point"),
        col("pay_label").alias("label"),
        in_modulo_test_set("employee", 4).alias("is_test"),
    )
    predictions = checkpoint(
        classify(labelled_points.filter(~is_test), labelled_points, [k]).select(
            "id", "label", "is_test", "predicted"
        )
    )
    writer.figures(
        "accuracy",
        dict(
            zip(
                ("train", "test"),
                predictions.agg(accuracy(~is_test), accuracy(is_test)).first(),
            )
        ),
    )
    writer.table("confusion", confusion_counts(predictions.filter(is_test)))

    predicted_labels = predictions.select(
        col("id").alias("employee"),
        "is_test",
        col("predicted").alias("predicted_label"),
    )
    all_staff = scored_staff.select(
        "employee", "load_action", "gender", "quasi_predicted", "pay_label"
    )
    return all_staff.join(predicted_labels, "employee", "left")


def score_and_cluster_1_5(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    peer_columns: Sequence[str] = PEER_COLUMNS_1_5,
    seed: int = 0,
) -> DataFrame:
    """Assign client 1.5's scored employees to a low (0) or high (1) cluster and add two principal components.

    Clustering and PCA both use all standardised numeric features of the scored table. Reports the two centroids.
    """
    score_columns = ("quasi_predicted", "raw_difference", "sd", "numeric_pay_label")
    feature_columns = [
        *NUMERIC_FEATURES_1_5,
        *peer_mean_columns(peer_columns),
        *score_columns,
    ]
    scored_staff = score_against_peers(
        read_table(spark, source, "staff_1_5"), "annual_salary", peer_columns
    )
    complete_staff = checkpoint(
        scored_staff.select("employee", "pay_label", *feature_columns).dropna(
            subset=feature_columns
        )
    )
    (pc_1, _), (pc_2, _), *_ = components(
        complete_staff, feature_columns, of_sample=True
    )
    writer = Outputs(spark, output, "score_and_cluster_1_5")
    return with_two_clusters(
        complete_staff, feature_columns, "quasi_predicted", writer, seed
    ).select(
        "employee",
        "quasi_predicted",
        "pay_label",
        pc_1.alias("pc_1"),
        pc_2.alias("pc_2"),
        "cluster_no",
        "distance",
    )
