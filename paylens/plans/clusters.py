"""Jobs that cluster client 1.5's employees by their numeric features and evaluate the clusters."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, transform, var_pop

from paylens.functions.numbers import to_feature_array, row_sum
from paylens.models import kmeans
from paylens.models.blocks import Blocks, distinct_sample, apply_matrix_udf
from paylens.models.cells import METRICS
from paylens.models.classification import MOST_CLASSES, confusion_counts
from paylens.models.kmeans import nearest_centre
from paylens.models.microclusters import MicroClusters
from paylens.models.mixture import classify_with_mixtures
from paylens.models.single_linkage import split_at_largest_gap
from paylens.operators.sampling import in_modulo_test_set
from paylens.operators.scaling import standardised_point
from paylens.operators.upsert import union_all
from paylens.plans.studies import (
    NUMERIC_FEATURES_1_5,
    INDEPENDENT_FEATURES_1_5,
    read_complete_staff_1_5,
)
from paylens.runtime import checkpoint, run_concurrently
from paylens.sources.outputs import Outputs
from paylens.sources.tables import create_small_dataframe, read_table

SALARY_INDEX = NUMERIC_FEATURES_1_5.index("annual_salary")
SEEDING_SAMPLE = 4096


def kmeans_elbow(
    spark: SparkSession, source: str, most_clusters: int = 19, seed: int = 0
) -> DataFrame:
    """Fit k-means for each k up to ``most_clusters`` and return the clusters and their SSE for the elbow method."""
    staff_df = read_complete_staff_1_5(spark, source)
    features = to_feature_array(NUMERIC_FEATURES_1_5)
    sample = distinct_sample(staff_df, features, kmeans.INIT_SAMPLE_SIZE)
    initial_centres = [
        kmeans.initialise_centres(sample, k, seed)
        for k in range(1, min(most_clusters, len(sample)) + 1)
    ]
    with Blocks(staff_df, features) as blocks:
        models = kmeans.fit_kmeans(
            blocks, initial_centres, SALARY_INDEX, tolerance=2e-3
        )
    rows = [
        (
            len(model.centres),
            cluster_no,
            centre.tolist(),
            int(size),
            sse,
            model.errors.sum(),
            blocks.size,
        )
        for model in models
        for cluster_no, (centre, size, sse) in enumerate(
            zip(model.centres, model.sizes, model.errors)
        )
    ]
    schema = "k int, cluster_no int, centre array<double>, employees bigint, sse double, total_sse double, total_rows bigint"
    return create_small_dataframe(spark, rows, schema)


def with_two_clusters(
    df: DataFrame,
    feature_columns: Sequence[str],
    order_by: str,
    writer: Outputs,
    seed: int,
) -> DataFrame:
    """Fit k-means with k=2 and add each row's ``cluster_no`` and ``distance`` to its cluster mean.

    Features are standardised first. Cluster 0 has the lower ``order_by`` value. Both centres are written to ``writer``.
    """
    features = standardised_point(df, feature_columns)
    with Blocks(df, features) as blocks:
        if not blocks.size:
            return df.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})
        model = kmeans.fit_two_clusters(
            blocks,
            distinct_sample(df, features, kmeans.INIT_SAMPLE_SIZE),
            feature_columns.index(order_by),
            seed,
        )
    writer.figures(
        "centres",
        {
            cluster_no: dict(zip(feature_columns, mean))
            for cluster_no, mean in enumerate(model.means)
        },
    )

    def assign_clusters(points: np.ndarray) -> np.ndarray:
        labels = nearest_centre(model.centres, points)
        return np.column_stack(
            [labels, np.linalg.norm(points - model.means[labels], axis=1)]
        )

    clustered_df = df.withColumn(
        "place", apply_matrix_udf(assign_clusters, "array<double>", features)
    )
    return clustered_df.select(*df.columns, *_cluster_output_columns("distance"))


def kmeans_two_clusters(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Assign each employee to the lower-paid (0) or higher-paid (1) k-means cluster, using standardised features."""
    writer = Outputs(spark, output, "kmeans_two_clusters")
    clustered_df = with_two_clusters(
        read_complete_staff_1_5(spark, source),
        NUMERIC_FEATURES_1_5,
        "annual_salary",
        writer,
        seed,
    )
    return clustered_df.select("employee", "annual_salary", "cluster_no", "distance")


def _cluster_output_columns(metric_name: str) -> list[Column]:
    return [
        col("place")[0].cast("int").alias("cluster_no"),
        col("place")[1].alias(metric_name),
    ]


def cluster_silhouette(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Return each employee's Euclidean silhouette score and the overall mean for k-means with k=2."""
    staff_df = read_complete_staff_1_5(spark, source)
    features = to_feature_array(NUMERIC_FEATURES_1_5)
    sample = distinct_sample(staff_df, features, SEEDING_SAMPLE)
    if not len(sample):
        return create_small_dataframe(
            spark,
            [],
            "employee bigint, cluster_no int, silhouette double, mean_silhouette double",
        )
    with Blocks(staff_df, features) as blocks:
        centres = kmeans.fit_two_clusters(blocks, sample, SALARY_INDEX, seed).centres
        micro_clusters = MicroClusters.of(blocks, sample, centres, seed)

    def assign_and_score(points: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [nearest_centre(centres, points), micro_clusters.silhouettes(points)]
        )

    clustered_df = staff_df.withColumn(
        "place", apply_matrix_udf(assign_and_score, "array<double>", features)
    )
    scored_df = checkpoint(
        clustered_df.select("employee", *_cluster_output_columns("silhouette"))
    )
    return scored_df.withColumn(
        "mean_silhouette", lit(scored_df.agg(avg("silhouette")).first()[0])
    )


def single_linkage_split(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact top-level single-linkage split under two distance metrics to isolate outliers."""
    staff_df = read_complete_staff_1_5(spark, source)
    points_df = staff_df.select(
        col("employee").alias("id"),
        standardised_point(staff_df, NUMERIC_FEATURES_1_5).alias("point"),
    )

    def split_by_metric(metric: str) -> DataFrame:
        split_df = split_at_largest_gap(points_df, METRICS[metric])
        return split_df.select(
            lit(metric).alias("metric"),
            col("id").alias("employee"),
            "cluster_no",
            "gap",
        )

    return union_all(
        run_concurrently(
            spark, [partial(split_by_metric, metric) for metric in METRICS]
        )
    )


def bisecting_tree_cuts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    most_clusters: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Fit bisecting k-means for each k from 2 to ``most_clusters`` and return the clusters, SSE and silhouette score.

    Features are standardised first. The silhouette uses squared Euclidean distance to avoid pairwise comparisons.
    ``is_best`` flags the k with the highest score. The cluster assignments for k=2 are written to ``output``.
    """
    staff_df = read_complete_staff_1_5(spark, source)
    points_df = checkpoint(
        staff_df.select(
            "employee",
            standardised_point(staff_df, NUMERIC_FEATURES_1_5).alias("point"),
        )
    )
    # MLlib initialises a split with noise proportional to the centre's norm, so shift the centre away from the origin.
    features_df = points_df.withColumn(
        "features", array_to_vector(transform("point", lambda value: value + 1))
    )

    def fit_and_evaluate(
        num_clusters: int,
    ) -> tuple[int, tuple[DataFrame, list, float]]:
        clustered_df = (
            BisectingKMeans(k=num_clusters, seed=seed, predictionCol="cluster_no")
            .fit(features_df)
            .transform(features_df)
        )
        coordinates = [col("point")[axis] for axis in range(len(NUMERIC_FEATURES_1_5))]
        aggregates = (
            count("*"),
            array(*map(avg, coordinates)),
            row_sum(map(var_pop, coordinates)) * count("*"),
        )
        cluster_stats = sorted(
            clustered_df.groupBy("cluster_no").agg(*aggregates).collect()
        )
        silhouette = (
            ClusteringEvaluator(predictionCol="cluster_no").evaluate(clustered_df)
            if len(cluster_stats) > 1
            else 0.0
        )
        return len(cluster_stats), (clustered_df, cluster_stats, silhouette)

    k_values = range(
        2, points_df.select("point").distinct().limit(most_clusters).count() + 1
    )
    results_by_k = dict(
        run_concurrently(
            spark,
            [partial(fit_and_evaluate, num_clusters) for num_clusters in k_values],
        )
    )
    if 2 in results_by_k:
        Outputs(spark, output, "bisecting_tree_cuts").table(
            "two_groups", results_by_k[2][0].select("employee", "cluster_no")
        )
    best_k = max(results_by_k, key=lambda k: results_by_k[k][2], default=None)
    rows = [
        (k, *stats, sum(sse for *_, sse in cluster_stats), silhouette, k == best_k)
        for k, (_, cluster_stats, silhouette) in results_by_k.items()
        for stats in cluster_stats
    ]
    schema = (
        "k int, cluster_no int, employees bigint, centre array<double>, sse double, total_sse double, "
        "silhouette double, is_best boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def mixture_discriminant(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    most_classes: int = MOST_CLASSES,
    seed: int = 0,
) -> DataFrame:
    """Predict pay labels for the test set using one Gaussian mixture per label, and write the confusion matrix."""
    staff_df = read_table(spark, source, "staff_1_5")
    labelled_df = staff_df.select(
        "employee", col("pay_label").alias("label"), *INDEPENDENT_FEATURES_1_5
    ).dropna()
    is_test = in_modulo_test_set("employee", 5)
    predictions_df = classify_with_mixtures(
        labelled_df.filter(~is_test),
        labelled_df.filter(is_test),
        INDEPENDENT_FEATURES_1_5,
        seed,
        most_classes,
    )
    predictions_df = checkpoint(predictions_df.drop(*INDEPENDENT_FEATURES_1_5))
    Outputs(spark, output, "mixture_discriminant").table(
        "confusion", confusion_counts(predictions_df)
    )
    return predictions_df.withColumnsRenamed(
        {"label": "pay_label", "predicted": "predicted_label"}
    )
