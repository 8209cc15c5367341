"""Registry of jobs that can be run by name, grouped by category."""

from collections.abc import Callable, Mapping, Sequence

from paylens.plans import (
    cleaning,
    clusters,
    distributions,
    equity,
    factors,
    forests,
    loading,
    neighbours,
    networks,
    preparation,
    prices,
    quality,
    regression,
    reviews,
)
from paylens.streaming import jobs as streams

SECTIONS = {
    "Intake and cleaning": (
        cleaning.clean_client_1_4,
        cleaning.clean_client_1_5,
        cleaning.clean_client_a,
        cleaning.clean_client_extra,
        cleaning.rejected_rows_a,
        cleaning.route_extract_files,
        cleaning.read_extract_files,
    ),
    "Loading": (
        loading.load_client_1_4,
        loading.load_client_1_5,
        loading.load_client_a,
        loading.load_client_extra,
        loading.anonymise_client_x,
        loading.load_all_clients,
        loading.database_table_sync,
        loading.compile_clients,
    ),
    "Cost of living": (
        prices.page_price_rows,
        prices.build_city_documents,
        prices.city_price_table,
        prices.compare_all_cities,
        prices.compare_city_items,
        prices.cost_of_living_salary,
        prices.refresh_cost_of_living,
    ),
    "Data quality": (
        quality.stored_column_catalog,
        quality.null_share_profile,
        quality.numeric_text_check,
        quality.extract_value_counts,
        quality.approx_distinct_levels,
        quality.reconcile_annual_pay,
    ),
    "Preparation": (
        preparation.service_and_pay_bands,
        preparation.package_ranges,
        preparation.percentile_trim,
        preparation.tukey_outliers,
        preparation.sample_employees,
        preparation.scale_numeric_columns,
        preparation.label_dictionary,
        preparation.split_and_folds,
        preparation.feature_matrix_1_4,
        preparation.feature_matrix_a,
    ),
    "Distributions": (
        distributions.group_mean_pay,
        distributions.category_counts_by_gender,
        distributions.band_counts_by_gender,
        distributions.pay_box_summary,
        distributions.pay_box_by_feature,
        distributions.pay_density,
        distributions.pay_scatter_bins,
        distributions.approx_pay_quantiles,
        distributions.top_paid_job_title,
        distributions.high_earners,
    ),
    "Peers and gender": (
        equity.quasi_labels_1_4,
        equity.quasi_labels_1_5,
        equity.quasi_labels_a,
        equity.closest_to_expected_pay,
        equity.pay_label_spread_by_gender,
        equity.equity_report,
        equity.cross_client_gender_ratio,
        equity.extract_to_gender_ratio,
    ),
    "Regression": (
        regression.lasso_path,
        regression.ridge_path,
        regression.select_features,
        regression.select_features_by_client,
        regression.pay_label_drivers,
        regression.bayesian_ridge_fit,
        regression.sgd_linear_fit,
        regression.boosted_pay_model,
        regression.compare_regressors,
    ),
    "Forests": (
        forests.forest_pay_status,
        forests.male_benchmark_pay_status,
        forests.benchmark_group_study,
        forests.salary_range_forest,
        forests.pay_label_trees,
    ),
    "Neural networks": (
        networks.fair_vs_all_pay,
        networks.neural_loss_history,
        networks.neural_cross_validation,
        networks.pay_attribution,
        networks.explain_all_employees,
    ),
    "Nearest neighbours": (
        neighbours.knn_pay_label,
        neighbours.knn_accuracy_by_k,
        neighbours.knn_grid_search,
        neighbours.knn_confusion_matrix,
        neighbours.knn_class_report,
        neighbours.approx_nearest_neighbours,
        neighbours.nearest_peer_distances,
        neighbours.salary_range_knn,
        neighbours.score_new_extract,
    ),
    "Components and factors": (
        factors.correlation_matrix,
        factors.pca_two_components,
        factors.pca_retain_variance,
        factors.pay_range_map,
        factors.pca_contributions,
        factors.sampling_adequacy,
        factors.parallel_analysis,
        factors.factor_loadings,
    ),
    "Clusters": (
        clusters.kmeans_elbow,
        clusters.kmeans_two_clusters,
        clusters.cluster_silhouette,
        clusters.single_linkage_split,
        clusters.bisecting_tree_cuts,
        clusters.mixture_discriminant,
    ),
    "Reviews of the scored table": (
        reviews.load_score_classify_1_5,
        reviews.score_and_cluster_1_5,
    ),
    "Streams": (
        streams.stream_upsert_payroll,
        streams.stream_gender_pay_ratio,
        streams.stream_pay_status,
        streams.stream_city_pages,
    ),
}


def index_jobs_by_name(
    sections: Mapping[str, Sequence[Callable]],
) -> dict[str, Callable]:
    return {job.__name__: job for jobs in sections.values() for job in jobs}


JOBS = index_jobs_by_name(SECTIONS)
