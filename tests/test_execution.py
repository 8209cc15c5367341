"""Test job execution: scans, shuffles, and recovery from task failures and cache loss."""

import re
from functools import partial

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from paylens.models.blocks import Blocks, distinct_sample
from paylens.operators.ordering import with_row_number, with_group_row_index
from paylens.plans import (
    cleaning,
    distributions,
    equity,
    neighbours,
    preparation,
    prices,
)
from paylens.runtime import CHECKPOINT_DIR_KEY, WorkFolder, checkpoint, new_temp_path
from paylens.sources.files import Folder
from tests.tables import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_source, plan_of):
    assert "GreaterThan(annualised_salaries_fte,80000.0)" in plan_of(
        distributions.high_earners(spark, small_source)
    )
    trim_plan = plan_of(preparation.percentile_trim(spark, small_source))
    assert (
        "ReadSchema: struct<employee:bigint,gender:string,ft_pay_amount:double>"
        in trim_plan
    )
    assert "LessThanOrEqual(ft_pay_amount" in trim_plan


@pytest.mark.parametrize(
    "job",
    [
        equity.quasi_labels_a,
        prices.cost_of_living_salary,
        preparation.feature_matrix_1_4,
    ],
)
def test_small_lookups_avoid_shuffles_and_python_udfs(
    spark, small_source, plan_of, job
):
    assert not re.search(
        r"\bExchange|Python|NestedLoop|Cartesian", plan_of(job(spark, small_source))
    )


@pytest.mark.parametrize(
    "job",
    [equity.quasi_labels_1_4, preparation.split_and_folds, neighbours.knn_pay_label],
)
def test_large_tables_avoid_single_partitions_and_cross_joins(
    spark, small_source, as_if_large, plan_of, job
):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian", plan_of(job(spark, small_source))
    )


@pytest.mark.parametrize(
    "job",
    [prices.build_city_documents, distributions.pay_density],
)
def test_large_table_code_path_returns_same_rows(spark, awkward_source, request, job):
    expected = job(spark, awkward_source).toPandas()
    request.getfixturevalue("as_if_large")
    actual = job(spark, awkward_source).toPandas()
    string_dtypes = dict.fromkeys(expected.select_dtypes("object"), str)
    assert_same_rows(actual.astype(string_dtypes), expected.astype(string_dtypes))


def count_wide_shuffles(spark, job) -> int:
    """Count the shuffles that include the wide `wp_description` column, across all plans a job executes."""
    executions = spark._jsparkSession.sharedState().statusStore().executionsList

    def get_executed_plans() -> dict[int, str]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        latest = executions().takeRight(100)
        return {
            run.executionId(): run.physicalPlanDescription()
            for run in map(latest.apply, range(latest.size()))
        }

    last_execution_id = max(get_executed_plans(), default=-1)
    job().write.format("noop").mode("append").save()
    plans = "".join(
        plan
        for execution_id, plan in get_executed_plans().items()
        if execution_id > last_execution_id
    )
    return len(re.findall(r"ShuffleQueryStage\nOutput .*wp_description", plans))


@pytest.mark.parametrize(
    "job, expected", [(cleaning.clean_client_a, 1), (equity.extract_to_gender_ratio, 0)]
)
def test_client_a_shuffles_wide_rows_at_most_once(
    spark, small_source, as_if_large, job, expected
):
    assert count_wide_shuffles(spark, partial(job, spark, small_source)) == expected


def inject_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it yields one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_row_numbering_is_correct_after_task_retries(spark, as_if_large):
    df = inject_first_attempt_failure(
        spark.range(1, 3001, numPartitions=3).selectExpr("id", "id % 2 AS side")
    )
    assert with_row_number(df, ["id"], "number").where("number = id").count() == 3000
    assert (
        with_group_row_index(df, ["side"], ["id"], "place")
        .where("place = (id - 1) DIV 2")
        .count()
        == 3000
    )


def test_blocks_are_recomputed_deterministically_after_cache_loss(spark, as_if_large):
    df = inject_first_attempt_failure(
        spark.range(900, numPartitions=3).toDF("employee")
    )

    def compute_positional_checksum(block: np.ndarray) -> float:
        return float(np.arange(len(block)) @ block[:, 0])

    with Blocks(df, array("employee")) as blocks:
        expected = blocks.sum(compute_positional_checksum)
        spark.catalog.clearCache()
        assert blocks.sum(compute_positional_checksum) == expected
        assert blocks.sum(len) == 900


def test_distinct_sample_is_independent_of_partitioning_and_duplicates(
    spark, as_if_large
):
    df = spark.range(500)
    point = array(col("id").cast("double"))
    duplicated_df = df.union(spark.range(5000).selectExpr("id % 3")).repartition(5)
    np.testing.assert_array_equal(
        distinct_sample(duplicated_df, point, 40), distinct_sample(df, point, 40)
    )


def test_checkpoints_and_temp_paths_use_shared_directory(spark):
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    checkpointed_df = checkpoint(spark.range(3))
    assert shared_dir in spark.sparkContext.getCheckpointDir() and new_temp_path(
        spark, "store"
    ).startswith(shared_dir)
    assert (
        Folder(spark, spark.sparkContext.getCheckpointDir()).entries()
        and checkpointed_df.count() == 3
    )


def test_work_folder_is_deleted_on_context_exit(spark):
    shared_dir = Folder(spark, spark.conf.get(CHECKPOINT_DIR_KEY))
    with WorkFolder(spark, "short-lived") as work_dir:
        assert work_dir.write(spark.range(3)).count() == 3
        assert any(
            entry.name.startswith("short-lived") for entry in shared_dir.entries()
        )
    assert not any(
        entry.name.startswith("short-lived") for entry in shared_dir.entries()
    )
