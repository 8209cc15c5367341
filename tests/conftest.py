import os
from contextlib import suppress
from pathlib import Path

import pytest

from paylens.runtime import CHECKPOINT_DIR_KEY, build_session
from tests.tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    # Retry failed tasks once to mimic cluster behaviour.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={work_dir}/derby.log",
            "spark.sql.warehouse.dir": f"{work_dir}/warehouse",
            "spark.local.dir": f"{work_dir}/local",
            CHECKPOINT_DIR_KEY: f"{work_dir}/shared",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def source() -> str:
    """Return the sample data directory with a few thousand rows per table."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_source() -> str:
    """Return the sample data directory with a few hundred rows per table."""
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_source(small_source, tmp_path_factory) -> str:
    return write_edge_case_tables(small_source, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_source(small_source, tmp_path_factory) -> str:
    return write_empty_tables(small_source, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def session_setting(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def bytes_left(spark):
    """Return a function that sums the bytes of shuffle files and intermediate tables the test has left on disk."""

    def get_file_sizes() -> dict[Path, int]:
        file_sizes = {}
        for directory, _, filenames in Path(
            spark.conf.get(CHECKPOINT_DIR_KEY)
        ).parent.walk():
            for filename in filenames:
                with suppress(FileNotFoundError):
                    file_sizes[directory / filename] = (
                        (directory / filename).stat().st_size
                    )
        return file_sizes

    existing_files = get_file_sizes()
    return lambda: sum(
        size for path, size in get_file_sizes().items() if path not in existing_files
    )


@pytest.fixture
def as_if_large(monkeypatch, session_setting):
    """Force the large-table code paths on small inputs: no broadcast lookups, and many ranges, cells and tiers."""
    monkeypatch.setattr("paylens.operators.lookup.BROADCAST_BYTES", -1)
    monkeypatch.setattr("paylens.models.blocks.FAN_IN", 2)
    monkeypatch.setattr("paylens.models.blocks.MOST_ROWS_PER_TASK", 100)
    monkeypatch.setattr("paylens.models.neighbours.MOST_POINTS_PER_CELL", 40)
    monkeypatch.setattr("paylens.models.neighbours.MAX_CELLS", 6)
    monkeypatch.setattr("paylens.models.neighbours.QUERIES_PER_TASK", 50)
    monkeypatch.setattr("paylens.models.components.EDGES_PER_BLOCK", 200)
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["source", "awkward_source"])
def any_source(request) -> str:
    return request.getfixturevalue(request.param)
