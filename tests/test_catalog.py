"""Test the job catalog and the CLI that runs the jobs."""

import json

import pandas as pd
import pytest

from paylens.catalog import JOBS
from paylens.cli import main
from tests.tables import TABLES, read_metrics


def test_every_job_is_listed_and_described(capsys):
    main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    for name, job in JOBS.items():
        main(["describe", name])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_tables_command_lists_source_tables(spark, capsys, empty_source):
    main(["tables", "--source", empty_source])
    assert capsys.readouterr().out.split() == sorted(TABLES)


def test_nested_settings_override_only_specified_keys(spark, small_source, tmp_path):
    settings = {
        "study": {
            "target": {"scaled": True},
            "features": {"one_hot": [], "coded": ["team"]},
        }
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    options = [
        "--source",
        small_source,
        "--output",
        f"{tmp_path}/out",
        "--settings",
        f"{tmp_path}/settings.json",
    ]
    main(["run", "feature_matrix_1_4", *options])
    assert read_metrics(tmp_path / "out", "layout")["slots"] == ["age", "team"]
    assert pd.read_parquet(tmp_path / "out" / "result").target.agg(
        ["min", "max"]
    ).tolist() == [0, 1]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["pay_rise"], "no such job"),
        (["high_earners", "--source", "no such folder"], "does not exist"),
        (["high_earners", "--output", "."], "is not empty"),
        (
            ["equity_report", "--settings", '{"threshold": 1}'],
            "unknown settings ['threshold']",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, capsys, small_source, arguments, complaint
):
    with pytest.raises(SystemExit):
        main(["run", "--source", small_source, *arguments])
    assert complaint in capsys.readouterr().err
