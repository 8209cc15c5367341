"""Tests for listing and running corpus jobs by name from the CLI."""

import pandas as pd

from paylens.catalog import index_jobs_by_name
from paylens.cli import main
from paylens.llm.__main__ import SECTIONS
from tests.tables import load


def test_list_command_prints_all_corpus_jobs(capsys):
    main(["list"], SECTIONS)
    assert set(index_jobs_by_name(SECTIONS)) <= set(capsys.readouterr().out.split())


def test_run_command_writes_all_result_rows(spark, small_source, tmp_path):
    main(
        ["run", "page_texts", "--source", small_source, "--output", f"{tmp_path}/out"],
        SECTIONS,
    )
    assert sorted(pd.read_parquet(tmp_path / "out" / "result").page_id) == sorted(
        load(small_source, "pages").page_id
    )
