"""Test file ingestion against Python's CSV reader, CSV extract round trips, and the cleaning jobs' exports."""

import csv
import datetime
import io
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, transform

from paylens.functions.text import csv_fields, split_csv_records
from paylens.plans import cleaning
from paylens.sources.extracts import read_extract
from paylens.sources.schemas import EXTRACT_COLUMNS, get_extract_table_name
from tests.tables import assert_same_rows, load, read_export, read_metrics, write_rows

HEADER_1_4 = list(EXTRACT_COLUMNS["1.4"])


def parse_csv(content: str | None) -> list[list[str]]:
    return [
        record
        for record in csv.reader(
            io.StringIO((content or "").removeprefix("\ufeff"), newline="")
        )
        if record
    ]


def to_csv(records, line_terminator: str = "\r\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def read_delivered_files(folder: str):
    """Yield each file's ID, client, status, normalised column names and records."""
    for file in load(folder, "extract_files").itertuples():
        suffix_match = re.search(
            r"_(1\.4|1\.5|a|extra)\.csv\Z", file.file_name.lower().replace(" ", "_")
        )
        header, *records = parse_csv(file.content) or [[]]
        columns = ["_".join(re.findall("[a-z0-9]+", name.lower())) for name in header]
        is_valid_header = suffix_match and sorted(columns) == sorted(
            EXTRACT_COLUMNS[suffix_match[1]]
        )
        status = (
            "unrouted"
            if not suffix_match
            else "empty" if not header else "ok" if is_valid_header else "bad_header"
        )
        yield file.file_id, suffix_match and suffix_match[1], status, columns, records


def test_csv_text_round_trips(spark):
    records = [
        ["a,b", 'say "hi"', "", " x "],
        ["one\r\ntwo\n\n", '"'],
        ["", ""],
        ['"x",' * 50_000, "end"],
        [" "],
    ]
    contents = [
        to_csv(records),
        "\ufeff\n" + to_csv(records, "\n\n").removesuffix("\n\n"),
        '5" disk,b\nc,6" disk\n',
    ]
    df = spark.createDataFrame([(content,) for content in contents], "content string")
    actual = [
        row[0]
        for row in df.select(
            transform(split_csv_records(col("content")), csv_fields)
        ).collect()
    ]
    assert actual == [records, records, [['5" disk', "b"], ["c", '6" disk']]]


def test_files_are_routed_or_quarantined(spark, source, tmp_path):
    expected = [
        (file_id, client, status, len(records) if status == "ok" else None)
        for file_id, client, status, _, records in read_delivered_files(source)
    ]
    routed = cleaning.route_extract_files(spark, source, tmp_path)
    assert sorted(routed.drop("clean_name").collect()) == sorted(expected)
    quarantined = pd.read_parquet(tmp_path / "set_aside")
    expected_quarantined = [
        (file_id, status) for file_id, _, status, _ in expected if status != "ok"
    ]
    assert sorted(zip(quarantined.file_id, quarantined.status)) == sorted(
        expected_quarantined
    )


def test_records_are_cast_to_schema_types(spark, source):
    patterns = {
        "int": r"-?\d+",
        "bigint": r"-?\d+",
        "double": r"-?\d+(\.\d+)?",
        "string": "(?s).+",
    }
    expected = []
    for file_id, client, status, columns, records in read_delivered_files(source):
        for record_no, record in enumerate(
            records if (client, status) == ("1.4", "ok") else [], start=1
        ):
            raw_fields = dict(zip(columns, record if len(record) == 22 else [""] * 22))
            values = [
                (
                    {"string": str, "double": float}.get(data_type, int)(
                        raw_fields[name]
                    )
                    if re.fullmatch(patterns[data_type], raw_fields[name])
                    else None
                )
                for name, data_type in EXTRACT_COLUMNS["1.4"].items()
            ]
            all_parsed = values.count(None) == record.count("")
            record_status = (
                "bad_width"
                if len(record) != 22
                else "ok" if all_parsed else "bad_number"
            )
            expected.append((file_id, record_no, record_status, *values))
    assert sorted(cleaning.read_extract_files(spark, source).collect()) == sorted(
        expected
    )


def test_malformed_records_are_flagged_and_quarantined(spark, small_source, tmp_path):
    def make_record(**fields: str) -> list[str]:
        return [fields.get(name, "") for name in reversed(HEADER_1_4)]

    # Synthetic records, deliberately malformed for this test.
    records = [
        make_record(age="-7", cost_centre=" 007"),
        make_record(age="3000000000", pt="35"),
        make_record(pt="9" * 400),
        make_record(age="4.0"),
        ["too", "short"],
    ]
    files = [
        {
            "file_id": 1,
            "file_name": "May 1.4.CSV",
            "content": to_csv([HEADER_1_4[::-1], *records]),
        },
        {
            "file_id": 2,
            "file_name": "twice_1.4.csv",
            "content": to_csv([[*HEADER_1_4, "age"], *records]),
        },
    ]
    actual = cleaning.read_extract_files(
        spark, write_rows(tmp_path, small_source, "extract_files", files), tmp_path
    )
    assert sorted(
        actual.select("record_no", "status", "age", "pt", "cost_centre").collect()
    ) == [
        (1, "ok", -7, None, " 007"),
        (2, "bad_number", None, 35.0, None),
        (3, "bad_number", None, None, None),
        (4, "bad_number", None, None, None),
        (5, "bad_width", None, None, None),
    ]
    assert (
        pd.read_parquet(tmp_path / "set_aside").set_index("record_no").record[5]
        == "too,short"
    )


@pytest.mark.parametrize("client", EXTRACT_COLUMNS)
def test_csv_extract_matches_parquet_extract(spark, small_source, tmp_path, client):
    table = (
        pq.read_table(f"{small_source}/{get_extract_table_name(client)}.parquet")
        .sort_by("line_no")
        .drop_columns("line_no")
    )
    header = [
        name.replace("_", "\n", 1).replace("_", " (.").title() + "?"
        for name in table.column_names
    ]
    records = [list(row.values()) for row in table.to_pylist()]
    for name, part in (
        (f"Branch A {client}.CSV", records[:100]),
        (f"Branch B_{client}.csv", records[100:]),
    ):
        (tmp_path / name).write_text(
            to_csv([row[::-1] for row in [header, *part]], "\n"),
            "utf-8-sig",
            newline="",
        )
    (tmp_path / "other_9.csv").write_text("not,this\n")
    assert_same_rows(
        read_extract(spark, tmp_path, client), read_extract(spark, small_source, client)
    )


def test_read_extract_raises_on_missing_file_or_schema_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="_1.4.csv"):
        read_extract(spark, tmp_path, "1.4")
    (tmp_path / "b_1.4.csv").write_text(to_csv([HEADER_1_4[:-1], ["1"] * 21]))
    with pytest.raises(ValueError, match="age"):
        read_extract(spark, tmp_path, "1.4")


@pytest.mark.parametrize(
    "job, export, hidden, is_sorted",
    [
        (cleaning.clean_client_1_4, "without_ethnicity", {"ethnic_category"}, False),
        (
            cleaning.clean_client_1_5,
            "without_ethnicity",
            {"ethnic_origin", "ethnic_grouping", "white_bame"},
            False,
        ),
        (cleaning.clean_client_a, "without_ethnicity", {"ethnic_origin"}, False),
        (
            cleaning.clean_client_a,
            "without_tax",
            {"tax", "net_pay", "total_gross"},
            True,
        ),
        (
            cleaning.clean_client_extra,
            "without_ethnicity",
            {"ethnicity", "ethnic_origin"},
            True,
        ),
    ],
)
def test_exports_keep_text_and_drop_sensitive_columns(
    spark, awkward_source, tmp_path, job, export, hidden, is_sorted
):
    cleaned = job(spark, awkward_source, tmp_path).toPandas()
    full_export = read_export(tmp_path / "cleaned")
    redacted_export = read_export(tmp_path / export)
    string_cols = list(cleaned.select_dtypes("object").dropna(axis=1))
    assert list(full_export) == list(cleaned)
    assert_same_rows(full_export[string_cols], cleaned[string_cols])
    retained_cols = [name for name in cleaned if name not in hidden]
    assert_same_rows(
        redacted_export,
        full_export[sorted(retained_cols) if is_sorted else retained_cols],
    )


def test_every_line_of_client_a_is_cleaned_or_rejected(spark, awkward_source, tmp_path):
    extract = load(awkward_source, "payroll_a")
    cleaned = cleaning.clean_client_a(spark, awkward_source, tmp_path)
    cleaning.rejected_rows_a(spark, awkward_source, tmp_path)
    rejected = pd.read_parquet(tmp_path / "rejected_lines")
    export = read_export(tmp_path / "cleaned")
    assert sorted([*cleaned.toPandas().line_no, *rejected.line_no]) == sorted(
        extract.line_no
    )
    assert set(extract) < set(rejected)
    assert set(
        export[export.total_bonus_amount == "No bonus"].salary_plus_bonus_35ft
    ) == {"N/A"}
    assert [size["rows"] for size in read_metrics(tmp_path, "size").values()] == [
        len(extract),
        len(export),
    ]


def test_ages_are_computed_from_as_of_date(spark, small_source):
    baseline = cleaning.clean_client_1_5(spark, small_source)
    later = cleaning.clean_client_1_5(
        spark, small_source, as_of=datetime.date(2024, 12, 31)
    )
    assert_same_rows(
        later.select("line_no", "age"), baseline.selectExpr("line_no", "age + 3 AS age")
    )
