"""Helpers for building test input tables and comparing results."""

import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

PEOPLE_TABLES = tuple(
    f"{kind}_{client}"
    for kind in ("payroll", "staff")
    for client in ("a", "1_4", "1_5", "extra")
)
TABLES = (*PEOPLE_TABLES, "extract_files", "site_list", "price_pages", "city_docs")

# Synthetic strings that are easy to conflate or mishandle (blanks, Unicode variants, quoting, null-like values).
EDGE_CASE_TEXTS = (
    "",
    " ",
    "a=b",
    "\u00c9mile",
    "E\u0301mile",
    "female",
    'say "hi",\nthen go',
    "\U0001f600",
    "\uff5e",
    "NaN",
)


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def write_rows(
    folder: Path,
    template_folder: str,
    name: str,
    rows: Sequence[Mapping],
    part: str = "part-0",
) -> str:
    """Write ``rows`` as a part file of table ``name``, filling omitted columns from that table in ``template_folder``."""
    template = pq.read_table(f"{template_folder}/{name}.parquet")
    non_null_values = {
        column: template[column].drop_null() for column in template.column_names
    }
    defaults = {
        column: values[0].as_py() if len(values) else None
        for column, values in non_null_values.items()
    }
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [defaults | dict(row) for row in rows], template.schema
    )
    pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def write_in_parts(
    folder: Path, name: str, table: pa.Table, parts: Sequence[int], of: int
) -> None:
    """Randomly split a table into ``of`` parts and write those listed in ``parts`` as separate files."""
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    shuffled_indices = np.random.default_rng(0).permutation(len(table))
    for part in parts:
        pq.write_table(
            table.take(shuffled_indices[part::of]),
            folder / f"{name}.parquet" / f"part-{part}.parquet",
        )


def write_edge_case_tables(source: str, folder: Path) -> str:
    """Copy the tables, giving a third of employees identical values and injecting nulls, zeros and edge-case strings."""
    rng = np.random.default_rng(1)
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        if name in PEOPLE_TABLES:
            (key, *columns), rows = table.column_names, table.to_pylist()
            for index, row in enumerate(rows[1:], start=1):
                for column in columns:
                    random_value = rng.random()
                    if index % 3 == 0:
                        row[column] = rows[0][column]
                    elif random_value < 0.01:
                        row[column] = None
                    elif random_value < 0.02 and isinstance(row[column], str):
                        row[column] = str(rng.choice(EDGE_CASE_TEXTS))
                    elif random_value < 0.02 and isinstance(row[column], float):
                        row[column] = float(rng.choice([0.0, -row[column]]))
                row[key] = (row[key] - 50) * 1_000_000_007
            rows.append({key: 2**62 + 1})
            table = pa.Table.from_pylist(rows, table.schema)
        write_in_parts(folder, name, table, range(3), of=3)
    return str(folder)


def write_empty_tables(source: str, folder: Path) -> str:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{source}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the known tables present in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def _normalize_for_comparison(
    data: DataFrame | pa.Table | pd.DataFrame,
) -> pd.DataFrame:
    if isinstance(data, DataFrame):
        data = data.toArrow()
    df = (
        data.to_pandas(integer_object_nulls=True)
        if isinstance(data, pa.Table)
        else data.copy()
    )
    for name in df.select_dtypes(["datetime", "datetimetz"]):
        df[name] = pd.to_datetime(df[name], utc=True).dt.tz_localize(None)
    float_columns = list(df.select_dtypes("float"))
    array_columns = [
        name
        for name in df
        if df[name].map(lambda value: isinstance(value, np.ndarray)).any()
    ]
    sorted_index = (
        df.round(5)
        .sort_values(
            [name for name in df if name not in float_columns + array_columns]
            + float_columns
        )
        .index
    )
    return df.loc[sorted_index].reset_index(drop=True)


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order and tolerating floating-point summation error."""
    actual, expected = _normalize_for_comparison(actual), _normalize_for_comparison(
        expected
    )
    assert list(actual) == list(expected)
    assert len(actual) == len(expected)
    for name in actual if len(actual) else ():
        if actual[name].dtype.kind == "f" or isinstance(actual[name][0], np.ndarray):
            left, right = (
                np.array(df[name].tolist(), float) for df in (actual, expected)
            )
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=2e-6, err_msg=name)
        else:
            left, right = (
                df[name].astype(object).where(df[name].notna(), None)
                for df in (actual, expected)
            )
            assert left.tolist() == right.tolist(), name


def read_export(folder: Path) -> pd.DataFrame:
    """Read a CSV export with all columns as strings."""
    parts = [
        pd.read_csv(part, dtype=str, keep_default_na=False)
        for part in sorted(folder.glob("*.csv"))
    ]
    return pd.concat(parts, ignore_index=True)


def read_metrics(folder: Path, name: str) -> dict:
    return json.loads((folder / f"{name}.json").read_text())


def r_squared(actual, predicted) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def fit_predict_greedy_tree(
    features: np.ndarray, residuals: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a regression tree using the best split at each node and return each row's leaf mean."""
    splits = [
        column > threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    if not depth or not splits:
        return np.full(len(residuals), residuals.mean())
    best_split = max(
        splits,
        key=lambda split: sum(
            residuals[mask].sum() ** 2 / mask.sum() for mask in (split, ~split)
        ),
    )
    predictions = np.empty(len(residuals))
    for mask in (best_split, ~best_split):
        predictions[mask] = fit_predict_greedy_tree(
            features[mask], residuals[mask], depth - 1
        )
    return predictions
