"""Comparing a job's result with its plain SQL or with another result, and reading its plan."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spendloom.plain_sql import plain_sql
from spendloom.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables of a folder."""
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                database.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return database.sql(sql).to_arrow_table()


def run_plain_sql(name: str, data_dir: str) -> pa.Table:
    """What the named job should return for the tables of a folder."""
    return run_sql(plain_sql(name), data_dir)


def differences(actual: pa.Table, expected: pa.Table) -> str:
    """Describe how two tables differ, in any row order and up to floating-point noise; "" if they do not."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names}, expected {expected.column_names}"
    rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    wrong = [
        (row, other)
        for row, other in zip(rows, expected_rows, strict=False)
        if not all(map(_same, row, other))
    ]
    if not wrong and len(rows) == len(expected_rows):
        return ""
    examples = "".join(f"\n got {row}\nwant {other}" for row, other in wrong[:2])
    return f"{len(rows)} rows, expected {len(expected_rows)}; {len(wrong)} differ{examples}"


def assert_same(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Fail unless both hold the same rows."""
    problem = differences(
        actual.toArrow(),
        expected if isinstance(expected, pa.Table) else expected.toArrow(),
    )
    assert not problem, problem


def plan_of(rows: DataFrame) -> str:
    """The physical plan as `explain("formatted")` prints it."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [_without_zone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    order = sorted(
        range(len(columns)),
        key=lambda place: pa.types.is_floating(table.schema[place].type),
    )
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: [(row[place] is None, row[place]) for place in order],
    )


def _without_zone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _same(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-12, abs_tol=1e-9)
    return type(value) is type(other) and value == other
