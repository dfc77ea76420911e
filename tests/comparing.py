"""Helpers for comparing DataFrames, ignoring row order and floating-point rounding differences."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.plans.equivalent_sql import equivalent_sql
from riskloom.session import create_summary_table


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def create_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_summary_table(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def collect_expr(df: DataFrame, expr: str) -> list:
    return [row["result"] for row in records(df.selectExpr(f"{expr} AS result"))]


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        result = conn.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_expected_rows(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, equivalent_sql(name))


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    actual = sorted(
        records(actual) if isinstance(actual, DataFrame) else actual, key=_row_sort_key
    )
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"found and expected: {mismatches} in the row that starts {list(expected_row.values())[:3]}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


def _row_sort_key(row: Mapping) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if isinstance(value, int | str | list)
    ]
    return exact_values, [
        float(f"{round(value, 7):.7g}")
        for value in row.values()
        if isinstance(value, float)
    ]
