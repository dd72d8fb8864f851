"""Helpers shared by the tests."""

import csv
import inspect
import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from zonescout.cli import all_jobs
from zonescout.functions.geometry import EARTH_RADIUS_M
from zonescout.sources.tables import SCHEMAS


def _needs_only_input(job) -> bool:
    parameters = inspect.signature(job).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "input_dir",
    ]


BATCH_JOBS = {name: job for name, job in all_jobs().items() if _needs_only_input(job)}


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}/"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_exported_rows(export_dir: str | Path) -> list[tuple[str, dict]]:
    """Read (directory name, CSV row) pairs via the manifest, as an external consumer would."""
    rows = []
    for relative_path in (Path(export_dir) / "manifest.txt").read_text().splitlines():
        with open(
            Path(export_dir) / relative_path, encoding="utf-8-sig", newline=""
        ) as csv_file:
            rows += [
                (Path(relative_path).parent.name, row)
                for row in csv.DictReader(csv_file)
            ]
    return rows


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text. After a collect, this is the final adaptive (AQE) plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def as_arrow(rows) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else pa.table(rows)


def records(rows) -> list[dict]:
    return as_arrow(rows).to_pylist()


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, comparing timestamps in UTC."""
    return sorted((tuple(row.values()) for row in records(rows)), key=_order)


def assert_same_rows(actual, expected) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert list(map(_type_signature, actual.schema.types)) == list(
        map(_type_signature, expected.schema.types)
    )
    assert_rows(actual, to_sorted_tuples(expected))


def assert_rows(actual, expected: list[tuple]) -> None:
    actual_rows = to_sorted_tuples(actual)
    for actual_row, expected_row in zip(
        actual_rows, sorted(expected, key=_order), strict=False
    ):
        assert _approx_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected)


def haversine(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    """Return the bounding box as a closed counter-clockwise ring."""
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return [[float(x), float(y)] for x, y in corners]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _type_signature(data_type: pa.DataType):
    return (
        [_type_signature(data_type.value_type)]
        if pa.types.is_list(data_type)
        else data_type.id
    )


def _order(row: tuple):
    """Return a sort key with non-float values first, so rounding error rarely affects the order."""
    exact_values = [
        repr(value.astimezone(UTC) if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [
        float(f"{value:.10g}") for value in row if isinstance(value, float)
    ]


def _approx_equal(one, other) -> bool:
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_approx_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-9)
    return one == other
