"""Shared test helpers: Spark session setup, assertions, and synthetic test data builders."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from foldgrade.functions.arrow import arrow_schema
from foldgrade.schemas import SCHEMAS
from foldgrade.session import build_session, create_small_df


def local_session() -> SparkSession:
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def create_input_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the input table ``name``."""
    return create_small_df(spark, rows, SCHEMAS[name])


def append_rows(folder: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file of rows to each named table in ``folder``. Requires an active Spark session."""
    for name, rows in tables.items():
        schema, table_dir = arrow_schema(SCHEMAS[name]), folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"{len(os.listdir(table_dir))}.parquet",
        )
    return str(folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, with timestamps in UTC."""
    table = df.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats may differ by ``tolerance``."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {str(actual_rows)[:2000]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{str(actual_row)[:600]} instead of {str(expected_row)[:600]}"


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())


def capture_physical_plans(spark: SparkSession, job: Callable[[], object]) -> list[str]:
    """Run ``job`` and return the physical plan of every query it executes, including checkpoints and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    spark.range(0).collect()
    listener_bus.waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    job()
    listener_bus.waitUntilEmpty()
    executions = map(
        status_store.execution,
        range(baseline_id + 1, status_store.executionsList().last().executionId() + 1),
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def get_shuffled_columns(plans: list[str]) -> list[str]:
    """Return the columns shuffled in plans from :func:`capture_physical_plans`, once per shuffle."""
    initial_plans = [plan.split("== Initial Plan ==")[-1] for plan in plans]
    return [
        name
        for plan in initial_plans
        for node_id in re.findall(r"- Exchange \((\d+)\)", plan)
        for name in re.findall(
            r"(\w+)#", re.search(rf"\({node_id}\) Exchange\nInput (.*)", plan)[1]
        )
    ]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if isinstance(value, str | bytes | datetime)
    ]
    return exact_values, [_approx_repr(value) for value in row]


def _approx_repr(value) -> str:
    if isinstance(value, list | np.ndarray):
        return f"{len(value)} {_approx_repr(float(np.dot(value, np.arange(1, len(value) + 1) / len(value))))}"
    if isinstance(value, int | float | np.number):
        return f"{round(float(value), 6) + 0.0:.6f}"
    return repr(value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if actual is None or expected is None:
        return actual is expected
    if isinstance(expected, list | np.ndarray):
        return len(actual) == len(expected) and np.allclose(
            actual, expected, tolerance, tolerance
        )
    if isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance) or (
            actual != actual and expected != expected
        )
    return actual == expected


def at(hours: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def packed(matrix) -> bytes:
    return np.array(matrix, "<f8").tobytes()


def make_contact_map(size: int, contacts, weight: float = 1.0) -> bytes:
    """Build a serialized symmetric contact map with ``weight`` at each index pair in ``contacts``."""
    matrix = np.zeros((size, size))
    for i, j in contacts:
        matrix[i, j] = matrix[j, i] = weight
    return packed(matrix)


def make_report_text(score: object) -> str:
    """Build a score report whose summary line, including its newline, fills the 75-character window."""
    summary = (
        f"SUMMARY(GDT)  141  141    4.0    128    1.85{score!s:>10}    80.123     6.564"
    )
    return f"# distances in Å\n{summary}\nEND 1 2\n"


def make_atom_line(
    residue,
    x,
    y=0.0,
    z=0.0,
    name="CA",
    chain="A",
    insertion=" ",
    element="",
    kind="ALA",
) -> str:
    """Build a PDB ATOM record. Coordinates passed as strings are written without numeric formatting."""
    coordinates = "".join(
        f"{value:>8}" if isinstance(value, str) else f"{value:8.3f}"
        for value in (x, y, z)
    )
    return f"ATOM      1 {name:^4} {kind} {chain}{residue:>4}{insertion}   {coordinates}  1.00  0.00{element:>12}"


def make_ca_trace_text(points, first: int = 1) -> str:
    """Build the text of a structure file containing only alpha carbons."""
    return "".join(
        make_atom_line(first + n, *map(float, point)) + "\n"
        for n, point in enumerate(points)
    )


def random_walk(rng: np.random.Generator, length: int) -> np.ndarray:
    """Generate a random chain with the typical 3.8 Å between consecutive alpha carbons."""
    steps = rng.normal(size=(length, 3))
    return (3.8 * steps / np.linalg.norm(steps, axis=1, keepdims=True)).cumsum(axis=0)
