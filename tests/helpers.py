"""Test helpers for comparing results, discovering queries and building small inputs."""

from __future__ import annotations

import importlib
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playloom.queries.index import discover_queries
from playloom.sources.location import Location
from playloom.sources.tables import SCHEMAS, create_small_table

MARCH_FIRST = datetime(2026, 3, 1, tzinfo=timezone.utc)


def data_dir(name: str) -> str:
    """Return the named directory under ``TEST_DATA_DIR``, or skip the test if it is unavailable."""
    if (
        "TEST_DATA_DIR" not in os.environ
        or not (folder := Path(os.environ["TEST_DATA_DIR"], name)).is_dir()
    ):
        pytest.skip(f"TEST_DATA_DIR names no folder that holds {name}")
    return str(folder)


QUERIES = discover_queries()

QUERY_SQL: dict[str, str] = {
    name: sql
    for name, function in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{function.__module__}_sql"), name.upper(), None
        )
    )
}


def run_sql(sql: str, folder: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def read_stored_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=_sort_key)


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.7g}"))
    if isinstance(value, (list, tuple)):
        return 2, tuple(map(_sort_key, value))
    return 2, value


def _values_equal(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and isinstance(left, float) == isinstance(right, float)


def assert_rows(df: DataFrame, expected: Iterable[dict | Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order. Dict rows also check column names and order."""
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0])
        expected = [tuple(row.values()) for row in expected]
    actual = collect_sorted_tuples(df)
    for actual_row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counting_jobs(spark: SparkSession, counts: list[int]) -> Iterator[None]:
    """Append the number of Spark jobs triggered inside the block to ``counts``."""
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_count = get_job_count()
    yield
    counts.append(get_job_count() - initial_count)


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far in a local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def get_file_mtimes(folder: Location) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder.path).rglob("*")
        if path.is_file()
    }


@contextmanager
def failing(
    target: str, surfaces_as: type[Exception] = InterruptedError
) -> Iterator[None]:
    """Inject a failure when ``target`` is called, and assert that the block raises ``surfaces_as``."""
    with mock.patch(
        target, side_effect=InterruptedError("simulated stop")
    ), pytest.raises(surfaces_as):
        yield


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_table(spark, rows, SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``folder`` and return its path. Tables not given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        rows = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def at(minutes: float) -> datetime:
    return MARCH_FIRST + timedelta(minutes=minutes)


def make_event(
    seq,
    session="s",
    tracks=(),
    minute=0.0,
    user=1,
    ratios=None,
    sent="",
    source="live",
    file="f",
) -> tuple:
    """Build a ``feedback_log`` row."""
    ratios = [1.0] * len(tracks) if ratios is None else ratios
    return seq, file, session, user, list(tracks), ratios, sent, source, at(minute)


def session(session_id, user, tracks, ts=0, ratio=1.0) -> list[tuple]:
    """Build the ``plays`` rows for one listening session."""
    return [
        (str(session_id), user, ts, pos, track, 60.0, ratio)
        for pos, track in enumerate(tracks)
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
