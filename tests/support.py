"""Test helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from listenlake.models.staging import stg_user_events
from listenlake.sources.inputs import RAW_EVENTS_SCHEMA, create_dataframe
from listenlake.sql_definitions import SqlDefinitions

DEFINITIONS = SqlDefinitions()
LOADED_AT = datetime(2025, 3, 10, tzinfo=UTC)


def make_payload(
    user="u", episode="e", time="2025-03-01T10:00:00Z", kind="play", **extra_fields
) -> str:
    fields = {
        "user_id": user,
        "episode_id": episode,
        "timestamp": time,
        "event_type": kind,
    }
    return json.dumps(fields | extra_fields)


def make_raw_events(
    spark, payloads, loaded_at=LOADED_AT, file="events.jsonl"
) -> DataFrame:
    return create_dataframe(
        spark, [(payload, loaded_at, file) for payload in payloads], RAW_EVENTS_SCHEMA
    )


def make_staged_events(spark, payloads) -> DataFrame:
    return stg_user_events(make_raw_events(spark, payloads))


def run_reference_sql(
    name: str,
    data_dir: str,
    definitions: SqlDefinitions = DEFINITIONS,
    **overrides: pa.Table,
) -> pa.Table:
    """Run a SQL definition in DuckDB on the Parquet tables in `data_dir`, applying table `overrides`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in overrides:
                connection.from_arrow(overrides[file.stem]).create_view(file.stem)
            else:
                connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(definitions.statement(name)).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with nulls first."""
    columns = [column.to_pylist() for column in _to_arrow(table).columns]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\nis not\n{expected.schema}"
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=False
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopped_at(
    owner: object, method: str, after: bool = False, call: int = 1
) -> Iterator[None]:
    """Inject a crash just before (or after) the given call to a method and assert the block raises."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with patch.object(owner, method, inject_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after its last row."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def data_files(folder) -> dict[Path, int]:
    """Map the relative path of each non-hidden file under `folder` to its modification time."""
    root = Path(getattr(folder, "path", folder))
    return {
        file.relative_to(root): file.stat().st_mtime_ns
        for file in root.rglob("*")
        if file.is_file()
        and not any(part[0] in "._" for part in file.relative_to(root).parts)
    }


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return the number of rows its file scans produced before filtering."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the column names of each shuffle exchange in a query's physical plan."""

    def iter_shuffle_columns(node) -> Iterator[list[str]]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_shuffle_columns(node.executedPlan())
        if node_type == "ShuffleExchangeExec":
            yield list(node.schema().fieldNames())
        for i in range(node.children().size()):
            yield from iter_shuffle_columns(node.children().apply(i))

    return list(iter_shuffle_columns(df._jdf.queryExecution().executedPlan()))


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right
