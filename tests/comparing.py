"""Helpers for collecting results and execution metrics, and for running reference SQL over warehouse files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import joins
from ledgerloom.sources import scratch


def _normalise_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows ignoring float values, so that floating-point rounding differences do not affect the order."""

    def sort_key(row: tuple) -> list:
        return [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]

    return sorted((tuple(map(_normalise_value, row)) for row in rows), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return _sort_rows(list(zip(*(column.to_pylist() for column in table.columns))))


def column(df: DataFrame, name: str) -> list:
    """Collect the sorted values of one column."""
    return [value for (value,) in rows(df, name)]


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a warehouse of single-file tables and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for table_path in Path(root).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        cursor = connection.execute(sql)
        return [description[0] for description in cursor.description], _sort_rows(
            cursor.fetchall()
        )


def assert_matches_sql(df: DataFrame, root: str, sql: str) -> None:
    """Assert equal columns and row multisets, with a tolerance for doubles because summation order can vary."""
    columns, expected = run_sql(root, sql)
    assert df.columns == columns
    assert rows(df) == [
        tuple(
            (
                pytest.approx(value, rel=1e-12, nan_ok=True)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in expected
    ]


def disable_broadcast_joins(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force small DataFrames onto the large-input path: shuffle joins and Bloom filters with many false positives."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "NAMED_VALUES", 0)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@dataclass
class ExecutionMetrics:
    """Counts of files and rows read by scans of ``folder``, and of rows written by all shuffles."""

    folder: str = ""
    files: int = 0
    rows: int = 0
    shuffled_rows: int = 0

    def run(self, df: DataFrame) -> None:
        df.toArrow()
        nodes = [df._jdf.queryExecution().executedPlan()]
        for node in nodes:
            node_type = node.getClass().getSimpleName()
            if (
                node_type == "FileSourceScanExec"
                and self.folder in node.relation().location().rootPaths().toString()
            ):
                self.files += node.metrics().apply("numFiles").value()
                self.rows += node.metrics().apply("numOutputRows").value()
            elif node_type == "ShuffleExchangeExec":
                self.shuffled_rows += (
                    node.metrics().apply("shuffleRecordsWritten").value()
                )
            elif node_type == "AdaptiveSparkPlanExec":
                nodes.append(node.executedPlan())
            elif node_type.endswith("QueryStageExec"):
                nodes.append(node.plan())
            nodes += map(node.children().apply, range(node.children().size()))


def collect_execution_metrics(df: DataFrame) -> ExecutionMetrics:
    metrics = ExecutionMetrics()
    metrics.run(df)
    return metrics


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total number of rows its scans read from files."""

    def get_input_records_by_stage() -> dict[int, int]:
        context = spark._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        status_store = context.statusStore()
        java_stages = status_store.stageList(
            None, False, False, getattr(status_store, "stageList$default$4")(), None
        )
        stages = map(java_stages.apply, range(java_stages.size()))
        return {stage.stageId(): stage.inputRecords() for stage in stages}

    previous_stages = get_input_records_by_stage()
    job()
    return sum(
        count
        for stage_id, count in get_input_records_by_stage().items()
        if stage_id not in previous_stages
    )


@contextmanager
def measured(folder: str) -> Iterator[ExecutionMetrics]:
    """Accumulate execution metrics for every DataFrame materialized inside the ``with`` block."""
    metrics = ExecutionMetrics(folder)
    write_and_read = scratch._write_and_read

    def measure_and_write(df: DataFrame, location: Any) -> DataFrame:
        metrics.run(df)
        return write_and_read(df, location)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(scratch, "_write_and_read", measure_and_write)
        yield metrics
