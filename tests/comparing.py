"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from dropmart.schemas import INPUT_TABLES


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over an input directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats only."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_exact_part), sorted(expected, key=_exact_part)
    ):
        assert tuple(row) == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-6)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows ``action`` reads from files, according to Spark's task metrics."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = jvm_context.statusStore()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def _exact_part(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row if not isinstance(value, float)]
