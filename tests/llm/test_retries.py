"""Test that results are unchanged when tasks fail after processing all rows and are retried.

The failures are injected. A local session only retries tasks if configured to at startup, so
the session runs in a separate process.
"""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from feedclean.llm import queries
from feedclean.session import build_session
from tests.comparing import assert_same_rows, collect_rows

_JOBS = {
    "pipeline": corpus_pipeline.run,
    "repeats": queries.repeated_passages,
    "secrets": queries.secret_findings,
}


def _failing_writer(failure_dir: Path) -> property:
    """Return a ``DataFrame.write`` patch that fails each task's first attempt after its last row."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (failure_dir / uuid4().hex).touch()
            raise ConnectionError("task lost")

    return property(
        lambda df: DataFrameWriter(df.mapInArrow(fail_first_attempt, df.schema))
    )


def _run_with_and_without_failures(data_dir: str, home: Path) -> dict[str, tuple]:
    spark_conf = {
        "spark.master": "local[4,2]",
        "spark.checkpoint.dir": str(home / "shared"),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    spark = build_session("retries", spark_conf)
    results = {}

    def write_and_read_back(job) -> list[tuple]:
        job(spark, data_dir).drop("store").write.parquet(
            output_path := str(home / uuid4().hex)
        )
        return collect_rows(spark.read.parquet(output_path))

    for name, job in _JOBS.items():
        (failure_dir := home / name).mkdir()
        with patch.object(DataFrame, "write", _failing_writer(failure_dir)):
            retried_rows = write_and_read_back(job)
        results[name] = (
            write_and_read_back(job),
            retried_rows,
            len(list(failure_dir.iterdir())),
        )
    spark.stop()
    return results


@pytest.fixture(scope="module")
def outcomes(data_dir, tmp_path_factory):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        work_dir = tmp_path_factory.mktemp("retries")
        return pool.submit(_run_with_and_without_failures, data_dir, work_dir).result()


@pytest.mark.parametrize("name", _JOBS)
def test_task_retries_do_not_drop_or_duplicate_rows(outcomes, name):
    baseline_rows, retried_rows, failure_count = outcomes[name]
    assert baseline_rows
    assert failure_count >= 3
    assert_same_rows(retried_rows, baseline_rows)
