"""Spark session setup and helpers for running independent jobs concurrently."""

import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, which prevents data skipping on load time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Payloads compress well and are slow to parse, so even a few megabytes justify a separate task.
    "spark.sql.files.openCostInBytes": "256k",
    # Streaming and iterative jobs repeat the same stages; let them reuse the compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. These settings affect only performance, not results."""
    builder = SparkSession.builder.appName("listenlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first error with any others attached as notes.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    errors = [error for future in futures if (error := future.exception()) is not None]
    for other_error in errors[1:]:
        errors[0].add_note(f"Another job failed too: {other_error}")
    return [future.result() for future in futures]


def run_timed(
    spark: SparkSession, jobs: Mapping[str, Callable[[], object]]
) -> dict[str, float]:
    """Run named jobs with `run_concurrently` and return each job's duration in seconds."""

    def time_job(job: Callable[[], object]) -> float:
        start = time.perf_counter()
        job()
        return time.perf_counter() - start

    durations = run_concurrently(
        spark, [partial(time_job, job) for job in jobs.values()]
    )
    return dict(zip(jobs, durations, strict=True))
