"""Helpers for creating a Spark session and running independent jobs concurrently."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Performance tuning only; the library's results don't depend on session settings.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(
    name: str = "askhouse", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master configured by ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same configuration and case-sensitive identifiers."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Static configs can't be set at runtime, but already apply to the new session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    new_session.conf.set("spark.sql.caseSensitive", "true")
    return new_session


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that a small job doesn't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the workers' ``PYTHONPATH``, so it can run without being installed.

    Remote executors need it installed or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        entry for entry in environment.get("PYTHONPATH", "").split(os.pathsep) if entry
    ]
    project_root = str(Path(__file__).resolve().parents[1])
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, project_root]))
