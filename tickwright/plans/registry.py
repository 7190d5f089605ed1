"""Registry of built-in jobs and their equivalent SQL queries."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tickwright.plans import (
    ingest,
    live,
    maintenance,
    market,
    quality,
    statistics,
    summaries,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (ingest, summaries, maintenance, quality, market, live, statistics)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    return {
        name: getattr(package, name)
        for package in JOB_PACKAGES
        for name in package.__all__
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query that produces the same rows as the job, or None if there is none."""
    if not (package := inspect.getmodule(job).__package__):
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
