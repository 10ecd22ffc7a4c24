"""Registry of jobs by name, and reference SQL queries for their results."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from twinsight.plans import (
    evaluation,
    files,
    images,
    inference,
    pairs,
    streams,
    training,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (files, images, pairs, training, inference, evaluation, streams)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def result_sql() -> dict[str, str]:
    """Return DuckDB queries over the input tables, keyed by job, for jobs expressible in SQL."""
    sql_files = resources.files(__package__).joinpath("sql").iterdir()
    return {file.name.removesuffix(".sql"): file.read_text() for file in sql_files}
