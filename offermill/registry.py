"""Registry of the jobs available on the command line, keyed by name."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function with signature ``(spark, data, ...)`` as a CLI job under its own name."""
    JOBS[function.__name__] = function
    return function
