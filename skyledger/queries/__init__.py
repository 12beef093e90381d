"""Entry points that expose every job and report as a function of `(spark, data_dir)`.

`data_dir` contains the input datasets described in `skyledger.sources.datasets`. Entry points that write data run in
an isolated scratch warehouse and return what they wrote, so they can be run without affecting existing data.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    collectors,
    learning,
    quality,
    stages,
    streams,
    upkeep,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = files(__name__) / "sql"
_SHARED_SQL = "_shared.sql"


def by_name() -> dict[str, Query]:
    """Return all entry points, keyed by function name."""
    return {
        name: function
        for module in (stages, upkeep, quality, collectors, weather, streams, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the equivalent DuckDB query for each entry point that has one. Queries expect the datasets as views."""
    shared_sql = (_SQL_FOLDER / _SHARED_SQL).read_text(encoding="utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{file.read_text(encoding='utf-8')})"
        for file in sorted(_SQL_FOLDER.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and file.name != _SHARED_SQL
    }
