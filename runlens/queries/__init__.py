"""Predefined queries over a folder of workspace exports. Each query is a function of ``(spark, data_dir)``.

They demonstrate the operators and jobs on the January 2024 export, with parameters fixed for that month. Queries that
run a job write its tables to a new subfolder of the session's shared folder. Queries expressible in plain SQL have a
DuckDB equivalent in an adjacent ``<name>.sql`` file, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Reference time for all lookback windows: the end of the exported month.
CLOCK = datetime(2024, 1, 31, tzinfo=UTC)


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, if any. The SQL reads from views named after the exports."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_views = (resources.files(__name__) / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_views}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
