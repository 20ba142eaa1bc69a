"""Standard report queries, each taking a SparkSession and a directory of input tables.

Queries that write intermediate tables use a new directory under ``spark.checkpoint.dir``. To choose
the location, call the job in :mod:`wickline.plans` or :mod:`wickline.streaming` directly.

The ``sql`` directory holds reference DuckDB SQL for most queries, which the tests compare against.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession

_SQL_DIR = files(__name__) / "sql"


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definition(name: str) -> str:
    """Load ``sql/<name>.sql``, substituting each ``${part}`` placeholder from ``sql/parts``."""
    fragments = {
        path.name.removesuffix(".sql"): path.read_text("utf-8").strip()
        for path in (_SQL_DIR / "parts").iterdir()
    }
    return Template((_SQL_DIR / f"{name}.sql").read_text("utf-8")).substitute(fragments)
