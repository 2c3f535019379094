"""Entry points for every job and report: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` contains the tables in ``schemas.TABLE_SCHEMAS`` as ``<name>.parquet``. Plans that write
output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it. If
``work_dir`` is given, outputs and checkpoints are stored there instead, and the next run resumes from them.

For deterministic results, a ``<PLAN>_SQL`` constant next to the plan defines the equivalent
DuckDB query, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(plan: Plan) -> str | None:
    """Return the plan's equivalent DuckDB query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
