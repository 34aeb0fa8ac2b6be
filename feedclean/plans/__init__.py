"""Plans that run each job and report against an input dataset captured from the feed.

An input dataset is a directory of Parquet tables, described in ``capture``. Each plan takes
``(spark, data_dir)`` and returns the job's result. Any topics, archives and tables that a job
needs are created in temporary storage, so plans never touch production data.

If a plan's result can be expressed in plain SQL, a file of the same name is alongside; see ``sql``.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    packages = (
        module_info.name for module_info in iter_modules(__path__) if module_info.ispkg
    )
    modules = (import_module(f"{__name__}.{package}.queries") for package in packages)
    return {
        name: plan
        for module in modules
        for name, plan in getmembers(module, isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
