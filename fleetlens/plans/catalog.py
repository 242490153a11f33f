"""Look up jobs and their reference SQL by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

from fleetlens import plans


def _list_job_packages() -> list[str]:
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return [module.name for module in modules if module.ispkg]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each job package's ``jobs`` module, keyed by name."""
    modules = (
        importlib.import_module(f"{package}.jobs") for package in _list_job_packages()
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _list_job_packages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }


def has_expected_sql(name: str) -> bool:
    """Return whether a job has reference SQL. Approximations and trained models have none."""
    return name in _load_sql_files()


def build_expected_sql(name: str) -> str:
    """Build a DuckDB query over the input tables for a job's result under the default settings.

    A ``.sql`` file may reference others by name. These are included as CTEs in dependency order.
    """
    queries, ctes = _load_sql_files(), {}

    def add_cte(query_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", queries[query_name]):
            if dependency in queries and dependency not in ctes:
                add_cte(dependency)
        ctes[query_name] = f"{query_name} AS (\n{queries[query_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
