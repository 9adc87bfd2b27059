"""Discover jobs by name and build their reference SQL."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from vitalstar import plans, streaming

Job = Callable[..., DataFrame]

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs exported by ``streaming`` and the ``plans`` subpackages, keyed by name."""
    packages = [
        import_module(package.name)
        for package in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if package.ispkg
    ]
    return {
        name: getattr(package, name)
        for package in (*packages, streaming)
        for name in package.__all__
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's ``.sql`` files, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_reference_sql(job_name: str) -> str:
    """Build a job's DuckDB reference query, which reads views named after the input tables.

    Each SQL file declares its dependencies in a ``-- uses:`` comment. These are prepended as
    common table expressions (CTEs).
    """
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files()[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        sql_by_name.setdefault(cte_name, sql)

    add_cte(job_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {job_name}"
