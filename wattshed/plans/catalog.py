"""Discovery of named queries and their reference SQL statements."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

SUBJECTS = (
    "storage",
    "streams",
    "quality",
    "readings",
    "rollups",
    "anomalies",
    "assets",
    "generation",
    "demand",
    "market",
)

Query = Callable[..., DataFrame]


def get_subject_queries(subject: str) -> dict[str, Query]:
    module = import_module(f"{__package__}.{subject}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for subject in SUBJECTS
        for name, query in get_subject_queries(subject).items()
    }


def get_sql_statements() -> dict[str, str]:
    """Return the reference DuckDB SQL, keyed by query name. The statements read the input tables and assume UTC."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for subject in SUBJECTS
        for file in resources.files(f"{__package__}.{subject}").iterdir()
        if file.name.endswith(".sql")
    }
