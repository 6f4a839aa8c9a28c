"""Look named queries and their SQL definitions up by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent
_QUERY_PACKAGES = (
    "metrics",
    "retention",
    "audience",
    "alerts",
    "reports",
    "maintenance",
    "estimates",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every named query. Each can be called with just a session and a folder of tables."""
    modules = (
        import_module(f"{__package__}.{area}.queries") for area in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """The DuckDB statement of each named query that has one, over views named like the tables."""
    queries = get_named_queries()
    return {
        path.stem: read_sql(path)
        for path in sorted(_PLANS_DIR.glob("*/*.sql"))
        if path.stem in queries
    }


def read_sql(path: Path) -> str:
    """A SQL file's text, with each `$name` replaced by the statement in the library's `name.sql`, in parentheses."""
    template = Template(path.read_text(encoding="utf-8"))
    included = {
        name: read_sql(next(_PLANS_DIR.rglob(f"{name}.sql")))
        for name in template.get_identifiers()
    }
    return template.substitute(
        {name: f"(\n{statement})" for name, statement in included.items()}
    )
