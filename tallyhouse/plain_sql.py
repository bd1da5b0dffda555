"""SQL equivalents of the named queries, for validating their results on another engine.

The SQL for the query ``<package>.<module>.<name>`` is in ``<package>/sql/<name>.sql``.
It is written for DuckDB, reads views named after the dataset's tables, and may use the common table
expressions (CTEs) in ``shared_terms.sql``.
"""

from collections.abc import Callable
from importlib.resources import files
from inspect import getfile
from pathlib import Path


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the SQL equivalent of ``query``, or None if it cannot be expressed in SQL."""
    sql_path = Path(getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_definitions(sql_path.read_text("utf-8"))
        if sql_path.is_file()
        else None
    )


def with_shared_definitions(statement: str) -> str:
    """Prepend the shared CTEs to make ``statement`` self-contained."""
    shared_ctes = (files(__package__) / "shared_terms.sql").read_text("utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{statement}\n)"
