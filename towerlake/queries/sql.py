"""Reference DuckDB SQL for the queries. The tests compare each query's result against it."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS_DIR = Path(__file__).with_name("definitions")


def get_sql_path(query: Callable) -> Path:
    """Return the path of a query's reference SQL file, which exists only if the query can be expressed in SQL."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def load_sql(query: Callable) -> str:
    """Load a query's SQL as a single statement, expanding each ``$name`` to the shared definitions of that name."""
    return _expand_definitions(get_sql_path(query))


def _expand_definitions(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: _expand_definitions(_DEFINITIONS_DIR / f"{match[1]}.sql"),
        sql,
    )
