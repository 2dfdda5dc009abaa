"""Load the DuckDB SQL statements that define each query's expected result."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_DIR = Path(__file__).parent / "shared"


def load_statement(query: Callable) -> str | None:
    """Load `<query name>.sql` from the query's directory with its shared views, or return None if it is missing."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_shared_views(path.read_text()) if path.exists() else None


def with_shared_views(statement: str) -> str:
    """Prepend a CTE for each view in `shared/` that the statement references directly or transitively."""
    views = _find_referenced_views(statement)
    if not views:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{view_sql})" for name, view_sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def _find_referenced_views(statement: str) -> dict[str, str]:
    referenced_views = {}
    for path in sorted(_SHARED_VIEWS_DIR.glob("*.sql")):
        if re.search(rf"\b(FROM|JOIN) {path.stem}\b", statement):
            view_sql = path.read_text()
            referenced_views |= {
                **_find_referenced_views(view_sql),
                path.stem: view_sql,
            }
    return referenced_views
