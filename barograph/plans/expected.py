"""Reference SQL queries for validating the built-in jobs' results in DuckDB.

The queries favour simplicity and are not meant to scale. Each reads the input tables as views
of the same name, and may use the definitions in ``shared/``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _SQL_DIR / "shared"


def load_expected_sql() -> dict[str, str]:
    """Load a self-contained reference query for each job that has one, keyed by job name."""
    files = sorted(
        path for path in _SQL_DIR.glob("*/*.sql") if path.parent != _SHARED_SQL_DIR
    )
    return {path.stem: _load_standalone_sql(path) for path in files}


def with_shared_definitions(sql: str) -> str:
    """Prepend the shared definitions that the query references as CTEs."""
    ctes = [
        f"{path.stem} AS MATERIALIZED (\n{_load_standalone_sql(path)})"
        for path in sorted(_SHARED_SQL_DIR.glob("*.sql"))
        if re.search(rf"\b(?:FROM|JOIN) {path.stem}\b", sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql


def _load_standalone_sql(path: Path) -> str:
    return with_shared_definitions(path.read_text(encoding="utf-8"))
