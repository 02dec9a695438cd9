"""Reference SQL queries for validating the output of selected corpus jobs in DuckDB."""

from pathlib import Path


def expected_sql(job_name: str) -> str:
    """Load the reference query for a function in ``jobs``. It expects a view named after each table."""
    return (Path(__file__).parent / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )
