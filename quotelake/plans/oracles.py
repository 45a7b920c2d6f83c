"""Reference SQL of the jobs, for DuckDB over the same Parquet tables.

Each `sql/<job>.sql` states, in plain SQL over views named after the
tables, what the job of the same name returns with its default parameters.
The test suite runs both and compares the results; the SQL is a statement
of the answer, not the way the job computes it.
"""

from __future__ import annotations

from importlib import resources


def oracle_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("quotelake.plans") / "sql"
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def oracle_sql(name: str) -> str:
    """The reference SQL of one job."""
    return (resources.files("quotelake.plans") / "sql" / f"{name}.sql").read_text()
