"""Reference SQL for checking the Spark jobs: one DuckDB query per file, named for what it computes.

Each ``<name>.sql`` states the same result as the job of that name, directly
over the archive tables (registered as views under their table names). The
queries are independent restatements used by the tests, not part of the jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name → SQL text, for every ``.sql`` file in this package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
