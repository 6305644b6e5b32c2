"""SQL statements of what some jobs return, for checking them against an independent engine.

Each ``<job>.sql`` file beside the job modules states, in plain SQL over the stored tables (registered as views under
their table names), the rows that the job of the same name returns with its default parameters. The statements are
written by hand from the rules, not generated from the rule tables the jobs use, so that a mistake in either shows
up as a difference.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(job: str) -> str:
    """The SQL text stating the result of ``job``."""
    return (_HERE / f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have a SQL statement of their result."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
