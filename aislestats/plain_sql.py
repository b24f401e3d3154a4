"""Reference implementations of the jobs in plain DuckDB SQL, not optimised for scale.

Each job's query is stored in ``sql/<job>.sql`` next to its code. It is a concise specification of
the job's output, and the tests compare the Spark result against it. All queries may use the CTEs
defined in ``sources/shared_views.sql``.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def build_standalone_query(statement: str) -> str:
    """Prepend the shared CTEs to ``statement`` so it runs directly against the input tables."""
    shared_ctes = (_PACKAGE / "sources" / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement}\n)"


def load_job_queries() -> dict[str, str]:
    """Return a standalone query for each job that has a SQL file, keyed by job name."""
    paths = sorted(_PACKAGE.glob("**/sql/*.sql"))
    return {
        path.stem: build_standalone_query(path.read_text(encoding="utf-8"))
        for path in paths
    }
