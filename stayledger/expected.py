"""DuckDB reference queries that compute each job's expected result from the input tables, independently of Spark.

Each ``<job>.sql`` file is stored next to its job and builds on the shared CTEs in ``bookings/stages.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_STAGES_SQL_PATH = _PACKAGE_DIR / "bookings" / "stages.sql"


def with_stage_ctes(query: str) -> str:
    """Wrap ``query`` in a complete statement so that it can reference the shared stage CTEs."""
    return (
        f"{_STAGES_SQL_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{query}\n)"
    )


def load_expected_queries() -> dict[str, str]:
    """Load the reference query for every job whose result can be expressed in SQL, keyed by job name."""
    files = sorted(
        path for path in _PACKAGE_DIR.rglob("*.sql") if path != _STAGES_SQL_PATH
    )
    return {
        path.stem: with_stage_ctes(path.read_text(encoding="utf-8")) for path in files
    }
