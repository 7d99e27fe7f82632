"""Independent DuckDB statements of what the queries return, which the tests compare them with.

Each ``NAME.sql`` lies beside its query and may use the common table expressions of ``shared_terms.sql``.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def with_shared_ctes(statement: str) -> str:
    terms = (PACKAGE_DIR / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{terms}SELECT * FROM (\n{statement})"


def load_sql_statements(folder: Path = PACKAGE_DIR) -> dict[str, str]:
    """Self-contained statements by query name, for the ``.sql`` files in the subpackages of ``folder``."""
    return {
        file.stem: with_shared_ctes(file.read_text(encoding="utf-8"))
        for file in sorted(folder.glob("*/*.sql"))
    }
