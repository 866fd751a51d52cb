"""Independent DuckDB SQL reference queries defining the expected results, one file per job.

A `-- uses: name, ...` line includes the common table expressions (CTEs) in `shared/<name>.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def _resolve_shared_ctes(sql: str, sql_dir: Path) -> dict[str, str]:
    ctes = {}
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            candidate_paths = (
                root / "shared" / f"{name}.sql" for root in (sql_dir, SQL_DIR)
            )
            cte_sql = next(filter(Path.exists, candidate_paths)).read_text(
                encoding="utf-8"
            )
            ctes |= _resolve_shared_ctes(cte_sql, sql_dir) | {name: cte_sql}
    return ctes


def with_shared_ctes(sql: str, sql_dir: Path = SQL_DIR) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    shared_ctes = ",\n".join(_resolve_shared_ctes(sql, sql_dir).values())
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{sql})" if shared_ctes else sql


def load_statements(sql_dir: Path = SQL_DIR) -> dict[str, str]:
    """Load each `.sql` file in `sql_dir` with its shared CTEs resolved, keyed by file stem."""
    return {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8"), sql_dir)
        for path in sorted(sql_dir.glob("*.sql"))
    }
