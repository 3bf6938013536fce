"""Simple reference implementations in DuckDB SQL that define each query's expected result.

A file may begin with ``-- uses: a, b`` to include common table expressions (CTEs) from ``sql/shared``. For the
sketches and models, ``sql/exact`` computes the ground truth that their estimates are evaluated against.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")


def _resolve_dependencies(sql: str, ctes: dict[str, str]) -> str:
    """Add the required shared CTEs to ``ctes`` in dependency order, and return the SQL without its ``uses`` header."""
    uses_match = _USES_PATTERN.match(sql)
    for name in uses_match[1].split(", ") if uses_match else []:
        if name not in ctes:
            ctes[name] = _resolve_dependencies(
                (SQL_FOLDER / "shared" / f"{name}.sql").read_text(encoding="utf-8"),
                ctes,
            )
    return _USES_PATTERN.sub("", sql).strip()


def expand_statement(sql: str) -> str:
    """Return the statement with its shared CTEs prepended in a ``WITH`` clause."""
    ctes: dict[str, str] = {}
    body = _resolve_dependencies(sql, ctes)
    if not ctes:
        return body
    return (
        "WITH RECURSIVE\n" + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{body}\n)"
    )


def read_statements(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Return the expanded SQL statements in a folder, keyed by query name."""
    return {
        path.stem: expand_statement(path.read_text(encoding="utf-8"))
        for path in sorted(folder.glob("*.sql"))
    }
