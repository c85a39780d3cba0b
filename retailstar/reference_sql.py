"""Reference SQL of the analyses, for cross-checking results in DuckDB.

Each analysis with a fully determined result has a DuckDB statement beside
its code (``plans/sql/<name>.sql``, ``streaming/sql/<name>.sql``) over the
raw feeds registered as views under their own names.  The statements state
the same semantics independently of Spark: integer cents, half-away
rounding by integer division, explicit NULL ordering.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent / "plans" / "sql", Path(__file__).parent / "streaming" / "sql")


def reference_sql() -> dict[str, str]:
    """Map of analysis name to its DuckDB statement."""
    out = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
