"""Reference results in DuckDB SQL, kept beside the code they check.

Each ``<query>.sql`` file states in plain SQL what a query returns over the
input tables (registered as views under their table names).  Tests run it
in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = ("plans", "quality", "monitoring", "streaming", "sources")


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    for folder in _FOLDERS:
        path = _HERE / folder / f"{name}.sql"
        if path.exists():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no reference SQL for {name!r}")


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for folder in _FOLDERS for p in (_HERE / folder).glob("*.sql"))
