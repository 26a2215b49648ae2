"""Reference SQL kept beside the query code: one DuckDB statement per query.

Each ``<query>.sql`` file states, over the input tables registered as views under
their own names, what the query of the same name returns with its default
parameters.  Tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = (_ROOT / "plans", _ROOT / "streaming")


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)
