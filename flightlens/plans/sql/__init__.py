"""Reference SQL (DuckDB dialect) stating the exact result of a query, one
``<query>.sql`` file per query, over views named after the loaded tables.
The tests compare each query with its file."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """All reference statements, keyed by query name."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
