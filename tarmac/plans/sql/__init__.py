"""DuckDB reference SQL of the queries that plain SQL can state, one ``<query>.sql`` file each.

Each file reads the landed tables as views named after them and returns the
same columns as the query of the same name. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_queries() -> dict[str, str]:
    """Query name to reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
