"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``<query>.sql`` file here reads the raw input tables as views named
after them and returns the same rows as the job of the same name. The tests
run both and compare them as bags.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this folder."""
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
