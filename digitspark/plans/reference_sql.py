"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file computes the named job's result over the tables
registered as views under their own names. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its DuckDB reference SQL, read from the ``sql`` folder."""
    folder = resources.files("digitspark.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
