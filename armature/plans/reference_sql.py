"""DuckDB statements that state what several jobs return, used to test them.

Each statement reads the input tables as views named after them
(``web_events``, ``feedback_lines``, ...). The statements live beside the jobs
in ``plans/sql/<name>.sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``plans/sql/<name>.sql``."""
    return resources.files("armature.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("armature.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
