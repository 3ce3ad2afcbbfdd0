"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file computes, over views named after the shop tables, the rows the
job of the same name must return.  The files are written in SQL common to DuckDB and
most engines and serve as independent checks of the DataFrame implementations.
"""

from __future__ import annotations

from importlib import resources


_INCLUDE = "-- @include "


def names() -> list[str]:
    """Jobs with reference SQL (files starting with '_' hold shared parts)."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    """The SQL of ``name``; a line ``-- @include part`` is replaced by ``part.sql``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    lines = [load(line[len(_INCLUDE):].strip()) if line.startswith(_INCLUDE) else line
             for line in text.splitlines()]
    return "\n".join(lines)
