"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the result it computes and reads the tables as views
under their own names. Tests run it beside the Spark job on the same data.
"""

from __future__ import annotations

import re
from importlib import resources


_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load(name: str) -> str:
    """The SQL text of ``name``; ``{{other}}`` inlines another file as a subquery."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + load(m.group(1)) + ")", text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
