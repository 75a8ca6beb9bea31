"""DuckDB statements of what the queries return, kept as ``.sql`` files beside
the query modules (one file per query, named after it).

Each statement reads the raw extracts as views named after the tables.  They
serve as independent checks of the Spark plans in the test suite.
"""

from __future__ import annotations

from importlib import resources


def load_all() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
