"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file here is one self-contained query over the exported tables,
registered as views under their table names.  A file may include another by
writing its name in braces, e.g. ``{accepted_bar_feed}``.  The tests compare
the jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with its includes expanded."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    for entry in resources.files(__name__).iterdir():
        stem = entry.name[:-4] if entry.name.endswith(".sql") else None
        if stem and "{" + stem + "}" in text:
            text = text.replace("{" + stem + "}", reference_sql(stem))
    return text


def available() -> list[str]:
    return sorted(e.name[:-4] for e in resources.files(__name__).iterdir() if e.name.endswith(".sql"))
