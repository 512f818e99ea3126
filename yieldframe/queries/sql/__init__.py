"""What the queries return, stated in DuckDB SQL over the input tables. The tests hold the queries to it.

A file is named for the table it computes. A first line such as ``-- uses: county_yield_area`` names
other files that it reads as tables.
"""

from __future__ import annotations

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Whether there is SQL for a table."""
    return (files(__name__) / f"{name}.sql").is_file()


def _resolve_dependencies(name: str) -> dict[str, str]:
    text = (files(__name__) / f"{name}.sql").read_text()
    first_line = text.partition("\n")[0]
    ordered: dict[str, str] = {}
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for used in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
            ordered |= _resolve_dependencies(used.strip())
    return ordered | {name: text}


def build_statement(name: str) -> str:
    """One self-contained statement that computes a table."""
    tables = ",\n".join(
        f"{table} AS MATERIALIZED (\n{text})"
        for table, text in _resolve_dependencies(name).items()
    )
    return f"WITH {tables}\nSELECT * FROM {name}"
