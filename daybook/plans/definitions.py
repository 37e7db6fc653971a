"""Reference SQL definitions in DuckDB's dialect, used by the tests to verify the queries.

Each file in ``sql/`` is one SELECT that may reference the input tables and other files by name.
The ``$trim(column)`` and ``$clean(column)`` macros expand to the two text-cleaning steps.
``$lower`` lowercases with the Greek final sigma rule; ``$caseless`` treats both sigmas as equal.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SPACE = r"[\t-\r\x85\pZ]+"
_TRIM = f"regexp_replace(COLUMN, '^{_SPACE}|{_SPACE}$', '', 'g')"
_MACROS = {
    "trim": _TRIM,
    "clean": (
        f"""translate(replace(coalesce({_TRIM}, ''), '''''', '"'), """
        """chr(1524) || '`' || chr(8203) || chr(65279), '"''')"""
    ),
    "caseless": "replace(lower(COLUMN), 'ς', 'σ')",
    "lower": r"lower(regexp_replace(COLUMN, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))",
}


def _load_sql_sources() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in sql_dir.iterdir()
    }


def list_definition_names() -> list[str]:
    """List the names of all SQL definitions, including shared helpers."""
    return sorted(_load_sql_sources())


def sql_definition(name: str) -> str:
    """Build a self-contained statement for the named definition, with dependencies as CTEs."""
    sources = _load_sql_sources()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", sources[current])
        dependencies[current] = sorted(sources.keys() & set(referenced_tables))
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = (
        f"{cte} AS (\n{sources[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(
        r"\$(\w+)\(([\w.]+)\)",
        lambda match: _MACROS[match[1]].replace("COLUMN", match[2]),
        statement,
    )
