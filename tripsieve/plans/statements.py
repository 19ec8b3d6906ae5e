"""Reference implementations of the queries in DuckDB SQL.

Each ``.sql`` file next to the queries is one ``SELECT`` over the tables in a data directory. The files
favour readability over scalability, share no logic with the Spark code, and let the tests (or
anyone with DuckDB) verify a result. A file declares its dependencies in a comment such as
``-- uses: trip_vectors as vectors, verdicts``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def names() -> list[str]:
    return list(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build a self-contained statement from the named SQL file, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{alias} AS (\n{_read_sql(source)})"
        for alias, source in _resolve_dependencies(name).items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})" if ctes else _read_sql(name)
    )


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the transitive dependencies of ``name`` in topological order, keyed by CTE alias."""
    dependencies: dict[str, str] = {}
    for directive in re.findall(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE):
        for source, alias in re.findall(r"(\w+)(?: as (\w+))?", directive):
            dependencies |= _resolve_dependencies(source) | {alias or source: source}
    return dependencies
