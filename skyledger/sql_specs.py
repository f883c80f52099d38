"""Reference SQL queries that the tests compare job output against.

Each spec is a DuckDB query over the input tables, stored in a ``sql`` folder next to its job's code. A first line
of the form ``-- uses: a, b`` declares dependencies on other specs, which it can then query by name.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def has_sql_spec(name: str) -> bool:
    """Return whether a SQL spec named ``name`` exists."""
    return name in _files()


def load_sql_spec(name: str) -> str:
    """Return the SQL spec named ``name``, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _files()[name].read_text(encoding="utf-8").strip()
    first_line = sql.partition("\n")[0]
    ctes: dict[str, str] = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
            ctes |= _resolve_dependencies(dependency.strip())
    return ctes | {name: sql}


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
