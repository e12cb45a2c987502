"""Reference SQL definitions of the queries, in DuckDB's dialect.

A file's first line may declare other definitions as dependencies, which are included as CTEs:
``-- uses: a, b``. ``${name}`` inlines a definition's full SQL, so it can run on different input.
"""

import re
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement that computes ``name`` from the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            header, _, sql = sql.partition("\n")
            for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
                add_cte(dependency.strip())
        sql = re.sub(r"\$\{(\w+)\}", lambda match: build_sql_definition(match[1]), sql)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
