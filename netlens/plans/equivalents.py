"""Reference implementations of the queries in DuckDB SQL.

They are written for clarity, with range joins and unbounded windows, so comparing results validates the rewrites
that make the Spark plans scale. Each ``sql/<name>.sql`` reads the tables by name and declares the other statements
it depends on in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _sql_path(name: str):
    return files(__package__) / "sql" / f"{name}.sql"


def has_equivalent_sql(name: str) -> bool:
    return _sql_path(name).is_file()


def build_equivalent_sql(name: str) -> str:
    """Build a self-contained SQL statement that includes its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _sql_path(cte_name).read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
