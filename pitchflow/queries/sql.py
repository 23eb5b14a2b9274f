"""DuckDB reference SQL used to cross-check query results."""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the contents of every `.sql` file in the query packages, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def sql_for(name: str) -> str:
    """Build the named SQL query over the dataset's tables, prepending its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = statements()[cte_name]
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in statements() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
