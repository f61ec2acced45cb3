"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements favor readability over performance, and the tests compare the queries against them.
`NAME.sql` implements the query NAME and may reference the files in `shared/` as tables.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    """List the names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a query's SQL statement, including all its dependencies."""
    return completed(f"SELECT * FROM {name}")


def completed(query: str) -> str:
    """Prefix a SELECT with a CTE for every statement it references, directly or transitively."""
    sql_by_name = {
        path.stem: path.read_text("utf-8") for path in sorted(_SQL_DIR.rglob("*.sql"))
    }
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in sql_by_name and name not in ctes:
                collect_ctes(sql_by_name[name])
                ctes[name] = f"{name} AS (\n{sql_by_name[name]})"

    collect_ctes(query)
    return "WITH " + ",\n".join(ctes.values()) + f"\n{query}" if ctes else query
