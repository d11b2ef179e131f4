"""Reference SQL definitions of each job's output with default parameters.

The `.sql` files next to the jobs target DuckDB in a UTC session, with the raw tables registered as views. They
favor clear correctness over scalability. Jobs never run them; tests use them to compute expected results.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_definition_sql(name: str) -> str:
    """Return the query in `<name>.sql`, with the SQL files it depends on prepended as CTEs."""
    statements: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        sql = SQL_FILES[query_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in SQL_FILES and dependency not in statements:
                load_with_dependencies(dependency)
        statements[query_name] = sql

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{query_name} AS MATERIALIZED (\n{sql})"
        for query_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
