"""Reference SQL for each job's output, in the DuckDB dialect.

Each `.sql` file is stored next to the job it describes. A `-- uses: a, b` directive makes other
statements available as CTEs. The form `a over h as c` defines CTE `c` as statement `a` evaluated
with statement `h` substituted for `stat_history`.
"""

import re
from functools import cache
from pathlib import Path


def has_statement(name: str) -> bool:
    """Return whether a SQL statement called `name` exists."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query that computes `name` from the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for `name` and its transitive dependencies in topological order."""
    sql = _load_sql_files()[name]
    ctes = {}
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for reference in directive.split(", "):
            match reference.split():
                case [dependency, "over", history, "as", alias]:
                    ctes |= _resolve_dependencies(history)
                    ctes[alias] = (
                        f"WITH stat_history AS (FROM {history}) FROM ({build_statement(dependency)})\n"
                    )
                case [dependency]:
                    ctes |= _resolve_dependencies(dependency)
    return {**ctes, name: sql}


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
