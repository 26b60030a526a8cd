"""Reference implementations of the queries in plain DuckDB SQL over the source tables.

The statements favour clarity over speed. They serve as executable documentation and provide expected results for tests.
`sql/` contains statements that reproduce a complete result. `sql/partial/` contains statements that omit columns SQL
cannot reproduce, such as new surrogate keys and estimates. `sql/views/` contains shared view definitions.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_complete_statements() -> dict[str, str]:
    return _load_statements(_SQL_DIR)


def load_partial_statements() -> dict[str, str]:
    return _load_statements(_SQL_DIR / "partial")


def prepend_view_definitions(
    sql: str, overridden_tables: frozenset[str] = frozenset()
) -> str:
    """Prepend the shared views that a statement references as CTEs.

    A `-- table := SELECT ...` directive overrides `table` with that query for all subsequent SQL, including views.
    """
    override = re.search(r"^-- (\w+) := (.+)\n", sql, flags=re.MULTILINE)
    if override:
        table, query = override.groups()
        ctes, sql = {
            table: prepend_view_definitions(query, overridden_tables)
        }, prepend_view_definitions(sql[override.end() :], overridden_tables | {table})
    else:
        ctes = {
            name: view_sql
            for name, view_sql in _resolve_view_dependencies(sql).items()
            if name not in overridden_tables
        }
    cte_clause = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_clause}\nSELECT * FROM (\n{sql})" if ctes else sql


def _load_statements(sql_dir: Path) -> dict[str, str]:
    return {
        path.stem: prepend_view_definitions(path.read_text())
        for path in sorted(sql_dir.glob("*.sql"))
    }


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return a statement's direct and transitive view dependencies in topological order."""
    views: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
        path = _SQL_DIR / "views" / f"{name}.sql"
        if path.exists():
            view_sql = path.read_text()
            views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
