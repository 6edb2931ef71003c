"""Independent DuckDB SQL reference implementations that the tests compare the queries against.

`<query>.sql` selects from the input tables and from the CTEs in `shared/`, each of which is named
after its file. A `{{name}}` placeholder expands to the expressions in `snippets/<name>.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def has_sql(query: str) -> bool:
    """Return whether the query has reference SQL. Estimates, samples and models do not."""
    return (_SQL_DIR / f"{query}.sql").is_file()


def equivalent_sql(query: str) -> str:
    """Return the query's SQL as a self-contained statement, with its shared CTEs prepended."""
    statement = _load_sql(f"{query}.sql")
    ctes: dict[str, str] = {}
    _collect_relations(statement, ctes)
    if not ctes:
        return statement
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _load_sql(path: str) -> str:
    sql = _SQL_DIR.joinpath(path).read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _load_sql(f"snippets/{match[1]}.sql").strip(),
        sql,
    )


def _collect_relations(sql: str, ctes: dict[str, str]) -> None:
    """Recursively add the shared relations that `sql` references to `ctes`, in dependency order."""
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        path = f"shared/{name}.sql"
        if name not in ctes and _SQL_DIR.joinpath(path).is_file():
            definition = _load_sql(path)
            _collect_relations(definition, ctes)
            ctes[name] = definition
