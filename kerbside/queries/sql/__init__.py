"""Reference implementations of the queries in DuckDB SQL, to test the Spark code independently.

Each file is a single SELECT over the raw tables and the other files, which it references as
tables. The SQL favours clarity and correctness over performance.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent
_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_statement(name: str) -> bool:
    return (_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str, **overrides: str) -> str:
    """Load a SQL file, including its dependencies as common table expressions (CTEs).

    A header line ``-- with a as b`` in the file, or a keyword argument ``a="b"``, resolves all
    references to ``a`` to file ``b``.
    """
    sql = (_FOLDER / f"{name}.sql").read_text()
    overrides |= dict(re.findall(r"^-- with (\w+) as (\w+)$", sql, re.MULTILINE))
    ctes: dict[str, str] = {}

    def collect_dependencies(body: str) -> None:
        for table in _TABLE_PATTERN.findall(body):
            if table not in ctes and has_statement(table):
                definition = (
                    _FOLDER / f"{overrides.get(table, table)}.sql"
                ).read_text()
                collect_dependencies(definition)
                ctes[table] = definition

    collect_dependencies(sql)
    if not ctes:
        return sql
    cte_sql = ",\n".join(f"{table} AS (\n{body})" for table, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})"
