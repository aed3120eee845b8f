"""Reference DuckDB SQL that defines each query's expected result over the raw tables.

Each statement lives in the ``sql`` directory next to the query it defines. The SQL is written for
clarity rather than scale, and the tests compare the Spark jobs against it. A ``{{name}}``
placeholder includes a shared fragment from ``plans/sql/fragments``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def expand_fragments(statement: str) -> str:
    """Replace each fragment placeholder in a statement with the fragment's SQL."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: read_statement(
            _PACKAGE_DIR / "plans" / "sql" / "fragments" / f"{match[1]}.sql"
        ),
        statement,
    )


def read_statement(path: Path) -> str:
    """Read a SQL file and expand its fragments."""
    return expand_fragments(path.read_text(encoding="utf-8"))


def get_query_sql(subpackage: str, name: str) -> str:
    """Return the reference SQL for ``tillhouse.<subpackage>.queries.<name>``."""
    return read_statement(_PACKAGE_DIR / subpackage / "sql" / f"{name}.sql")


def list_defined_queries(subpackage: str) -> list[str]:
    """Return the sorted names of a subpackage's queries that have reference SQL."""
    return sorted(
        path.stem for path in (_PACKAGE_DIR / subpackage / "sql").glob("*.sql")
    )
