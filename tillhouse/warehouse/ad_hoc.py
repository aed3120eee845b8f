"""Run ad hoc SQL scripts against the published tables."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse.warehouse.store import Warehouse

EXAMPLE_SCRIPT = Path(__file__).with_name("analyst_review.sql")

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, since Spark runs one statement at a time."""
    statements = re.findall(
        rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", script, re.DOTALL
    )
    return [
        statement.strip()
        for statement in statements
        if re.sub(_COMMENT_PATTERN, "", statement, flags=re.DOTALL).strip()
    ]


def run_script(warehouse: Warehouse, path: str | Path) -> list[DataFrame]:
    """Register the published tables as views, run the script and return the result of each statement."""
    statements = split_statements(Path(path).read_text(encoding="utf-8"))
    warehouse.register_views()
    return [warehouse.spark.sql(statement) for statement in statements]
