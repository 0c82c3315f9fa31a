"""Plain-SQL statements of what the deterministic jobs return.

Each file in ``sql/`` states one result over the raw archive tables
(``price_files``, ``price_rows``, ``score_requests``, ``model_registry``) in
SQL that DuckDB runs. They document the jobs' semantics independently of the
Spark plans and serve as oracles in the test suite. ``{{name}}`` inside a
file stands for the statement of ``sql/name.sql``, inlined as a sub-query.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def sql_statement(name: str) -> str:
    """The statement of ``sql/<name>.sql`` with its includes inlined."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "\n" + sql_statement(m.group(1)) + "\n", text)

