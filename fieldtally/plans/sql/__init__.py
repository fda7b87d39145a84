"""Independent reference implementations of the jobs in DuckDB SQL, run against views named after the tables.

The queries favour readability over scalability. A ``{{name}}`` placeholder inlines another query as a subquery.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_query(name: str, sql_dir: Path = SQL_DIR) -> str:
    """Read ``<name>.sql`` and expand its subquery placeholders."""
    return expand_subqueries((sql_dir / f"{name}.sql").read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_query(match[1])})", sql)
