"""Reference SQL queries for validating job output against a second engine.

Each is a DuckDB query in a ``.sql`` file next to its job, and reads views named after the tables in a
data directory. ``@name`` in a query expands to the query in ``name.sql``.
"""

import re
from pathlib import Path


def load_expected_sql(name: str) -> str:
    """Return the query in ``name.sql``, recursively inlining ``@name`` references as subqueries."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return re.sub(
        r"@(\w+)",
        lambda match: f"(\n{load_expected_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
