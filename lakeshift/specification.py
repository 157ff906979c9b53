"""Unoptimized reference implementations of the jobs in DuckDB SQL.

A job's reference query is stored next to its code as ``<job>.sql``, and may select from the CTEs
in ``sources/catalog_terms.sql``. The tests compare each job's output with its reference query.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_CATALOG_TERMS_PATH = Path(__file__).parent / "sources" / "catalog_terms.sql"


def get_reference_sql(job: Callable, name: str | None = None) -> str | None:
    """Return the job's reference query over the input tables, or None if it has none.

    A query that covers only some of the output columns is looked up by its own ``name``.
    """
    path = Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")
    if not path.exists():
        return None
    query = path.read_text("utf-8")
    cte_sql = _CATALOG_TERMS_PATH.read_text("utf-8")
    cte_names = re.findall(r"(?m)^(\w+) AS \(", cte_sql)
    if not re.search(rf"(?:FROM|JOIN) (?:{'|'.join(cte_names)})\b", query):
        return query
    return f"{cte_sql}SELECT * FROM (\n{query})"
