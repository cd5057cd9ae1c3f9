"""Queries and jobs over the tables under a root folder.

Some queries have a reference SQL statement beside their code (``NAME.sql``,
named after the query), written for DuckDB over the same tables registered as
views under their table names. It states what the query returns, as an
independent check of the Spark plan.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
