"""DuckDB SQL stating what each report returns, used to test the Spark plans.

Each ``sql/<name>.sql`` file holds one report's SQL over the staging and mart
views; ``sql/layers.sql`` defines those views from the raw feeds.  The
assembled statement runs on DuckDB with the feeds registered as views under
their table names.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("caregap.plans") / "sql"


def layers_sql() -> str:
    return (_SQL / "layers.sql").read_text()


def report_sql(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in _SQL.iterdir()
                  if p.name.endswith(".sql") and p.name != "layers.sql")


def query(name: str) -> str:
    """One self-contained statement: the layer CTEs, then the report."""
    body = report_sql(name).strip().rstrip(";")
    return f"{layers_sql().strip()}\nSELECT * FROM (\n{body}\n) AS report"


def all_queries() -> dict[str, str]:
    return {n: query(n) for n in names()}
