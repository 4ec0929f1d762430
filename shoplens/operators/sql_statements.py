"""DuckDB statements stating what some queries return, kept beside their operators.

Each ``<query>.sql`` file beside a query's code (in the operator, plan,
source and streaming packages) gives the same rows as the query of that name, in SQL over the raw shop tables registered as views under
their table names. They document the semantics in a second engine and let the
tests compare the Spark plans against an independent computation.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = (
    "shoplens.operators",
    "shoplens.operators.analytics",
    "shoplens.operators.quality",
    "shoplens.operators.report",
    "shoplens.operators.identity",
    "shoplens.plans",
    "shoplens.sources",
    "shoplens.streaming",
)


def sql_statement(name: str) -> str | None:
    """The SQL statement of query ``name``, or None when it has none."""
    for pkg in PACKAGES:
        res = resources.files(pkg).joinpath(f"{name}.sql")
        if res.is_file():
            return res.read_text(encoding="utf-8")
    return None


def all_sql_statements() -> dict[str, str]:
    """Every SQL statement, by query name."""
    out: dict[str, str] = {}
    for pkg in PACKAGES:
        for res in resources.files(pkg).iterdir():
            if res.name.endswith(".sql"):
                out[res.name[: -len(".sql")]] = res.read_text(encoding="utf-8")
    return out
