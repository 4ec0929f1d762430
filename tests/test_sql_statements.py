"""Every query with a SQL statement returns the statement's rows, as DuckDB computes them."""

from __future__ import annotations

import os

import pytest

from shoplens import jobs
from shoplens.operators.sql_statements import all_sql_statements
from tests.compare import diff, duckdb_rows

QUERIES = sorted(all_sql_statements())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_statement(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, path)
    cols, expected = duckdb_rows(path, all_sql_statements()[name])
    assert df.columns == cols
    problems = diff([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)


def test_checks_find_something(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    card = {r["issue"]: r["count"] for r in jobs.quality_scorecard(spark, path).collect()}
    assert len(card) == 7
    assert all(v > 0 for k, v in card.items()), card
