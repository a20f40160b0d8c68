"""Test every named query that has reference SQL, using sample tables with added edge-case rows."""

from importlib import import_module

import pytest

from tallygrid.cli import main
from tallygrid.plans.keyed import sort_by_key
from tallygrid.plans.keyed_sql import GROUP_MEAN
from tallygrid.plans.listing import discover_queries
from tests.comparison import assert_same_rows, run_sql


def queries_with_sql():
    for name, query in discover_queries().items():
        sql = getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
        if sql is not None:
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, odd_tables, query, sql):
    assert_same_rows(query(spark, odd_tables), run_sql(odd_tables, sql))


@pytest.mark.usefixtures("as_if_large")
def test_sort_by_key_returns_globally_sorted_rows(spark, odd_tables):
    result = sort_by_key(spark, odd_tables).toArrow()
    assert result.equals(
        result.sort_by(
            [("k", "ascending"), ("v", "ascending")], null_placement="at_start"
        )
    )


def test_cli_lists_and_runs_queries(spark, odd_tables, tmp_path, capsys):
    assert main(["list-queries"]) == 0
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())
    assert main(["query", "group_mean", odd_tables, str(tmp_path / "out")]) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), run_sql(odd_tables, GROUP_MEAN)
    )
