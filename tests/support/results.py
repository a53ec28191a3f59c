"""Helpers for collecting results, inspecting query plans and running the reference SQL."""

from collections import Counter

import duckdb

from tallyweave.feeds import FEEDS
from tallyweave.statements import build_statement


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows into a Counter for order-independent comparison."""
    return Counter(rows(df, *columns))


def run_statement(name, data_dir):
    """Run the named SQL statement in DuckDB and return its rows as dicts."""
    columns, result_rows = _run(name, data_dir)
    return [dict(zip(columns, row)) for row in result_rows]


def assert_matches_sql(df, name, data_dir):
    """Assert that ``df`` has the same columns and rows as the named statement, in any row order."""
    columns, expected = _run(name, data_dir)
    assert df.columns == columns
    actual = collect_multiset(df)
    expected = Counter(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def physical_plan(df):
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _run(name, data_dir):
    with duckdb.connect() as conn:
        for feed in FEEDS:
            conn.read_parquet(f"{data_dir}/{feed.table}.parquet").create_view(
                feed.table
            )
        result = conn.execute(build_statement(name))
        return [column[0] for column in result.description], result.fetchall()
