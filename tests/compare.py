"""Helpers for comparing query results as multisets of rows."""

from collections import Counter
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | list[dict], *columns: str) -> Counter:
    """Count occurrences of each row, or of each value if one column is given. Missing columns count as null."""
    rows = records(rows) if isinstance(rows, DataFrame) else rows
    if len(columns) == 1:
        return Counter(row.get(columns[0]) for row in rows)
    if columns:
        return Counter(tuple(row.get(column) for column in columns) for row in rows)
    return Counter(
        tuple(sorted((name, value) for name, value in row.items() if value is not None))
        for row in rows
    )


def sql_of(query: Callable) -> str | None:
    """Return the query's reference SQL, looked up by uppercased name in its package's ``sql`` module, or None."""
    return getattr(
        import_module(query.__module__.replace(".queries", ".sql")),
        query.__name__.upper(),
        None,
    )


def run_sql(sql: str, data_dir: str) -> list[dict]:
    return _execute(sql, data_dir)[1]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = _execute(sql, data_dir)
    assert df.columns == columns
    actual = records(df)
    if {"objid", "new_id"} <= set(columns):
        # The new ids and the rows that receive one are deterministic, but the mapping between them is not.
        assert to_multiset(actual, "table_name", "new_id") == to_multiset(
            expected, "table_name", "new_id"
        )
        actual, expected = (
            [row | {"new_id": bool(row["new_id"])} for row in rows]
            for rows in (actual, expected)
        )
    assert to_multiset(actual) == to_multiset(expected)


def _execute(sql: str, data_dir: str) -> tuple[list[str], list[dict]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(sql)
        columns = [column[0] for column in cursor.description]
        return columns, [dict(zip(columns, row)) for row in cursor.fetchall()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
