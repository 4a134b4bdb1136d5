"""Assertion helpers and independent reference implementations for testing DataFrames."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against a data directory and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding errors."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    with connect(data_dir) as connection:
        result = connection.sql(query)
        expected_dtypes = list(
            zip(result.columns, (SPARK_TYPES[str(dtype)] for dtype in result.types))
        )
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df, result.fetchall())


def assert_contiguous_offsets(topic_df: DataFrame) -> None:
    """Assert that each partition's offsets start at 0 and have no gaps or duplicates."""
    offsets_by_partition = defaultdict(list)
    for partition, offset in collect_rows(
        topic_df.select("partition_no", "msg_offset")
    ):
        offsets_by_partition[partition].append(offset)
    assert offsets_by_partition and all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def assert_one_partition_per_key(topic_df: DataFrame, *key_columns: str) -> None:
    """Assert that messages with the same key are in the same partition."""
    assert topic_df.select(*key_columns, "partition_no").distinct().count() == (
        topic_df.select(*key_columns).distinct().count()
    )


def exact_page_rank(
    nodes: Iterable, edges: Iterable[tuple], damping: float = 0.85
) -> dict:
    """Compute PageRank's stationary distribution by solving a dense linear system."""
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        adjacency[node_index[target], node_index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), (1 - damping) / len(node_index))
            ),
        )
    )


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors can't pair up the wrong rows."""
    exact_key = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded_key = [
        f"{value + 0.0:.9e}" if isinstance(value, float) else repr(value)
        for value in row
    ]
    return exact_key, rounded_key


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
