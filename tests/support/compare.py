"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from bonusbook.queries.expected import expected_sql
from bonusbook.sources.tables import SCHEMAS


def to_multiset(data: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, rounding floats to nine decimal places."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df.sparkSession.sql("EXPLAIN SELECT * FROM {rows}", rows=df).first()[0]


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def expected_rows(query_name: str, data_dir: str) -> Counter:
    """Run a query's reference SQL in DuckDB and return the rows via :func:`to_multiset`."""
    return to_multiset(_connect(data_dir).sql(expected_sql(query_name)).fetchall())


def expected_types(query_name: str, data_dir: str) -> list[tuple[str, str]]:
    """Return the schema of a query's reference SQL as (column name, Spark type) pairs."""
    spark_types = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
    columns = _connect(data_dir).sql(f"DESCRIBE {expected_sql(query_name)}").fetchall()
    return [
        (name, spark_types.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in columns
    ]
