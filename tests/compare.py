"""Assertions that compare a DataFrame with DuckDB's result on the same tables."""

import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tarnworks.sources.tables import SCHEMAS
from tests.odd_tables import SMALL_DATASETS


def query_duckdb(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run the SQL in DuckDB with every input table registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the query's columns and rows, including duplicates, in any row order."""
    expected = query_duckdb(sql, data_dir)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def assert_job_matches_sql(
    spark: SparkSession, job, sql: str, data_dirs: dict[str, str]
) -> None:
    """Assert that a job matches its reference SQL, checking the small datasets concurrently."""

    def check_dataset(name: str) -> None:
        try:
            assert_matches_sql(job(spark, data_dirs[name]), sql, data_dirs[name])
        except AssertionError as error:
            raise AssertionError(f"on {name}: {error}") from error

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, SMALL_DATASETS))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, treating NaNs as equal and tolerating float rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(row)


def _values_equal(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected
