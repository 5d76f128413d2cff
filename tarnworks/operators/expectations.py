"""Declarative data quality tests, evaluated together in a single pass over a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.columns import quoted
from tarnworks.functions.text import is_empty

Count = int | Column

WHOLE_TABLE = "*"

# Failure conditions for row-level tests. NaN exceeds every number; a null comparison passes.
ROW_TESTS = {
    "not_null": lambda column, _: column.isNull(),
    "not_empty": lambda column, _: is_empty(column),
    "less_than_or_equal": lambda column, limit: F.coalesce(
        column > limit, F.lit(False)
    ),
}

# Pass conditions for table-level row count tests.
COUNT_TESTS = {
    "count_greater_than": lambda count, threshold: count > threshold,
    "count_equal": lambda count, expected_count: count == expected_count,
}

TESTS_WITH_VALUE = {"less_than_or_equal", *COUNT_TESTS}


@dataclass(frozen=True)
class Expectation:
    """A data quality test, defined by its type, target column and comparison value."""

    test: str
    column: str = WHOLE_TABLE
    value: object = None

    def __post_init__(self) -> None:
        if self.test not in ROW_TESTS | COUNT_TESTS:
            supported_tests = ", ".join(ROW_TESTS | COUNT_TESTS)
            raise ValueError(
                f"unknown test {self.test!r}; expected one of {supported_tests}"
            )
        if self.judges_rows == (self.column == WHOLE_TABLE):
            raise ValueError(
                f"{self.test} takes {'a' if self.judges_rows else 'no'} column"
            )
        if self.test in TESTS_WITH_VALUE and self.value is None:
            raise ValueError(f"{self.test} needs a value to compare with")

    @property
    def judges_rows(self) -> bool:
        return self.test in ROW_TESTS

    def violation(self) -> Column:
        """Return a non-null boolean column that is true for rows that fail the test."""
        if not self.judges_rows:
            raise ValueError(f"{self.test} judges a whole table, not its rows")
        return ROW_TESTS[self.test](quoted(self.column), self.value)

    def verdict(self, row_count: Count, failed_rows: Count | None) -> dict[str, object]:
        """Return the test result as a dict. The counts may be integers or aggregate columns."""
        if self.judges_rows:
            passed = failed_rows == 0
        else:
            passed = COUNT_TESTS[self.test](row_count, self.value)
        return {
            "test": self.test,
            "column_name": self.column,
            "row_count": row_count,
            "failed_rows": failed_rows,
            "passed": passed,
        }


def not_null(column: str) -> Expectation:
    """Expect the column to contain no nulls."""
    return Expectation("not_null", column)


def not_empty(column: str) -> Expectation:
    """Expect the column to contain no nulls or empty strings."""
    return Expectation("not_empty", column)


def less_than_or_equal(column: str, limit: object) -> Expectation:
    """Expect no value in the column to exceed `limit`."""
    return Expectation("less_than_or_equal", column, limit)


def count_greater_than(threshold: int) -> Expectation:
    """Expect the row count to be strictly greater than `threshold`."""
    return Expectation("count_greater_than", value=threshold)


def count_equal(expected_count: int) -> Expectation:
    """Expect the row count to equal `expected_count`."""
    return Expectation("count_equal", value=expected_count)


def build_test_metrics(tests: Sequence[Expectation]) -> list[Column]:
    """Build the aggregates the tests need: row_count and a failure count per row-level test."""
    failure_counts = (
        F.count_if(test.violation()).alias(f"failed{index}")
        for index, test in enumerate(tests)
        if test.judges_rows
    )
    return [F.count("*").alias("row_count"), *failure_counts]


def evaluate_tests(
    tests: Sequence[Expectation], metrics: Mapping[str, Count]
) -> list[dict]:
    """Return each test's result, given the values of the `build_test_metrics` aggregates."""
    row_count = metrics["row_count"]
    return [
        test.verdict(row_count, metrics[f"failed{index}"] if test.judges_rows else None)
        for index, test in enumerate(tests)
    ]


def run_expectations(df: DataFrame, tests: Sequence[Expectation]) -> DataFrame:
    """Return one result row per test. All tests run, even if some fail."""
    if not tests:
        raise ValueError("there are no tests to run")
    metrics_df = df.agg(*build_test_metrics(tests))
    results = (
        F.struct(*(F.lit(value).alias(field) for field, value in result.items()))
        for result in evaluate_tests(
            tests, {name: F.col(name) for name in metrics_df.columns}
        )
    )
    return metrics_df.select(F.inline(F.array(*results))).withColumn(
        "failed_rows", F.col("failed_rows").cast("bigint")
    )


def fails_any_test(tests: Sequence[Expectation]) -> Column:
    """Return a boolean column that is true for rows that fail at least one test."""
    return reduce(or_, (test.violation() for test in tests), F.lit(False))


def failed_columns(tests: Sequence[Expectation]) -> Column:
    """Return the comma-separated names of the columns that fail a test in each row."""
    return F.concat_ws(",", *(F.when(test.violation(), test.column) for test in tests))
