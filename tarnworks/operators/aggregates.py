"""Counts per calendar period and reporting helpers for gap filling, growth and share of total."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.functions.columns import ColumnOrName
from tarnworks.functions.dates import decade_of
from tarnworks.functions.numbers import sum_or_zero

CALENDAR_PARTS = {"year": F.year, "decade": decade_of, "month": F.month}


def count_by_period(
    df: DataFrame, date_col: str, parts: Sequence[str] = tuple(CALENDAR_PARTS)
) -> DataFrame:
    """Count rows with a non-null date per year, decade and month of year, in one scan and shuffle.

    Returns period, count and type, where type names the calendar part.
    """
    periods = [
        F.struct(
            F.lit(part).alias("type"), CALENDAR_PARTS[part](date_col).alias("period")
        )
        for part in parts
    ]
    return (
        df.select(F.inline(F.array(*periods)))
        .filter(F.col("period").isNotNull())
        .groupBy("type", "period")
        .count()
        .select("period", "count", "type")
    )


def fill_missing_periods(
    counts: DataFrame, period_col: str, count_col: str, start: int, end: int
) -> DataFrame:
    """Return one row per integer period in [start, end], filling missing counts with 0."""
    zeros = counts.sparkSession.range(start, end + 1, numPartitions=1).select(
        F.col("id").cast("int").alias(period_col),
        F.lit(0).cast("bigint").alias(count_col),
    )
    counts_in_range = counts.select(period_col, count_col).filter(
        F.col(period_col).between(start, end)
    )
    return (
        counts_in_range.unionByName(zeros)
        .groupBy(period_col)
        .agg(F.sum(count_col).alias(count_col))
    )


def sum_in_ranges(
    counts: DataFrame,
    period_col: str,
    count_col: str,
    ranges: DataFrame,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Add a column with the sum of the counts within each inclusive range of integer periods.

    Ranges are exploded into their periods, which turns the range join into an equi-join.
    """
    periods = F.when(F.col(start_col) <= F.col(end_col), F.sequence(start_col, end_col))
    return (
        ranges.withColumn(period_col, F.explode_outer(periods))
        .join(counts.select(period_col, count_col), period_col, "left")
        .groupBy(*ranges.columns)
        .agg(sum_or_zero(count_col).alias(count_col))
    )


def previous_period_value(
    value_col: str,
    period_col: str,
    get_previous_period: Callable[[Column], Column],
    keys: Sequence[str] = (),
) -> Column:
    """Return the value of the immediately preceding period, given one row per key and period.

    The result is null if that period has no row, even if an earlier one does.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    is_consecutive = F.lag(period_col).over(window) == get_previous_period(
        F.col(period_col)
    )
    return F.when(is_consecutive, F.lag(value_col).over(window))


def peak_period(period_col: ColumnOrName, count_col: ColumnOrName) -> Column:
    """Aggregate to the numeric period with the highest non-null count, the earliest on ties."""
    return F.max_by(
        period_col,
        F.when(F.isnotnull(count_col), F.struct(count_col, F.negative(period_col))),
    )


def grand_total(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery that can be used in any DataFrame.

    This avoids an unpartitioned window, which would shuffle every row to a single partition.
    """
    return df.agg(agg_expr).scalar()


def with_share(
    df: DataFrame, value_col: str, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of its group's total for integer `value_col`; null if the total is 0."""
    total = F.sum(F.col(value_col).cast("decimal(38, 0)")).cast("double")
    if not keys:
        return df.withColumn(
            output_col, F.try_divide(value_col, grand_total(df, total))
        )
    keyed_df = df.withColumn("_group", F.struct(*keys))
    totals = keyed_df.groupBy("_group").agg(total.alias("_total"))
    share = F.try_divide(value_col, "_total").alias(output_col)
    return keyed_df.join(totals, "_group").select(*df.columns, share)
