"""Parquet feeds partitioned by landing date into year=/month=/day= folders."""

from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tarnworks.operators.expectations import Expectation
from tarnworks.operators.schema import ColumnSpec
from tarnworks.sources.files import Source, read_source

FOLDER_KEYS = ("year", "month", "day")
DATED_PATTERN = "year=*/month=*/day=*/*.parquet"


def make_dated_feed(
    table: str,
    root: str,
    schema: StructType,
    columns: tuple[ColumnSpec | str, ...] = ("*",),
    tests: tuple[Expectation, ...] = (),
) -> Source:
    """Create a feed under `root`, with the partition keys appended to its schema as int columns."""
    partition_fields = [StructField(key, IntegerType()) for key in FOLDER_KEYS]
    full_schema = StructType([*schema, *partition_fields])
    return Source(
        table, root, DATED_PATTERN, full_schema, "parquet", columns=columns, tests=tests
    )


def with_landed_day(df: DataFrame) -> DataFrame:
    """Replace the partition columns with landed_day, which is null if they form an invalid date."""
    midnight = F.try_make_timestamp_ntz(*FOLDER_KEYS, F.lit(0), F.lit(0), F.lit(0))
    return df.withColumn("landed_day", midnight.cast("date")).drop(*FOLDER_KEYS)


def read_days(
    spark: SparkSession, feed: Source, start_date: date, end_date: date
) -> DataFrame:
    """Read the feed's partitions from `start_date` to `end_date` inclusive, adding landed_day.

    Only those partition folders are listed, with or without zero padding, so the cost does not
    grow with the lake's history. Missing partitions are ignored.
    """
    if start_date > end_date:
        raise ValueError(
            f"the first day {start_date} lies after the last day {end_date}"
        )
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    patterns = [
        f"year={year}/month={_numbers_to_glob([month])}/day={_numbers_to_glob([day.day for day in group])}"
        for (year, month), group in groupby(days, lambda day: (day.year, day.month))
    ]
    return with_landed_day(read_source(spark, feed, patterns))


def _numbers_to_glob(numbers: list[int]) -> str:
    variants = sorted({variant for n in numbers for variant in (f"{n}", f"{n:02}")})
    return "{" + ",".join(variants) + "}"
