"""Data lake ingestion audits: duplicates, late-arriving rows and inconsistent column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnworks.functions.names import snake_case_column
from tarnworks.functions.numbers import sum_or_zero
from tarnworks.lake.feeds import FEEDS, LOOKUPS_SOURCE, SALES_SOURCES, UPLOADS_SOURCE
from tarnworks.operators.constants import constant_table
from tarnworks.operators.schema import union_with_label, union_conformed
from tarnworks.sources.csv_files import parse_header_fields
from tarnworks.sources.tables import Tables, read_table


def reconcile_duplicates(
    feeds: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Break down each feed's raw row count into clean rows, exact duplicates and resent duplicates.

    Returns one row per feed. A resent duplicate differs from its original only in landed_at.
    conflicting_ids counts the ids shared by multiple clean rows. Each feed is scanned once, and
    duplicates are partially aggregated before the shuffle.
    """
    raw_df = union_with_label(feeds, label_column)
    # A row arrives in at most a few distinct hours, so the collected set stays small.
    arrival_count = F.size(F.collect_set("landed_at")).alias("landings")
    counts_by_id_df = (
        raw_df.groupBy(*raw_df.drop("landed_at").columns)
        .agg(F.count("*").alias("copies"), arrival_count)
        .groupBy(label_column, "id")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(F.col("copies") - F.col("landings")).alias("exact_copies"),
            F.sum(F.col("landings") - 1).alias("resent_copies"),
            (F.count("id") > 1).cast("bigint").alias("conflicting_ids"),
        )
    )
    feed_names_df = constant_table(
        raw_df.sparkSession, [(name,) for name in feeds], f"{label_column} string"
    )
    metric_columns = ("exact_copies", "resent_copies", "conflicting_ids")
    totals_df = (
        union_conformed([feed_names_df, counts_by_id_df])
        .groupBy(label_column)
        .agg(*(sum_or_zero(name).alias(name) for name in ("raw_rows", *metric_columns)))
    )
    clean_rows = F.col("raw_rows") - F.col("exact_copies") - F.col("resent_copies")
    return totals_df.select(
        label_column, "raw_rows", clean_rows.alias("clean_rows"), *metric_columns
    )


def sales_repeat_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count rows removed by deduplication and remaining id conflicts for each sales channel."""
    feeds = {
        name.removeprefix("sales_"): read_table(spark, tables, name)
        for name in SALES_SOURCES
    }
    return reconcile_duplicates(feeds, "channel")


def late_arrival_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count rows by arrival lag in days, showing how far back daily partitions get rewritten."""
    date_columns = [
        F.col("timestamp").cast("date").alias("event_day"),
        F.col("landed_at").cast("date"),
    ]
    feeds = {
        name: read_table(spark, tables, name).select(*date_columns) for name in FEEDS
    }
    return (
        union_with_label(feeds, "source")
        .groupBy("source", F.datediff("landed_at", "event_day").alias("days_late"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_day").alias("event_days"),
        )
    )


def normalize_column_names(spark: SparkSession, tables: Tables) -> DataFrame:
    """Convert each distinct CSV header's fields to snake_case and ALL_CAPS, flagging collisions.

    `operators.schema.normalize_names` applies the same renaming to any table.
    """
    files_df = union_conformed(
        [read_table(spark, tables, name) for name in (LOOKUPS_SOURCE, UPLOADS_SOURCE)]
    )
    name_count = F.count("*").over(Window.partitionBy("header", "snake_name"))
    return (
        parse_header_fields(files_df.filter(F.col("file_path").endswith(".csv")))
        .drop("file_path")
        .distinct()
        .withColumn("snake_name", snake_case_column("raw_name"))
        .withColumns({"caps_name": F.upper("snake_name"), "collides": name_count > 1})
    )
