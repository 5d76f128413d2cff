"""Load the lake's feeds into raw tables, keeping all rows regardless of data quality results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.numbers import sum_or_zero
from tarnworks.lake.feeds import SINGLE_FEED, build_feed_source, build_feed_sources
from tarnworks.operators.constants import constant_table
from tarnworks.operators.schema import union_with_label
from tarnworks.plans.flow import load_sources
from tarnworks.sources.dated_folders import with_landed_day
from tarnworks.sources.files import Source
from tarnworks.sources.namespace import Namespace


def load_lake(
    sources: Mapping[tuple[str, str], Source],
    target: Namespace,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load each source (see `feeds.build_lake_sources`) and return row counts by source and feed.

    Each source gets its own table. Reusing an interrupted run's ID resumes the unfinished sources.
    """
    run = load_sources(sources.values(), target, run_id, strict)
    source_lookup = constant_table(
        target.spark,
        [(*source_key, source.table) for source_key, source in sources.items()],
        "source string, feed string, component string",
    )
    return source_lookup.join(run.components(), "component").select(
        "source", "feed", "row_count"
    )


def load_feed(
    lake_root: str, target: Namespace, source: str, feed: str = SINGLE_FEED
) -> DataFrame:
    """Load one Parquet feed and return its table, with the folder partition keys as columns."""
    feed_source = build_feed_source(lake_root, source, feed)
    load_sources([feed_source], target)
    return target.table(feed_source.table)


def load_social_posts(lake_root: str, target: Namespace) -> DataFrame:
    """Load each social feed and return its row count, null counts and test result, if any."""
    feeds = build_feed_sources(lake_root, "social_posts")
    run = load_sources(feeds.values(), target)
    test_results = (
        run.test_results()
        .groupBy("component")
        .agg(F.bool_and("passed").alias("passed"))
    )
    counts = {
        feed: target.table(source.table).agg(
            F.lit(source.table).alias("component"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("id")).alias("null_ids"),
            F.count_if(F.isnull("timestamp")).alias("null_timestamps"),
        )
        for feed, source in feeds.items()
    }
    return (
        union_with_label(counts, "feed")
        .join(test_results, "component", "left")
        .drop("component")
    )


def load_readings(lake_root: str, target: Namespace) -> DataFrame:
    """Load the telemetry and weather feeds and return control totals per feed and landed day.

    The totals cover nested columns to verify that the load preserved them.
    """
    feeds = build_feed_sources(lake_root, "field_readings")
    load_sources(feeds.values(), target)
    readings = union_with_label(
        {feed: target.table(source.table) for feed, source in feeds.items()}, "feed"
    )
    return (
        with_landed_day(readings)
        .groupBy("feed", "landed_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count("gps").alias("gps_rows"),
            F.count("weather").alias("weather_rows"),
            F.count("pulse").alias("pulse_rows"),
            F.count("gps.altitude_m").alias("altitude_rows"),
            sum_or_zero(F.array_size("pulse")).alias("pulse_values"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
