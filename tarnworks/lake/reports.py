"""Reports on the social and field feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.functions.dates import period_start
from tarnworks.operators.ranking import rank_within_groups
from tarnworks.sources.tables import Tables, read_table

TAGS_PER_WEEK = 5

# Maps each telemetry feed to the output column for its distinct source count.
TRACKED_PEOPLE = {"telemetry_climbers": "climbers", "telemetry_guides": "guides"}


def social_top_tags(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the top five trimmed, lowercased tags per feed and week by distinct post count."""
    keys = ["feed", "week_start"]
    post_tags = (
        read_table(spark, tables, "social_posts")
        .filter(F.isnotnull("id") & F.isnotnull("timestamp"))
        .withColumn("week_start", period_start("timestamp", "week"))
        .select(*keys, "id", F.explode("tags").alias("tag"))
        .withColumn("tag", F.lower(F.trim("tag")))
        .filter(F.col("tag") != "")
    )
    counts = post_tags.groupBy(*keys, "tag").agg(F.count_distinct("id").alias("posts"))
    ranked = rank_within_groups(
        counts, keys, [F.desc("posts"), "tag"], "tag_rank", TAGS_PER_WEEK
    )
    return ranked.select(*keys, "tag_rank", "tag", "posts")


def route_day_conditions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return headcounts and altitude, pulse and weather extremes per route and day.

    Readings are pre-aggregated by source; two distinct counts in one step would triple the rows.
    """
    agg_specs = {
        "max_altitude_m": (F.max, F.col("gps.altitude_m")),
        "max_pulse": (F.max, F.array_max("pulse")),
        "min_temp_c": (F.min, _nan_to_null("weather.temp_c")),
        "max_wind_kmh": (F.max, _nan_to_null("weather.wind_kmh")),
    }
    source_stats = (
        read_table(spark, tables, "field_readings")
        .filter(F.isnotnull("route_id") & F.isnotnull("timestamp"))
        .withColumn("reading_day", period_start("timestamp", "day"))
        .groupBy("route_id", "reading_day", "feed", "source_id")
        .agg(
            *(
                agg_func(expr).alias(name)
                for name, (agg_func, expr) in agg_specs.items()
            )
        )
    )
    headcounts = (
        F.count_if((F.col("feed") == feed) & F.isnotnull("source_id")).alias(name)
        for feed, name in TRACKED_PEOPLE.items()
    )
    return source_stats.groupBy("route_id", "reading_day").agg(
        *headcounts,
        *(agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items())
    )


def _nan_to_null(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column))
