"""Data quality gates for social posts: quarantine invalid rows or withhold entire deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.lake.feeds import SOCIAL_TESTS, is_tested_social_feed
from tarnworks.operators.expectations import fails_any_test, failed_columns
from tarnworks.operators.joins import lookup_join
from tarnworks.plans.flow import Component, run_flow
from tarnworks.session import checkpoint
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table

GOOD_TABLE = "social_posts_good"
QUARANTINE_TABLE = "social_posts_quarantine"
DELIVERIES_TABLE = "social_posts_deliveries"

# Views of the deliveries that passed and failed validation, respectively.
PUBLISHED_TABLE = "social_posts_published"
HELD_TABLE = "social_posts_held"

DELIVERY_KEY_COLUMNS = ["feed", "landed_day"]
DELIVERY_PARTITION_COLUMNS = ["feed_folder", "landed_day"]


def quarantine_posts(posts: DataFrame, target: Namespace) -> None:
    """Write valid posts to GOOD_TABLE and quarantine the rest with their failed columns."""
    invalid_posts = posts.filter(_fails_social_tests()).withColumn(
        "failed_columns", failed_columns(SOCIAL_TESTS)
    )
    components = [
        Component(GOOD_TABLE, lambda: posts.filter(~_fails_social_tests())),
        Component(QUARANTINE_TABLE, lambda: invalid_posts),
    ]
    run_flow(components, target)


def publish_deliveries(posts: DataFrame, target: Namespace) -> DataFrame:
    """Publish daily feed deliveries whose rows all pass, withhold the rest, and report on both.

    Validation finishes before any write. Each delivery is stored with its status as one partition
    of a single table, so a redelivery overwrites it and it is never both published and held.
    """
    posts = posts.withColumn("landed_day", F.col("landed_at").cast("date"))
    delivery_status = checkpoint(
        posts.groupBy(*DELIVERY_KEY_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(_fails_social_tests()).alias("failed_rows"),
        )
        .withColumn("published", F.col("failed_rows") == 0)
    )
    posts_with_status = lookup_join(
        posts,
        delivery_status.select(*DELIVERY_KEY_COLUMNS, "published"),
        DELIVERY_KEY_COLUMNS,
    )
    # Keep `feed` as a data column, since an empty partition value would be read back as null.
    posts_with_status = posts_with_status.withColumn(
        "feed_folder", F.concat(F.url_encode("feed"), F.lit(".feed"))
    )
    target.replace_slices(
        DELIVERIES_TABLE, posts_with_status, DELIVERY_PARTITION_COLUMNS
    )
    for view, condition in (
        (PUBLISHED_TABLE, "published"),
        (HELD_TABLE, "NOT published"),
    ):
        query = f"SELECT * EXCEPT (published) FROM {{table}} WHERE {condition}"
        target.define_view(view, DELIVERIES_TABLE, query)

    published_counts = (
        target.table(PUBLISHED_TABLE).groupBy(*DELIVERY_KEY_COLUMNS).count()
    )
    published_rows = F.zeroifnull("count").alias("published_rows")
    return delivery_status.join(published_counts, DELIVERY_KEY_COLUMNS, "left").select(
        *delivery_status.columns, published_rows
    )


def social_quarantine(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Split social posts into valid and quarantined rows and return the quarantined rows."""
    target = target or Namespace.scratch(spark, "social_quarantine")
    quarantine_posts(read_table(spark, tables, "social_posts"), target)
    return target.table(QUARANTINE_TABLE).select(
        "feed",
        "id",
        "timestamp",
        "climber_id",
        "message",
        "landed_at",
        "failed_columns",
    )


def gated_daily_publish(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Run `publish_deliveries` on all social post deliveries."""
    posts = read_table(spark, tables, "social_posts")
    return publish_deliveries(
        posts, target or Namespace.scratch(spark, "social_publish")
    )


def _fails_social_tests() -> Column:
    return is_tested_social_feed() & fails_any_test(SOCIAL_TESTS)
