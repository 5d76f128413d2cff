"""Data lake layout and source definitions. The lake root has one directory per source:

sales_stores/year=2026/month=1/day=5/*.parquet              a source with a single feed
social_posts/feed=careers/year=2026/month=1/day=5/*.parquet a source with several feeds
store_feedback_files/store_id=007/year=2026/month=01/day=05/*.csv
lookup_files/stores.csv
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnworks.operators.expectations import not_null
from tarnworks.sources.dated_folders import make_dated_feed
from tarnworks.sources.files import WITH_LINEAGE, Source
from tarnworks.sources.storage import join_path
from tarnworks.sources.tables import table_schema

SINGLE_FEED = "all"
SALES_SOURCES = ("sales_stores", "sales_website", "sales_vendors")
FEEDS = {
    **{source: (SINGLE_FEED,) for source in SALES_SOURCES},
    "feedback": ("climbers", "website"),
    "social_posts": ("careers", "friends", "photos", "microblog"),
    "field_readings": (
        "telemetry_climbers",
        "telemetry_guides",
        "weather_routes",
        "weather_sensors",
    ),
}
FEEDS_WITH_LINEAGE = {("feedback", "climbers")}

TESTED_SOCIAL_FEEDS = ("careers", "friends", "microblog")
SOCIAL_TESTS = (not_null("id"), not_null("timestamp"))

LOOKUPS_SOURCE = "lookup_files"
LOOKUP_FILE_NAMES = ("guides.csv", "routes.csv", "stores.csv", "warehouses.csv")
ROUTE_CLOSURES_FILE = "route_closures.csv"

UPLOADS_SOURCE = "store_feedback_files"
UPLOADS_TABLE = "read_feedback_stores"
UPLOAD_PATTERN = "store_id=*/year=*/month=*/day=*/*.csv"
UPLOAD_FIELDS = (
    "id bigint, timestamp timestamp_ntz, climber_id string, rating int, remark string"
)
UPLOAD_SCHEMA = f"{UPLOAD_FIELDS}, store_id string, year int, month int, day int"


def is_tested_social_feed() -> Column:
    """Return whether a social post belongs to a feed that declares data quality tests."""
    return F.col("feed").isin(*TESTED_SOCIAL_FEEDS)


def build_feed_source(lake_root: str, source: str, feed: str = SINGLE_FEED) -> Source:
    """Build the source definition for a Parquet feed, with its schema, column list and tests."""
    schema = table_schema(source)
    root = join_path(lake_root, source)
    if feed == SINGLE_FEED:
        return make_dated_feed(f"read_{source}", root, schema)
    return make_dated_feed(
        f"read_{source}_{feed}",
        join_path(root, f"feed={feed}"),
        StructType([field for field in schema if field.name != "feed"]),
        columns=WITH_LINEAGE if (source, feed) in FEEDS_WITH_LINEAGE else ("*",),
        tests=(
            SOCIAL_TESTS
            if source == "social_posts" and feed in TESTED_SOCIAL_FEEDS
            else ()
        ),
    )


def build_feed_sources(lake_root: str, source: str) -> dict[str, Source]:
    """Build the definitions for all feeds of a source, keyed by feed name."""
    return {feed: build_feed_source(lake_root, source, feed) for feed in FEEDS[source]}


def build_sales_sources(lake_root: str) -> list[Source]:
    """Build the source definitions for the three sales channels."""
    return [build_feed_source(lake_root, source) for source in SALES_SOURCES]


def get_lookup_table_name(file_path: str) -> str:
    """Return the name of the table that a lookup file is loaded into."""
    return "read_" + file_path.rsplit(".", 1)[0]


def build_lake_sources(
    lake_root: str, lookup_root: str | None = None
) -> dict[tuple[str, str], Source]:
    """Build all source definitions for the load flow, keyed by (source, feed).

    Pass `lookup_root` to read the lookup files from a different location.
    """
    lookup_root = lookup_root or join_path(lake_root, LOOKUPS_SOURCE)
    sources = {
        (source, feed): build_feed_source(lake_root, source, feed)
        for source, feeds in FEEDS.items()
        for feed in feeds
    }
    sources[UPLOADS_SOURCE, SINGLE_FEED] = Source(
        UPLOADS_TABLE,
        join_path(lake_root, UPLOADS_SOURCE),
        UPLOAD_PATTERN,
        StructType.fromDDL(UPLOAD_SCHEMA),
        untidy=True,
    )
    for name in (*LOOKUP_FILE_NAMES, ROUTE_CLOSURES_FILE):
        sources[LOOKUPS_SOURCE, name] = Source(
            get_lookup_table_name(name), lookup_root, name, untidy=True
        )
    return sources
