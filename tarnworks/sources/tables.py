"""Declared schemas and readers for the input tables."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnworks.sources.storage import join_path

# A directory containing NAME.parquet for each input table, or a mapping of names to DataFrames.
Tables = str | Mapping[str, DataFrame]

_EVENT_FIELDS = "id bigint, timestamp timestamp_ntz"
_SALE_FIELDS = "route_id string, quantity int, amount_cents bigint"
_LANDED_AT_FIELD = "landed_at timestamp_ntz"

SCHEMAS = {
    "films": (
        "id bigint, title string, original_title string, original_language string, "
        "overview string, release_date string, genre_ids string, popularity double"
    ),
    "genres": "id bigint, name string",
    "languages": "alpha2 string, english string",
    "sales_stores": f"{_EVENT_FIELDS}, climber_id string, store_id string, {_SALE_FIELDS}, {_LANDED_AT_FIELD}",
    "sales_website": f"{_EVENT_FIELDS}, climber_id string, {_SALE_FIELDS}, {_LANDED_AT_FIELD}",
    "sales_vendors": f"{_EVENT_FIELDS}, vendor_id string, {_SALE_FIELDS}, {_LANDED_AT_FIELD}",
    "feedback": (
        f"{_EVENT_FIELDS}, feed string, climber_id string, route_id string, rating int, "
        f"remark string, {_LANDED_AT_FIELD}"
    ),
    "social_posts": (
        f"{_EVENT_FIELDS}, feed string, climber_id string, message string, tags array<string>, {_LANDED_AT_FIELD}"
    ),
    "field_readings": (
        f"{_EVENT_FIELDS}, feed string, source_id string, route_id string, "
        "gps struct<lat: double, lon: double, altitude_m: int>, pulse array<int>, "
        f"weather struct<temp_c: double, wind_kmh: double>, {_LANDED_AT_FIELD}"
    ),
    "store_feedback_files": f"file_path string, body string, {_LANDED_AT_FIELD}",
    "lookup_files": "file_path string, body string",
    "run_events": (
        "event_id bigint, timestamp timestamp_ntz, workspace_id bigint, type string, "
        "event string, received_at timestamp_ntz"
    ),
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_linenumber int",
    "part": "p_partkey bigint, p_name string",
}


@cache
def table_schema(name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table: a Parquet file or a directory of Parquet files."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read an input table's declared columns. The explicit schema avoids an inference job."""
    if isinstance(tables, Mapping):
        return tables[name].select(table_schema(name).names)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(str(tables), name))
