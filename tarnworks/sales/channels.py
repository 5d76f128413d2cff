"""Clean each channel's sales and union the channels.

A sale is a distinct row within its channel, using null-safe equality and exact string comparison.
Deduplication is per channel: identical rows in two channels count as two sales.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.functions.dates import period_start
from tarnworks.functions.numbers import sum_or_zero
from tarnworks.operators.schema import (
    normalize_names,
    union_with_label,
    union_conformed,
)
from tarnworks.sources.dated_folders import FOLDER_KEYS
from tarnworks.sources.tables import Tables, read_table

CHANNELS = ("stores", "website", "vendors")

# Placeholder store id for sales not made in a store.
NO_STORE = "0"

# Ingestion metadata. A redelivered row differs from the original only in these columns.
INGESTION_COLUMNS = (
    "landed_at",
    *FOLDER_KEYS,
    "landed_day",
    "raw_uri",
    "ingested_at",
    "run_number",
)


def sale_columns(raw: DataFrame) -> DataFrame:
    """Normalize column names to snake_case and drop ingestion metadata. Duplicates are kept."""
    return normalize_names(raw).drop(*INGESTION_COLUMNS)


def clean(raw: DataFrame) -> DataFrame:
    """Return the deduplicated sales from a channel's raw rows."""
    return sale_columns(raw).distinct()


def with_sale_day(
    sales: DataFrame, time_column: str = "timestamp", granularity: str = "day"
) -> DataFrame:
    """Add the sale_day partition column: the period's start date, or null if the time is null."""
    return sales.withColumn("sale_day", period_start(time_column, granularity))


def unite(stores: DataFrame, website: DataFrame, vendors: DataFrame) -> DataFrame:
    """Union the cleaned channels, filling missing columns with null (`NO_STORE` for store_id)."""
    channels = [channel.drop("sale_day") for channel in (stores, website, vendors)]
    return union_conformed(channels, fill={"store_id": NO_STORE})


def read_raw_sales(
    spark: SparkSession, tables: Tables, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Union raw sales with a channel column, so one shuffle can deduplicate all channels."""
    return union_with_label(
        {name: read_table(spark, tables, f"sales_{name}") for name in channels},
        "channel",
    )


def sale_totals() -> tuple[Column, Column]:
    """Return aggregate expressions for sale_count and amount_cents (sum of non-null amounts)."""
    return F.count("*").alias("sale_count"), sum_or_zero("amount_cents").alias(
        "amount_cents"
    )


def compute_outlet_totals(all_sales: DataFrame) -> DataFrame:
    """Compute sale count, distinct climbers and total amount by store and vendor."""
    sale_count, amount_cents = sale_totals()
    climber_count = F.count_distinct("climber_id").alias("climbers")
    return all_sales.groupBy("store_id", "vendor_id").agg(
        sale_count, climber_count, amount_cents
    )
