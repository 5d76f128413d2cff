"""Update the cleaned sales tables incrementally as batches land, without a full rebuild."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.functions.dates import period_start
from tarnworks.functions.numbers import sum_or_zero
from tarnworks.operators.schema import union_with_label
from tarnworks.plans.flow import build_standalone, new_run_id
from tarnworks.sales.channels import sale_columns, with_sale_day
from tarnworks.sales.flow import SALES_WEBSITE
from tarnworks.session import checkpoint
from tarnworks.sources.incremental import append_new_rows, rewrite_affected_partitions
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table

MERGED_STORE_SALES = "sales_stores_merged"
MERGE_LOG_SCHEMA = (
    "batch_month date, batch_rows bigint, inserted_rows bigint, table_rows bigint"
)
DEFAULT_REFRESH_DAY = date(2026, 1, 20)


def refresh_website_days(incoming_df: DataFrame, target: Namespace) -> None:
    """Rewrite the daily partitions of the cleaned website sales affected by incoming raw rows."""
    sales_df = with_sale_day(sale_columns(incoming_df))
    rewrite_affected_partitions(target, SALES_WEBSITE.name, sales_df, "sale_day")


def merge_store_sales(batch_df: DataFrame, target: Namespace) -> int:
    """Insert the sales from a raw batch that are not yet in the table, and return their count."""
    return append_new_rows(
        target, MERGED_STORE_SALES, with_sale_day(sale_columns(batch_df)), "sale_day"
    )


def website_day_refresh(
    spark: SparkSession,
    tables: Tables,
    target: Namespace | None = None,
    refresh_from: date = DEFAULT_REFRESH_DAY,
) -> DataFrame:
    """Build website sales from rows that landed before `refresh_from`, then refresh with the rest.

    Returns each partition's row count before and after the refresh, and whether it was rewritten.
    """
    target = target or Namespace.scratch(spark, "website_day_refresh")
    raw_df = read_table(spark, tables, "sales_website")
    is_incoming = F.col("landed_at") >= F.lit(refresh_from).cast("timestamp_ntz")

    def count_by_day(sales_df: DataFrame) -> DataFrame:
        return sales_df.groupBy("sale_day").count()

    before_df = checkpoint(
        count_by_day(
            build_standalone(SALES_WEBSITE, raw_df.filter(~is_incoming), target=target)
        )
    )
    refresh_website_days(raw_df.filter(is_incoming), target)
    counts_by_phase = {
        "before": before_df,
        "arrived": count_by_day(with_sale_day(raw_df.filter(is_incoming))),
        "after": count_by_day(target.table(SALES_WEBSITE.name)),
    }
    count_exprs = {
        name: sum_or_zero(F.when(F.col("moment") == name, F.col("count")))
        for name in counts_by_phase
    }
    return (
        union_with_label(counts_by_phase, "moment")
        .groupBy("sale_day")
        .agg(
            count_exprs["before"].alias("rows_before"),
            count_exprs["after"].alias("rows_after"),
            (count_exprs["arrived"] > 0).alias("rewritten"),
        )
    )


def sales_incremental_merge(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Merge store sales in monthly batches by landed_at, and log the row counts for each batch."""
    target = target or Namespace.scratch(spark, "sales_incremental_merge")
    merge_log = target.journal("sales_merges", MERGE_LOG_SCHEMA)
    run_id = new_run_id()
    raw_df = read_table(spark, tables, "sales_stores")
    rows_per_month = (
        raw_df.groupBy(period_start("landed_at", "month")).count().collect()
    )
    is_initial_load = not target.has_table(MERGED_STORE_SALES)
    table_rows = 0 if is_initial_load else target.table(MERGED_STORE_SALES).count()
    for month, batch_rows in sorted(rows_per_month):
        start, end = (
            F.add_months(F.lit(str(month)), n).cast("timestamp_ntz") for n in (0, 1)
        )
        batch_df = raw_df.filter(
            (F.col("landed_at") >= start) & (F.col("landed_at") < end)
        )
        inserted_rows = merge_store_sales(batch_df, target)
        table_rows += inserted_rows
        record = {
            "batch_month": month,
            "batch_rows": batch_rows,
            "inserted_rows": inserted_rows,
            "table_rows": table_rows,
        }
        merge_log.add(f"{run_id}/{month}", [record])
    return merge_log.read(merge_log.keys(f"{run_id}/*"))
