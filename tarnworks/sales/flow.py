"""The flow that cleans and unions the sales channels, and jobs that each build one of its tables.

Each job writes its tables to `target`, or to a scratch namespace in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.functions.numbers import sum_or_zero
from tarnworks.lake.feeds import build_sales_sources
from tarnworks.operators.expectations import count_equal, not_null
from tarnworks.operators.schema import union_with_label
from tarnworks.plans.chain import run_chain
from tarnworks.plans.flow import (
    Component,
    FlowRun,
    as_load_namespace,
    build_standalone,
    load_sources,
    run_flow,
)
from tarnworks.runs.events import LOAD_FLOW, SALES_FLOW
from tarnworks.sales.channels import CHANNELS, clean, unite, with_sale_day
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table

DEFAULT_EXPECTED_SALES = 45

SALES_STORES = Component(
    "sales_stores", clean, inputs=("read_sales_stores",), tests=(not_null("timestamp"),)
)
SALES_WEBSITE = Component(
    "sales_website",
    lambda raw_df: with_sale_day(clean(raw_df)),
    inputs=("read_sales_website",),
    tests=(not_null("timestamp"),),
    slice_by=("sale_day",),
)
SALES_VENDORS = Component("sales_vendors", clean, inputs=("read_sales_vendors",))

CHANNEL_TABLES = tuple(f"sales_{channel}" for channel in CHANNELS)
ALL_CHANNELS_TABLE = "sales_all_channels"


def make_all_channels_component(expected_sales: int) -> Component:
    """Create the all-channels component, with a row count test against the accounting figure."""
    return Component(
        ALL_CHANNELS_TABLE, unite, CHANNEL_TABLES, tests=(count_equal(expected_sales),)
    )


def run_sales_transform(
    loaded: Namespace,
    target: Namespace,
    run_id: str | None = None,
    strict: bool = False,
    expected_sales: int = DEFAULT_EXPECTED_SALES,
) -> FlowRun:
    """Build the three cleaned channel tables from the load flow's output, then their union."""
    components = [
        SALES_STORES,
        SALES_WEBSITE,
        SALES_VENDORS,
        make_all_channels_component(expected_sales),
    ]
    return run_flow(components, target, loaded, run_id, strict)


def run_sales_chain(
    lake_root: str,
    loaded: Namespace,
    target: Namespace,
    run_id: str | None = None,
    strict: bool = False,
    expected_sales: int = DEFAULT_EXPECTED_SALES,
) -> None:
    """Load the three sales feeds from the lake, then run the transform if the load succeeds."""
    flows = {
        LOAD_FLOW: lambda run: load_sources(
            build_sales_sources(lake_root), loaded, run, strict
        ),
        SALES_FLOW: lambda run: run_sales_transform(
            loaded, target, run, strict, expected_sales
        ),
    }
    run_chain(flows, LOAD_FLOW, loaded, run_id)


def compute_control_totals(run: FlowRun) -> DataFrame:
    """Return the row count, total amount and build attempt for each table of a finished run."""
    agg_exprs = (
        F.count("*").alias("row_count"),
        sum_or_zero("amount_cents").alias("amount_cents"),
    )
    totals = {
        name: run.target.table(name).agg(*agg_exprs)
        for name in (*CHANNEL_TABLES, ALL_CHANNELS_TABLE)
    }
    attempts_df = run.components().select(
        "component", F.col("attempt").alias("built_in_attempt")
    )
    return attempts_df.join(union_with_label(totals, "component"), "component")


def sales_transform_flow(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Run the sales flow and return each table's row count with its test result, if any."""
    loaded = as_load_namespace(spark, data_dir, CHANNEL_TABLES)
    run = run_sales_transform(
        loaded, target or Namespace.scratch(spark, "sales_transform")
    )
    results_df = run.test_results().select("component", "test", "failed_rows", "passed")
    return run.components().drop("attempt").join(results_df, "component", "left")


def clean_sales_stores(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Write the cleaned store sales to a table and run its data quality tests."""
    return build_standalone(
        SALES_STORES, read_table(spark, tables, "sales_stores"), target=target
    )


def clean_sales_website(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Write the cleaned website sales, partitioned by sale_day, and run the data quality tests."""
    return build_standalone(
        SALES_WEBSITE, read_table(spark, tables, "sales_website"), target=target
    )


def clean_sales_vendors(
    spark: SparkSession, tables: Tables, view: str = "clean_sales_vendors"
) -> DataFrame:
    """Register the cleaned vendor sales as a temp view for downstream steps. Nothing is written."""
    sales_df = clean(read_table(spark, tables, "sales_vendors"))
    sales_df.createOrReplaceTempView(view)
    return sales_df


def sales_all_channels(
    spark: SparkSession,
    tables: Tables,
    target: Namespace | None = None,
    expected_sales: int = DEFAULT_EXPECTED_SALES,
) -> DataFrame:
    """Write the union of all three cleaned channels to a table and run its data quality tests."""
    channel_dfs = (clean(read_table(spark, tables, name)) for name in CHANNEL_TABLES)
    return build_standalone(
        make_all_channels_component(expected_sales), *channel_dfs, target=target
    )
