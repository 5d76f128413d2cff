"""Reports on the cleaned sales: periods, stores, routes, closures and customers."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnworks.functions.dates import period_start
from tarnworks.functions.lists import collect_sorted_list
from tarnworks.functions.numbers import sum_or_zero
from tarnworks.lake.lookups import parse_route_closures
from tarnworks.operators.aggregates import previous_period_value, with_share
from tarnworks.operators.id_lists import collect_ids_and_names
from tarnworks.operators.ordered import with_row_number
from tarnworks.operators.ranking import rank_within_groups
from tarnworks.operators.schema import union_conformed
from tarnworks.operators.sketches import distinct_sketch, estimate_distinct_by_period
from tarnworks.sales.channels import (
    NO_STORE,
    clean,
    read_raw_sales,
    sale_columns,
    sale_totals,
    with_sale_day,
)
from tarnworks.sources.csv_files import parse_records
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table

REPORT_GRAINS = ("day", "week", "month")
ROUTES_PER_STORE = 3
LATEST_ROUTES = 10

# The grouping key is nearly unique per sale, so this bounds the memory of each aggregation task.
SALES_PER_TASK = 500_000

STORE_LIST_SCHEMA = (
    "store_id string, store_name string, sales_area string, opened_on string"
)
DAILY_REACH_TABLE = "daily_climber_sketches"


def sales_period_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return sale count, amount, distinct climbers and growth per channel by day, week and month."""
    daily_df = _compute_daily_totals(
        read_raw_sales(spark, tables).filter(F.isnotnull("timestamp"))
    )
    period_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("sale_day", grain).alias("period_start"),
            F.col(f"new_in_{grain}").alias("new_climbers"),
        )
        for grain in REPORT_GRAINS
    ]
    sum_exprs = (F.sum(name).alias(name) for name in ("sale_count", "amount_cents"))
    totals_df = (
        daily_df.select("*", F.inline(F.array(*period_structs)))
        .groupBy("channel", "grain", "period_start")
        .agg(*sum_exprs, sum_or_zero("new_climbers").alias("climbers"))
    )

    def previous_period_start(start: Column) -> Column:
        prev_day = F.date_sub(start, 1)
        return F.coalesce(
            *(
                F.when(F.col("grain") == g, period_start(prev_day, g))
                for g in REPORT_GRAINS
            )
        )

    prev_count = previous_period_value(
        "sale_count", "period_start", previous_period_start, ["channel", "grain"]
    )
    return totals_df.withColumn("growth", F.col("sale_count") / prev_count)


def _compute_daily_totals(raw_df: DataFrame) -> DataFrame:
    """Aggregate cleaned sales by channel and sale_day, with `new_in_<grain>` climber counts.

    A climber is new only on their first day in a period, so unlike distinct counts these are
    additive. The partition count scales with the row count. Each task cleans and pre-aggregates
    one evenly sized hash partition, which reduces the shared 'guest' account, a skewed key, to
    one row per partition and day.
    """
    parallelism = raw_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(raw_df.count() / SALES_PER_TASK), parallelism)
    df = sale_columns(raw_df)
    df = df.withColumn(
        "part", F.pmod(F.xxhash64(*df.columns), F.lit(num_partitions)).cast("int")
    )
    partial_totals_df = (
        with_sale_day(clean(df.repartitionById(num_partitions, "part")))
        .groupBy("part", "channel", "climber_id", "sale_day")
        .agg(*sale_totals())
        .repartition(num_partitions, "channel", "climber_id")
    )

    def count_new_climbers(grain: str) -> Column:
        is_first = F.isnull("last_day") | (
            F.col("last_day") < period_start("sale_day", grain)
        )
        return F.count_if(F.isnotnull("climber_id") & is_first).alias(f"new_in_{grain}")

    climber_window = Window.partitionBy("channel", "climber_id").orderBy("sale_day")
    sum_exprs = (F.sum(name).alias(name) for name in ("sale_count", "amount_cents"))
    return (
        partial_totals_df.withColumn("last_day", F.lag("sale_day").over(climber_window))
        .groupBy("channel", "sale_day")
        .agg(*sum_exprs, *map(count_new_climbers, REPORT_GRAINS))
    )


def store_sales_ranking(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank stores by sales amount, with each store's lookup name and share of the total."""
    sales_df = clean(
        read_table(spark, tables, "sales_stores").filter(F.isnotnull("store_id"))
    )
    totals_df = sales_df.groupBy("store_id").agg(*sale_totals())
    ranked_df = with_row_number(
        totals_df, [], [F.desc("amount_cents"), "store_id"], "store_rank"
    )

    lookup_files_df = read_table(spark, tables, "lookup_files")
    store_names_df = (
        parse_records(
            lookup_files_df, "stores.csv", StructType.fromDDL(STORE_LIST_SCHEMA)
        )
        .groupBy("store_id")
        .agg(F.min("store_name").alias("store_name"))
    )
    return (
        with_share(ranked_df, "amount_cents", "share")
        .join(store_names_df, "store_id", "left")
        .withColumn("store_rank", F.col("store_rank").cast("int"))
        .select(
            "store_id",
            "store_name",
            "sale_count",
            "amount_cents",
            "share",
            "store_rank",
        )
    )


def top_routes_by_store(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the top three routes by distinct buyers for each store and month."""
    buyer_counts_df = (
        read_table(spark, tables, "sales_stores")
        .dropna(subset=["store_id", "route_id", "climber_id", "timestamp"])
        .groupBy(
            "store_id",
            period_start("timestamp", "month").alias("sale_month"),
            "route_id",
        )
        .agg(F.count_distinct("climber_id").alias("climbers"))
    )
    group_keys = ["store_id", "sale_month"]
    order_by = [F.desc("climbers"), "route_id"]
    ranked_df = rank_within_groups(
        buyer_counts_df, group_keys, order_by, "route_rank", ROUTES_PER_STORE
    )
    return ranked_df.select(*group_keys, "route_rank", "route_id", "climbers")


def sales_during_closures(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return sale count and amount per channel and route for days when the route was closed.

    The semi-join counts each sale once even if closures overlap. When the closures table is
    small, Spark pushes the join below the cleaning step. Otherwise it joins daily totals to one
    closure per route and start date, so the number of days bounds both sides for a skewed route.
    """
    closures_df = (
        parse_route_closures(read_table(spark, tables, "lookup_files"))
        .groupBy("route_id", "start_date")
        .agg(F.max("end_date").alias("end_date"))
    )
    raw_df = read_raw_sales(spark, tables).dropna(subset=["route_id", "timestamp"])
    daily_df = (
        with_sale_day(clean(raw_df))
        .groupBy("channel", "route_id", "sale_day")
        .agg(*sale_totals())
    )
    is_closed = (daily_df.route_id == closures_df.route_id) & daily_df.sale_day.between(
        closures_df.start_date, closures_df.end_date
    )
    return (
        daily_df.join(closures_df, is_closed, "left_semi")
        .groupBy("channel", "route_id")
        .agg(*(F.sum(name).alias(name) for name in ("sale_count", "amount_cents")))
    )


def climber_route_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each customer's totals and ten latest routes across store and website sales.

    The latest sales are selected within each partition before the shuffle, so the shared 'guest'
    account, a skewed key, costs no more than any other customer.
    """
    raw_df = read_raw_sales(spark, tables, ("stores", "website"))
    sales_df = clean(
        raw_df.filter(F.isnotnull("climber_id") & F.isnotnull("timestamp"))
    )
    last_sale_at = F.max("timestamp").alias("last_sale_at")
    totals_df = sales_df.groupBy("climber_id").agg(*sale_totals(), last_sale_at)
    newest_first = [F.desc("timestamp"), F.asc_nulls_last("route_id")]
    latest_routes_df = (
        rank_within_groups(
            sales_df, ["climber_id"], newest_first, "place", LATEST_ROUTES
        )
        .groupBy("climber_id")
        .agg(collect_sorted_list("route_id", ["place"]).alias("latest_routes"))
    )
    # Sort-merge join: both sides scale with the climber count and are already partitioned by climber_id.
    return totals_df.join(latest_routes_df.hint("merge"), "climber_id")


def sketch_daily_climbers(stores_df: DataFrame, website_df: DataFrame) -> DataFrame:
    """Build a distinct-count sketch of climbers per store and sale_day. No deduplication is needed."""
    sales_df = union_conformed([stores_df, website_df], fill={"store_id": NO_STORE})
    return (
        with_sale_day(sales_df.dropna(subset=["store_id", "climber_id", "timestamp"]))
        .groupBy("store_id", "sale_day")
        .agg(distinct_sketch("climber_id").alias("climbers"))
    )


def estimate_reach_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct climbers per store, by month and overall, using only the daily sketches."""
    month = F.format_string("%04d-%02d", F.year("sale_day"), F.month("sale_day"))
    return estimate_distinct_by_period(
        sketches_df, "store_id", month, "climbers", "climber_estimate"
    )


def approx_climber_reach(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Write daily customer sketches per store and use them to estimate reach over longer periods."""
    target = target or Namespace.scratch(spark, "climber_reach")
    stores_df = read_table(spark, tables, "sales_stores")
    website_df = read_table(spark, tables, "sales_website")
    target.replace(DAILY_REACH_TABLE, sketch_daily_climbers(stores_df, website_df))
    return estimate_reach_from_sketches(target.table(DAILY_REACH_TABLE))


def map_ids_large_lookup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each order's part ids and names in line order. The part lookup can be any size."""
    line_items_df = read_table(spark, tables, "lineitem").withColumnRenamed(
        "l_partkey", "id"
    )
    parts_df = read_table(spark, tables, "part").toDF("id", "name")
    order_parts_df = collect_ids_and_names(
        line_items_df, "l_orderkey", ["l_linenumber"], parts_df
    )
    return order_parts_df.toDF("order_key", "part_ids", "part_names")
