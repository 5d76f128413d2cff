"""Daily health metrics for each flow."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.operators.joins import lookup_join
from tarnworks.operators.ordered import with_row_number
from tarnworks.runs.events import ENDS, ERROR, START, TIME_ORDER, parse_events
from tarnworks.session import checkpoint
from tarnworks.sources.tables import Tables, read_table

FLOW_DAY_KEY = ["flow", "run_day"]
PERCENTILES = {"median_seconds": 50, "p95_seconds": 95}


def summarise_finished_runs(events: DataFrame) -> DataFrame:
    """Return flow, run_day, failed and seconds for each finished run.

    Duration is measured from the earliest start to the latest end, and is null if the start is
    missing or after the end. Duplicate and out-of-order events do not affect the result.
    """
    is_start = F.col("type") == START
    runs = (
        parse_events(events, [START, *ENDS], "flow", "run")
        .filter(F.isnotnull("flow") & F.isnotnull("run"))
        .groupBy("workspace_id", "flow", "run")
        .agg(
            F.min(F.when(is_start, F.col("timestamp"))).alias("started_at"),
            F.max(F.when(~is_start, F.struct(*TIME_ORDER, "type"))).alias("end"),
        )
    )
    started_at = F.col("started_at")
    ended_at = F.col("end.timestamp")
    duration_seconds = (ended_at - started_at).cast("decimal(20, 6)").cast("double")
    return runs.filter(F.isnotnull("end")).select(
        "flow",
        ended_at.cast("date").alias("run_day"),
        (F.col("end.type") == ERROR).alias("failed"),
        F.when(started_at <= ended_at, duration_seconds).alias("seconds"),
        "end.event_id",
    )


def flow_run_health(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute runs, failed runs, and median and p95 duration per flow and day across workspaces.

    Percentiles are exact (nearest-rank method), and null if there are no durations. Ranking uses
    range partitioning, so a high-volume flow and day is spread across many tasks.
    """
    runs = checkpoint(summarise_finished_runs(read_table(spark, tables, "run_events")))
    counts = F.count("*").alias("runs"), F.count_if("failed").alias("failed_runs")
    daily_counts = checkpoint(
        runs.groupBy(*FLOW_DAY_KEY).agg(*counts, F.count("seconds").alias("timed"))
    )
    ranked = with_row_number(
        runs.dropna(), FLOW_DAY_KEY, ["seconds", "event_id"], "place"
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("place") * 100 >= F.col("timed") * percent, F.col("seconds"))
        )

    duration_percentiles = (
        lookup_join(ranked, daily_counts, FLOW_DAY_KEY)
        .groupBy(*FLOW_DAY_KEY)
        .agg(
            *(percentile(percent).alias(name) for name, percent in PERCENTILES.items())
        )
    )
    return daily_counts.drop("timed").join(duration_percentiles, FLOW_DAY_KEY, "left")
