"""Detect status transitions between runs and group consecutive failures into incidents.

The data may be heavily skewed by workspace, so no step processes a whole workspace in one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.operators.ordered import with_max_before, with_min_before
from tarnworks.runs.events import (
    ENDS,
    SALES_FLOW,
    TIME_ORDER,
    parse_events,
    succeeded,
    transition,
)
from tarnworks.runs.triggers import match_events
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table

NOTIFICATIONS_TABLE = "run_notifications"


def get_run_end_events(events: DataFrame, flow: str, *fields: str) -> DataFrame:
    """Return the flow's end events with run, link and the given fields. Duplicates are kept."""
    end_events = match_events(events, ENDS, "data.flow", flow, "run", *fields)
    link = F.concat(F.lit(f"/flows/{flow}/"), "run")
    return end_events.drop("received_at").withColumn("link", link)


def with_transitions(end_events: DataFrame) -> DataFrame:
    """Deduplicate end events and add the transition from the previous one in the same workspace."""
    outcome = F.struct(*TIME_ORDER, succeeded().alias("ok"))
    with_previous = with_max_before(
        end_events.distinct(), ["workspace_id"], TIME_ORDER, outcome, "before"
    )
    classified = with_previous.withColumn(
        "transition", transition(succeeded(), F.col("before.ok"))
    )
    return classified.drop("before")


def run_status_notifications(
    spark: SparkSession,
    tables: Tables,
    target: Namespace | None = None,
    flow: str = SALES_FLOW,
) -> DataFrame:
    """Store each finished run's status transition: smooth, broke, still_failing or fixed."""
    target = target or Namespace.scratch(spark, "run_notifications")
    classified = with_transitions(
        get_run_end_events(read_table(spark, tables, "run_events"), flow)
    )
    columns = ("event_id", "workspace_id", "timestamp", "run", "transition", "link")
    target.replace(NOTIFICATIONS_TABLE, classified.select(*columns))
    return target.table(NOTIFICATIONS_TABLE)


def flow_incidents(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group consecutive failed runs into incidents, with who broke the flow and who fixed it.

    Failures are grouped by the next successful run. Those without one form an open incident.
    """
    keys = ["workspace_id", "flow"]
    end_events = (
        parse_events(read_table(spark, tables, "run_events"), ENDS, "flow", "author")
        .filter(F.isnotnull("flow"))
        .select(*keys, *TIME_ORDER, "author", succeeded().alias("ok"))
        .distinct()
    )
    event = F.struct(*TIME_ORDER, "author")
    newest_first = [F.desc(column) for column in TIME_ORDER]
    return (
        with_min_before(
            end_events, keys, newest_first, F.when(F.col("ok"), event), "fix"
        )
        .filter(~F.col("ok"))
        .groupBy(*keys, "fix")
        .agg(F.min(event).alias("first"), F.count("*").alias("failures"))
        .select(
            *keys,
            F.col("first.event_id").alias("first_event_id"),
            F.col("first.timestamp").alias("broke_at"),
            F.col("first.author").alias("broken_by"),
            "failures",
            F.col("fix.timestamp").alias("fixed_at"),
            F.col("fix.author").alias("fixed_by"),
        )
    )
