"""Apply trigger rules to run events and check whether the requested flows started."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnworks.functions.dates import to_epoch_hour, from_epoch_hour
from tarnworks.functions.json_text import may_contain_string
from tarnworks.operators.graph import trace_roots
from tarnworks.operators.joins import find_hot_keys, salted_join
from tarnworks.runs.events import (
    FILM_FLOW,
    LANGUAGE_MODEL_FLOW,
    LOAD_FLOW,
    METRICS_FLOW,
    SALES_FLOW,
    START,
    SUCCESS,
    TIME_ORDER,
    parse_events,
)
from tarnworks.session import checkpoint
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table

REQUESTS_TABLE = "flow_requests"


@dataclass(frozen=True)
class TriggerRule:
    """Triggers `targets` when an event of one of `types` has the JSON string `equals` at `path`."""

    types: tuple[str, ...]
    path: str
    equals: str
    targets: tuple[str, ...]


RULES = (
    TriggerRule((SUCCESS,), "data.flow", LOAD_FLOW, (FILM_FLOW, SALES_FLOW)),
    TriggerRule(
        (SUCCESS,), "data.flow", FILM_FLOW, (METRICS_FLOW, LANGUAGE_MODEL_FLOW)
    ),
)


def match_events(
    events: DataFrame, types: Sequence[str], path: str, value: str, *fields: str
) -> DataFrame:
    """Return events of the given types whose payload has exactly the string `value` at `path`."""
    candidates = events.filter(may_contain_string("event", [value]))
    parsed = parse_events(candidates, types, *fields, paths={"_condition": path})
    return parsed.filter(F.col("_condition") == value).drop("_condition")


def get_requested_runs(
    events: DataFrame, rules: Sequence[TriggerRule] = RULES
) -> DataFrame:
    """Return one row per delivered event and requested flow, in a single pass over the events.

    Duplicate events are kept, since batch and streaming jobs deduplicate differently.
    """
    columns = {
        path: f"_path{n}"
        for n, path in enumerate(sorted({rule.path for rule in rules}))
    }
    types = sorted({event_type for rule in rules for event_type in rule.types})
    candidates = events.filter(
        may_contain_string("event", [rule.equals for rule in rules])
    )
    paths = {column: path for path, column in columns.items()}
    parsed = parse_events(candidates, types, "flow", "run", paths=paths)
    targets_per_rule = [
        F.when(
            F.col("type").isin(*rule.types)
            & (F.col(columns[rule.path]) == rule.equals),
            F.lit(list(rule.targets)),
        ).otherwise(F.array())
        for rule in rules
    ]
    return parsed.select(
        "event_id",
        "workspace_id",
        "timestamp",
        F.col("flow").alias("source_flow"),
        "run",
        F.explode(F.array_distinct(F.concat(*targets_per_rule))).alias("target_flow"),
    )


def downstream_triggers(
    spark: SparkSession,
    tables: Tables,
    target: Namespace | None = None,
    rules: Sequence[TriggerRule] = RULES,
) -> DataFrame:
    """Apply the trigger rules to the events and store the deduplicated flow run requests."""
    target = target or Namespace.scratch(spark, "downstream_triggers")
    requests = get_requested_runs(read_table(spark, tables, "run_events"), rules)
    target.replace(REQUESTS_TABLE, requests.drop("run").distinct())
    return target.table(REQUESTS_TABLE)


def unanswered_triggers(
    spark: SparkSession, tables: Tables, rules: Sequence[TriggerRule] = RULES
) -> DataFrame:
    """Return requests with no start event for their workspace, triggering run and target flow."""
    events = read_table(spark, tables, "run_events")
    keys = ["workspace_id", "run", "target_flow"]
    requests = get_requested_runs(events, rules).drop("source_flow").distinct()
    starts = parse_events(events, [START], "flow", "triggered_by")
    started_keys = (
        starts.select("workspace_id", "triggered_by", "flow")
        .toDF(*keys)
        .dropna()
        .distinct()
    )
    requests = checkpoint(requests)
    unmatched = salted_join(
        requests, started_keys, keys, find_hot_keys(requests, keys), "left_anti"
    )
    return unmatched.select(
        "event_id", "workspace_id", "timestamp", "run", "target_flow"
    )


def run_trigger_chains(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each started run with the root run of its chain of triggers and retries."""
    events = read_table(spark, tables, "run_events")
    runs = (
        parse_events(events, [START], "flow", "run", "triggered_by")
        .filter(F.isnotnull("run"))
        .groupBy("workspace_id", "run")
        .agg(F.min(F.struct(*TIME_ORDER, "flow", "triggered_by")).alias("first"))
        .select("workspace_id", "run", "first.flow", "first.triggered_by")
    )
    runs_with_roots = trace_roots(runs, ["workspace_id"], "run", "triggered_by")
    return runs_with_roots.select(
        "workspace_id",
        "run",
        "flow",
        F.col("root").alias("root_run"),
        F.col("depth").cast("int"),
    )


def missed_hourly_runs(
    spark: SparkSession, tables: Tables, flow: str = LOAD_FLOW
) -> DataFrame:
    """Find gaps of missed hours between consecutive starts of an hourly flow.

    Starts are deduplicated by hour first, so a workspace's window has at most one row per hour.
    """
    starts = match_events(
        read_table(spark, tables, "run_events"), [START], "data.flow", flow
    )
    start_hours = starts.select(
        "workspace_id", to_epoch_hour("timestamp").alias("hour")
    ).distinct()
    next_start_hour = F.lead("hour").over(
        Window.partitionBy("workspace_id").orderBy("hour")
    )
    return start_hours.select(
        "workspace_id",
        from_epoch_hour(F.col("hour") + 1).alias("first_missed_hour"),
        (next_start_hour - F.col("hour") - 1).alias("missed_hours"),
    ).filter(F.col("missed_hours") > 0)
