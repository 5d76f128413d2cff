"""Filter a stream of run events, and turn it into requests for downstream runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnworks.runs.events import ENDS, SALES_FLOW
from tarnworks.runs.triggers import RULES, TriggerRule, match_events, get_requested_runs
from tarnworks.sources.incremental import append_new_rows
from tarnworks.sources.namespace import Namespace
from tarnworks.streaming.sinks import append_to_table, cached, for_each_batch

MATCHES_TABLE = "matched_events"
REQUESTS_TABLE = "streamed_flow_requests"


def start_event_filter(
    events_df: DataFrame,
    target: Namespace,
    event_types: Sequence[str] = ENDS,
    path: str = "data.flow",
    expected_value: str = SALES_FLOW,
    interval: str | None = None,
) -> StreamingQuery:
    """Append events of the given types with `expected_value` at the JSON path. Keep duplicates."""
    matched_df = match_events(events_df, event_types, path, expected_value, "run")
    columns = ("event_id", "workspace_id", "timestamp", "type", "run")
    return append_to_table(matched_df.select(*columns), target, MATCHES_TABLE, interval)


def start_downstream_triggers(
    events_df: DataFrame,
    target: Namespace,
    rules: Sequence[TriggerRule] = RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each run request triggered by the rules exactly once, despite late or duplicate events.

    A watermark would drop late events, and state would grow unbounded without one. Instead, each
    micro-batch is deduplicated against the existing requests in its event_day partitions.
    """
    requests_df = get_requested_runs(events_df, rules).select(
        "event_id",
        "workspace_id",
        "timestamp",
        "target_flow",
        F.col("timestamp").cast("date").alias("event_day"),
    )
    target.ensure_table(REQUESTS_TABLE, requests_df.schema, ["event_day"])

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            append_new_rows(target, REQUESTS_TABLE, batch_df, "event_day")

    return for_each_batch(requests_df, write_batch, target, REQUESTS_TABLE, interval)
