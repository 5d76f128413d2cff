"""Track each flow's status over a stream and classify finished runs as they arrive.

An event is late if one with a later timestamp arrived before it. Otherwise it is compared with
the flow's status: the event with the latest timestamp so far. Both are derived from a single
running maximum, which is distributed across tasks even when the flow key is skewed; a grouped
state function would send all of a flow's events to one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnworks.operators.joins import lookup_join
from tarnworks.operators.ordered import with_max_before
from tarnworks.operators.schema import union_with_label
from tarnworks.runs.events import ENDS, parse_events, succeeded, transition
from tarnworks.sources.appends import AppendLog
from tarnworks.sources.incremental import (
    append_and_compact,
    compute_batch_scope,
    find_new_rows,
)
from tarnworks.sources.namespace import Namespace, rebalance_for_write
from tarnworks.streaming.sinks import cached, for_each_batch

TRANSITIONS_TABLE = "run_transitions"

# Each batch appends its latest event per flow. A flow's current status is the latest of those rows.
STATUS_TABLE = "flow_status_changes"

FLOW_KEY = ["workspace_id", "flow"]
ARRIVAL_ORDER = ("received_at", "event_id")


def start_run_status(
    events: DataFrame, target: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Write each end event once, classified as smooth, broke, still_failing, fixed or late."""
    end_events = (
        parse_events(events, ENDS, "flow")
        .filter(F.isnotnull("flow"))
        .select(*FLOW_KEY, "timestamp", *ARRIVAL_ORDER, succeeded().alias("ok"))
    )
    target.ensure_table(STATUS_TABLE, _to_latest_status(end_events, 0).schema)
    schema_template = _with_received_day(end_events.withColumn("transition", F.lit("")))
    target.ensure_table(TRANSITIONS_TABLE, schema_template.schema, ["received_day"])
    append_log = AppendLog(target, TRANSITIONS_TABLE, "stream")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if append_log.finish(batch_id):
            return

        # Read only what earlier batches wrote, so replaying a batch after a restart is idempotent.
        def get_prior_status(changes: DataFrame) -> DataFrame:
            return _to_latest_status(
                changes.filter(F.col("batch_number") < batch_id), batch_id - 1
            )

        with cached(batch):
            append_and_compact(
                target,
                STATUS_TABLE,
                _to_latest_status(batch, batch_id),
                get_prior_status,
            )
            changes = target.table(STATUS_TABLE)
            flow_keys = batch.select(*FLOW_KEY).distinct()
            status = get_prior_status(
                lookup_join(changes, flow_keys, FLOW_KEY, "left_semi")
            )
            batch_scope = compute_batch_scope(_with_received_day(batch), "received_day")
            new_events = find_new_rows(
                batch, target.table(TRANSITIONS_TABLE), batch_scope
            )
            classified = _with_received_day(
                _classify_new_events(new_events, status.drop("batch_number"))
            )
            append_log.append(
                batch_id, rebalance_for_write(classified, ["received_day"])
            )

    return for_each_batch(
        end_events, process_batch, target, TRANSITIONS_TABLE, interval
    )


def _classify_new_events(new_events: DataFrame, prior_status: DataFrame) -> DataFrame:
    # Order each flow's prior status before its new events, so it seeds the running maximum.
    history = union_with_label({False: prior_status, True: new_events}, "is_new")
    with_prior = with_max_before(
        history, FLOW_KEY, ["is_new", *ARRIVAL_ORDER], _outcome_struct(), "before"
    )
    is_late = F.col("before.timestamp") > F.col("timestamp")
    label = F.when(is_late, "late").otherwise(
        transition(F.col("ok"), F.col("before.ok"))
    )
    return with_prior.filter("is_new").select(
        *new_events.columns, label.alias("transition")
    )


def _to_latest_status(events: DataFrame, batch_id: int) -> DataFrame:
    latest = events.groupBy(*FLOW_KEY).agg(F.max(_outcome_struct()).alias("latest"))
    return latest.select(
        *FLOW_KEY, "latest.*", F.lit(batch_id).cast("bigint").alias("batch_number")
    )


def _outcome_struct() -> Column:
    return F.struct("timestamp", *ARRIVAL_ORDER, "ok")


def _with_received_day(events: DataFrame) -> DataFrame:
    return events.withColumn("received_day", F.col("received_at").cast("date"))
