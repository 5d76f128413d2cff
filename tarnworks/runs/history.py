"""Run history with one row per run, updated incrementally from batches of start and end events.

Each batch appends one summary per run, and the history is a view that merges them on read.
Summaries carry the sort keys of their source events, so the merge can select the earliest or latest
value. Duplicates, late events, replayed batches and batch order therefore do not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.operators.batches import split_by_time
from tarnworks.runs.events import ENDS, START, TIME_ORDER, parse_events, succeeded
from tarnworks.sources.incremental import append_and_compact
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table

HISTORY_TABLE = "run_history"
SUMMARIES_TABLE = "run_summaries"
RUN_KEY = ["workspace_id", "run"]
REPLAY_BATCHES = 3

_MERGE_SUMMARIES_SQL = """
SELECT workspace_id, run, min(started_at) AS started_at, max(last_event) AS last_event,
    max(last_end) AS last_end
FROM {table} GROUP BY workspace_id, run"""

_HISTORY_SQL = f"""
SELECT workspace_id, run, last_event.flow, started_at, last_end.timestamp AS ended_at,
    coalesce(last_end.status, 'running') AS status
FROM ({_MERGE_SUMMARIES_SQL})"""


def upsert_runs(events: DataFrame, target: Namespace) -> None:
    """Upsert a batch of events into the run history, writing one summary row per run.

    Existing files are never modified, so the history stays readable if the job is interrupted.
    """

    def merge_summaries(summaries: DataFrame) -> DataFrame:
        return target.spark.sql(_MERGE_SUMMARIES_SQL, table=summaries)

    append_and_compact(
        target, SUMMARIES_TABLE, _summarise_runs(events), merge_summaries
    )
    target.define_view(HISTORY_TABLE, SUMMARIES_TABLE, _HISTORY_SQL)


def run_history_upsert(
    spark: SparkSession,
    tables: Tables,
    target: Namespace | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Upsert all events, batched by arrival time, and return the run history."""
    target = target or Namespace.scratch(spark, "run_history")
    for batch in split_by_time(
        read_table(spark, tables, "run_events"), "received_at", batches
    ):
        upsert_runs(batch, target)
    return target.table(HISTORY_TABLE)


def _summarise_runs(events: DataFrame) -> DataFrame:
    is_start = F.col("type") == START
    status = F.when(succeeded(), "success").otherwise("error").alias("status")
    return (
        parse_events(events, [START, *ENDS], "flow", "run")
        .filter(F.isnotnull("run"))
        .groupBy(*RUN_KEY)
        .agg(
            F.min(F.when(is_start, F.col("timestamp"))).alias("started_at"),
            F.max(F.struct(*TIME_ORDER, "flow")).alias("last_event"),
            F.max(F.when(~is_start, F.struct(*TIME_ORDER, status))).alias("last_end"),
        )
    )
