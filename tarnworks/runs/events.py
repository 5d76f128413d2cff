"""Flow run event types and helpers for parsing their JSON payloads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.json_text import extract_json_fields

# Event types and flow names as they appear in the events.
START = "FlowRunStart"
SUCCESS = "FlowRunSuccess"
ERROR = "FlowRunError"
ENDS = (SUCCESS, ERROR)

LOAD_FLOW = "extract-load"
FILM_FLOW = "transform"
SALES_FLOW = "transform-demo"
METRICS_FLOW = "metrics"
LANGUAGE_MODEL_FLOW = "llm"

# Event ids are not chronological and serve only as a tiebreaker.
TIME_ORDER = ("timestamp", "event_id")


def parse_events(
    events: DataFrame,
    types: Sequence[str],
    *fields: str,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Filter events by type and replace the JSON payload with the requested fields.

    Each field is a key of the `data` object, such as 'flow'; `paths` adds columns for any other
    dotted paths. A value is null if it is missing or the payload is invalid JSON. Duplicates are
    kept. Also supports streaming DataFrames.
    """
    values = extract_json_fields(
        "event", {name: f"data.{name}" for name in fields} | dict(paths or {})
    )
    # A generator parses the payload once; a projection would be inlined into every filter on it.
    parsed = events.filter(F.col("type").isin(*types)).select(
        "*", F.inline(F.array(values))
    )
    return parsed.drop("event")


def succeeded() -> Column:
    """Return a condition that is true for the end event of a successful run."""
    return F.col("type") == SUCCESS


def transition(current_ok: Column, previous_ok: Column) -> Column:
    """Classify the status change since the previous run, assuming a success if there is none."""
    previous_ok = F.coalesce(previous_ok, F.lit(True))
    after_success = F.when(current_ok, "smooth").otherwise("broke")
    after_error = F.when(current_ok, "fixed").otherwise("still_failing")
    return F.when(previous_ok, after_success).otherwise(after_error)
