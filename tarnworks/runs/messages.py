"""Team notification messages for finished runs. Messages are stored, never sent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.runs.events import SALES_FLOW, succeeded
from tarnworks.runs.status import get_run_end_events, with_transitions
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table

MESSAGES_TABLE = "run_messages"

# Maps each transition to (tone, opening template). Format arguments are the flow, then the author.
OPENING_TEMPLATES = {
    "smooth": ("praise", "Another smooth run of %1$s. Well climbed, team!"),
    "fixed": ("praise", "%1$s is running again. Three cheers for %2$s, who fixed it!"),
    "still_failing": (
        "plea",
        "%1$s is still failing. Could somebody please take a look?",
    ),
    "broke": ("alert", "ALERT: %1$s just broke. The last change came from %2$s."),
}

# Each entry is (error regex, likely cause, suggested fix). The first match wins.
DIAGNOSES = (
    (
        r"out ?of ?memory|heap space",
        "a task ran out of memory",
        "look for a hot key or a large broadcast, and raise the shuffle partitions",
    ),
    (
        r"timed out|timeout",
        "a step took too long",
        "check that the source responds, then retry with a smaller batch",
    ),
    (
        r"not_null|not_empty",
        "a required column has missing values",
        "read the test results, and quarantine the rows or have the source resend them",
    ),
    (
        r"row count|count_equal|count_greater_than",
        "a table has an unexpected number of rows",
        "audit the repeats and late arrivals, or update the expected count",
    ),
    (
        r"missing|not found|does not exist",
        "an input has not arrived",
        "check the source's root and path pattern, and rerun once the files have landed",
    ),
)
UNKNOWN_DIAGNOSIS = ("unknown", "read the run's log and review the last change")


def diagnose_error(error: Column) -> Column:
    """Return a struct of likely_cause and suggested_fix based on the full error message."""

    def make_diagnosis(cause: str, fix: str) -> Column:
        return F.struct(
            F.lit(cause).alias("likely_cause"), F.lit(fix).alias("suggested_fix")
        )

    matches = (
        F.when(error.rlike(f"(?i){pattern}"), make_diagnosis(*rest))
        for pattern, *rest in DIAGNOSES
    )
    return F.coalesce(*matches, make_diagnosis(*UNKNOWN_DIAGNOSIS))


def compose_messages(events: DataFrame, flow: str, base_url: str = "") -> DataFrame:
    """Build a notification for each finished run of the flow, with a diagnosis for failures."""
    # Error messages can be long, so replace them with their diagnosis before any shuffle.
    end_events = (
        get_run_end_events(events, flow, "author", "error")
        .withColumn("diagnosis", F.when(~succeeded(), diagnose_error(F.col("error"))))
        .select("*", "diagnosis.*")
        .drop("error", "diagnosis")
    )
    mention = F.coalesce(F.concat(F.lit("@"), "author"), F.lit("an unknown author"))
    tones, openings = [], []
    for name, (tone, template) in OPENING_TEMPLATES.items():
        condition = F.col("transition") == name
        tones.append(F.when(condition, tone))
        openings.append(
            F.when(condition, F.format_string(template, F.lit(flow), mention))
        )
    message = F.concat_ws(
        "\n",
        F.coalesce(*openings),
        F.concat(F.lit("Likely cause: "), "likely_cause"),
        F.concat(F.lit("Suggested fix: "), "suggested_fix"),
        F.concat(F.lit(f"Run: {base_url}"), "link"),
    )
    return with_transitions(end_events).select(
        "event_id",
        "workspace_id",
        "timestamp",
        "run",
        "author",
        "transition",
        F.coalesce(*tones).alias("tone"),
        "likely_cause",
        "suggested_fix",
        message.alias("message"),
    )


def run_notification_messages(
    spark: SparkSession,
    tables: Tables,
    target: Namespace | None = None,
    flow: str = SALES_FLOW,
) -> DataFrame:
    """Store the team notification message for each finished run of the flow."""
    target = target or Namespace.scratch(spark, "run_messages")
    target.replace(
        MESSAGES_TABLE, compose_messages(read_table(spark, tables, "run_events"), flow)
    )
    return target.table(MESSAGES_TABLE)
