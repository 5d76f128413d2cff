"""Run a flow and the downstream flows it triggers on success, logging an event for each outcome."""

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tarnworks.plans.flow import new_run_id
from tarnworks.runs.events import ERROR, START, SUCCESS
from tarnworks.runs.triggers import RULES, TriggerRule, get_requested_runs
from tarnworks.sources.journal import Journal
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import SCHEMAS

Flow = Callable[[str], object]

# Each namespace logs runs for a single deployment, so the workspace id is constant.
WORKSPACE_ID = 0


def run_chain(
    flows: Mapping[str, Flow],
    start_flow: str,
    log_namespace: Namespace,
    run_id: str | None = None,
    rules: Sequence[TriggerRule] = RULES,
    triggered_by: str | None = None,
) -> None:
    """Run `start_flow`, then recursively run any of `flows` that `rules` trigger on its success.

    Each flow is called with its run id. Downstream run ids are derived from the upstream id and
    successful runs are skipped, so reusing a `run_id` resumes an interrupted chain and each
    success triggers its downstream flows once. Failures are logged and re-raised without
    triggering downstream flows.
    """
    run_id = run_id or new_run_id()
    journal = _journal(log_namespace)
    details = {"flow": start_flow, "run": run_id}
    if not journal.keys(f"{run_id}/*-{SUCCESS}"):
        _record_event(journal, START, details | {"triggered_by": triggered_by})
        try:
            flows[start_flow](run_id)
        except Exception as error:
            _record_event(
                journal, ERROR, details | {"error": f"{type(error).__name__}: {error}"}
            )
            raise
        _record_event(journal, SUCCESS, details)

    remaining_flows = {name: flow for name, flow in flows.items() if name != start_flow}
    if remaining_flows:
        success_df = journal.read(journal.keys(f"{run_id}/*-{SUCCESS}"))
        triggered_flows = {
            row.target_flow for row in get_requested_runs(success_df, rules).collect()
        }
        for name in sorted(triggered_flows.intersection(remaining_flows)):
            run_chain(
                remaining_flows,
                name,
                log_namespace,
                requested_run_id(run_id, name),
                rules,
                triggered_by=run_id,
            )


def requested_run_id(upstream_run_id: str, flow_name: str) -> str:
    """Derive a downstream flow's run id from the id of the run that triggered it."""
    return f"{upstream_run_id}.{flow_name}"


def read_logged_events(log_namespace: Namespace) -> DataFrame:
    """Read all chain events logged in the namespace, in the schema the run reports expect."""
    journal = _journal(log_namespace)
    return journal.read(journal.keys("*/*"))


def _journal(log_namespace: Namespace) -> Journal:
    return log_namespace.journal("run_events", SCHEMAS["run_events"])


def _record_event(
    journal: Journal, event_type: str, details: Mapping[str, str | None]
) -> None:
    run_id = details["run"]
    key = f"{run_id}/{len(journal.keys(f'{run_id}/*')) + 1}-{event_type}"
    now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
    event = {
        "event_id": int.from_bytes(hashlib.sha256(key.encode()).digest()[:7], "big"),
        "timestamp": now,
        "workspace_id": WORKSPACE_ID,
        "type": event_type,
        "event": json.dumps({"data": details}),
        "received_at": now,
    }
    journal.add(key, [event])
