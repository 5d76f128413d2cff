"""Tests for declarative trigger rules and notification messages for finished runs."""

import json
from datetime import datetime

from tarnworks.operators.constants import constant_table
from tarnworks.runs.duckdb_sql import FLOW_INCIDENTS, RUN_STATUS_NOTIFICATIONS
from tarnworks.runs.events import ERROR, SUCCESS
from tarnworks.runs.messages import compose_messages, run_notification_messages
from tarnworks.runs.status import flow_incidents
from tarnworks.runs.triggers import TriggerRule, get_requested_runs
from tarnworks.sources.tables import SCHEMAS
from tests.compare import assert_matches_sql, assert_same_rows


def make_events(spark, *events):
    """Build a DataFrame of synthetic events, one hour apart, from (type, JSON body) pairs."""
    timestamps = (datetime(2026, 1, 1, hour) for hour in range(24))
    rows = [
        (timestamp.hour, timestamp, 1, event_type, json.dumps(body), timestamp)
        for timestamp, (event_type, body) in zip(timestamps, events, strict=False)
    ]
    return constant_table(spark, rows, SCHEMAS["run_events"])


def test_trigger_rules_support_arbitrary_json_paths_and_overlap(spark):
    rules = [
        TriggerRule((ERROR,), "meta.tier", "gold", ("page", "retry")),
        TriggerRule((ERROR, SUCCESS), "data.flow", "nightly", ("retry",)),
    ]
    body = {"meta": {"tier": "gold"}, "data": {"flow": "nightly"}}
    events_df = make_events(
        spark, (ERROR, body), (SUCCESS, body), (ERROR, {"tier": "gold"})
    )
    requests_df = get_requested_runs(events_df, rules).select("event_id", "target_flow")
    assert_same_rows(requests_df.collect(), [(0, "page"), (0, "retry"), (1, "retry")])


def test_messages_set_tone_by_transition_and_diagnose_failures(spark):
    def make_run_event(event_type, **details):
        return event_type, {"data": {"flow": "nightly", **details}}

    events_df = make_events(
        spark,
        make_run_event(SUCCESS),
        make_run_event(
            ERROR, run="r2", author="ana", error="at step 1\n" * 2000 + "Out of memory"
        ),
        make_run_event(ERROR),
        make_run_event(SUCCESS, author="bo"),
    )
    messages_df = compose_messages(events_df, "nightly", "https://example.org").orderBy(
        "event_id"
    )
    success, first_failure, repeat_failure, recovery = rows = messages_df.collect()
    assert [row.tone for row in rows] == ["praise", "alert", "plea", "praise"]
    assert success.message == "Another smooth run of nightly. Well climbed, team!"
    assert first_failure.likely_cause == "a task ran out of memory"
    assert (
        "@ana" in first_failure.message
        and first_failure.suggested_fix in first_failure.message
    )
    assert first_failure.message.endswith("https://example.org/flows/nightly/r2")
    assert repeat_failure.likely_cause == "unknown"
    assert "@bo" in recovery.message and recovery.likely_cause is None


def test_emits_one_message_per_finished_run(spark, data_dir):
    messages_df = run_notification_messages(spark, data_dir).filter(
        "length(message) > 0"
    )
    expected_sql = f"SELECT event_id, transition FROM ({RUN_STATUS_NOTIFICATIONS})"
    assert_matches_sql(
        messages_df.select("event_id", "transition"), expected_sql, data_dir
    )


def test_incidents_span_range_partitions_of_skewed_workspace(
    spark, odd_dir, many_partitions
):
    assert_matches_sql(flow_incidents(spark, odd_dir), FLOW_INCIDENTS, odd_dir)
