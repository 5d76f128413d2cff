"""Tests that streaming output matches batch output despite replayed batches and late duplicates."""

import json
import os
import time
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest
from pyspark.errors import StreamingQueryException

from tarnworks.lake.feeds import TESTED_SOCIAL_FEEDS, build_feed_source
from tarnworks.runs.duckdb_sql import DOWNSTREAM_TRIGGERS, EVENTS
from tarnworks.runs.events import ENDS, SALES_FLOW, SUCCESS
from tarnworks.sales.channels import CHANNELS
from tarnworks.sales.duckdb_sql import SALES, SALES_ALL_CHANNELS, TOTALS
from tarnworks.sources.appends import AppendLog
from tarnworks.sources.files import Source, stream_source
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import table_schema
from tarnworks.streaming import events, feed_tests, ingest, run_status, sales
from tests.compare import assert_matches_sql, assert_same_rows
from tests.files import read_rows, write_rows


class CrashRecovery(Namespace):
    """Namespace that resumes from a checkpoint with the second batch written but uncommitted."""

    def progress_folder(self, table):
        source = Path(super().progress_folder(table).removeprefix("file:"))
        crashed = source.with_suffix(".crashed")
        if not crashed.exists():
            copytree(source, crashed, ignore=ignore_patterns("commits"))
            copytree(
                source / "commits",
                crashed / "commits",
                ignore=ignore_patterns("1", ".1.crc"),
            )
        return str(crashed)


@pytest.fixture
def replay(spark, tmp_path, open_namespace, monkeypatch):
    """Stream each table in three batches, with a crash and a compaction after the second."""
    monkeypatch.setattr("tarnworks.sources.incremental.APPENDS_PER_FOLD", 2)

    def run_batches(tables, start_query):
        for batch_id in range(3):
            streams = []
            for name, rows in tables.items():
                batch_rows = rows[
                    batch_id * len(rows) // 3 : (batch_id + 1) * len(rows) // 3
                ]
                write_rows(tmp_path / name / f"{batch_id}.parquet", name, batch_rows)
                source = Source(
                    name, str(tmp_path / name), "*.parquet", table_schema(name)
                )
                streams.append(stream_source(spark, source))
            target = open_namespace(kind=CrashRecovery if batch_id == 2 else Namespace)
            start_query(*streams, target).awaitTermination()
        return target

    return run_batches


@pytest.fixture
def odd_events(odd_dir):
    return read_rows(odd_dir, "run_events")


def test_event_filter_emits_each_delivery_once(replay, odd_events, odd_dir):
    target = replay({"run_events": odd_events}, events.start_event_filter)
    expected = f"""{EVENTS} SELECT event_id, workspace_id, timestamp, type, run FROM deliveries
        WHERE type IN {ENDS} AND flow = '{SALES_FLOW}'"""
    assert_matches_sql(target.table(events.MATCHES_TABLE), expected, odd_dir)


def test_each_trigger_request_is_stored_once(replay, odd_events, odd_dir):
    target = replay({"run_events": odd_events}, events.start_downstream_triggers)
    expected = f"SELECT * EXCLUDE (source_flow) FROM ({DOWNSTREAM_TRIGGERS})"
    assert_matches_sql(
        target.table(events.REQUESTS_TABLE).drop("event_day"), expected, odd_dir
    )


def classify_sequentially(run_events):
    labels = {(True, True): "smooth", (True, False): "broke", (False, True): "fixed"}
    status_by_flow, transitions = {}, {}
    for event in run_events:
        try:
            flow = json.loads(event["event"])["data"]["flow"]
        except (TypeError, ValueError, KeyError):
            continue
        if (
            event["type"] not in ENDS
            or flow is None
            or event["event_id"] in transitions
        ):
            continue
        key = (event["workspace_id"], flow)
        is_success = event["type"] == SUCCESS
        latest_timestamp, was_success = status_by_flow.get(key, (datetime.min, True))
        if event["timestamp"] < latest_timestamp:
            transitions[event["event_id"]] = "late"
        else:
            transitions[event["event_id"]] = labels.get(
                (was_success, is_success), "still_failing"
            )
            status_by_flow[key] = (event["timestamp"], is_success)
    return transitions


def test_run_status_matches_sequential_classification(
    replay, odd_events, many_partitions
):
    run_events = sorted(
        odd_events, key=lambda event: (event["received_at"], event["event_id"])
    )
    run_events += run_events[:40]
    target = replay({"run_events": run_events}, run_status.start_run_status)
    transitions_df = target.table(run_status.TRANSITIONS_TABLE).select(
        "event_id", "transition"
    )
    expected = classify_sequentially(run_events)
    assert len(set(expected.values())) == 5
    assert_same_rows(transitions_df.collect(), expected.items())


def test_status_is_written_only_for_flows_in_batch(replay, monkeypatch):
    def make_success_event(event_id, workspace_id):
        timestamp = datetime(2026, 1, 1)
        payload = json.dumps({"data": {"flow": SALES_FLOW}})
        values = (event_id, timestamp, workspace_id, SUCCESS, payload, timestamp)
        return dict(zip(table_schema("run_events").names, values))

    monkeypatch.setattr("tarnworks.sources.incremental.APPENDS_PER_FOLD", 200)
    run_events = [make_success_event(i, i if i < 1000 else 0) for i in range(3000)]
    target = replay({"run_events": run_events}, run_status.start_run_status)
    assert target.table(run_status.STATUS_TABLE).count() == 1000 + 1 + 1


def test_streamed_sales_match_cleaned_batch_sales(replay, odd_dir):
    def start_query(stores_df, website_df, vendors_df, target):
        raw_streams = {
            "stores": stores_df,
            "website": website_df,
            "vendors": vendors_df,
        }
        return sales.start_sales_stream(raw_streams, target)

    target = replay(
        {f"sales_{c}": read_rows(odd_dir, f"sales_{c}") for c in CHANNELS}, start_query
    )
    all_sales_df = target.table(sales.SALES_TABLE).drop("channel", "sale_day")
    assert_matches_sql(all_sales_df, SALES_ALL_CHANNELS, odd_dir)
    totals_sql = f"""{SALES}
        SELECT channel, timestamp::DATE AS sale_day, {TOTALS} FROM sales GROUP BY ALL"""
    assert_matches_sql(target.table(sales.TOTALS_TABLE), totals_sql, odd_dir)


def test_cumulative_null_checks_count_each_row_once(replay, odd_dir):
    posts = read_rows(odd_dir, "social_posts")
    target = replay({"social_posts": posts}, feed_tests.start_feed_tests)
    expected = []
    row_counts = Counter(
        post["feed"] for post in posts if post["feed"] in TESTED_SOCIAL_FEEDS
    )
    for feed, count in row_counts.items():
        for column in ("id", "timestamp"):
            failure_times = [
                p["landed_at"] for p in posts if p["feed"] == feed and p[column] is None
            ]
            time_range = min(failure_times, default=None), max(
                failure_times, default=None
            )
            expected.append(
                (
                    feed,
                    column,
                    count,
                    len(failure_times),
                    not failure_times,
                    *time_range,
                )
            )
    assert_same_rows(target.table(feed_tests.REPORT_TABLE).collect(), expected)


@pytest.mark.parametrize("appends_per_fold", [2, 200])
def test_crash_between_totals_and_sales_writes_does_not_double_count(
    spark, tmp_path, open_namespace, monkeypatch, appends_per_fold
):
    def run_batch(name, ids):
        raw_streams = {}
        for channel in CHANNELS:
            table = f"sales_{channel}"
            write_rows(
                tmp_path / table / f"{name}.parquet", table, [{"id": i} for i in ids]
            )
            source = Source(
                table, str(tmp_path / table), "*.parquet", table_schema(table)
            )
            raw_streams[channel] = stream_source(spark, source)
        sales.start_sales_stream(
            raw_streams, target := open_namespace()
        ).awaitTermination()
        return target

    monkeypatch.setattr(
        "tarnworks.sources.incremental.APPENDS_PER_FOLD", appends_per_fold
    )
    initial_files = set(
        run_batch("first", range(5000)).table(sales.SALES_TABLE).inputFiles()
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendLog, "append", None)
        run_batch("second", range(4995, 5005))
    target = run_batch("third", [])
    assert {row.sale_count for row in target.table(sales.TOTALS_TABLE).collect()} == {
        5005
    }
    assert initial_files < set(target.table(sales.SALES_TABLE).inputFiles())


def test_each_month_is_ingested_by_separate_stream(tmp_path, open_namespace):
    feed = build_feed_source(str(tmp_path), "sales_stores")
    for row_id, month in enumerate([1, 1, 2]):
        path = Path(feed.root, f"year=2026/month={month}/day=5/{row_id}.parquet")
        write_rows(path, "sales_stores", [{"id": row_id}])
        ingest.poll_lake(feed, target := open_namespace())
    assert len(list(tmp_path.glob("*/*.progress"))) == 2
    recovery_target = open_namespace(kind=CrashRecovery)
    ingest.start_month_ingest(
        feed, recovery_target, "year=2026/month=1"
    ).awaitTermination()
    expected = [(0, date(2026, 1, 5)), (1, date(2026, 1, 5)), (2, date(2026, 2, 5))]
    assert_same_rows(
        target.table(feed.table).select("id", "landed_day").collect(), expected
    )


def test_active_stream_ingests_files_regardless_of_age(tmp_path, target):
    feed = build_feed_source(str(tmp_path), "social_posts", "photos")
    Path(feed.root).mkdir(parents=True)
    month_partition = "year=2026/month=1"
    query = ingest.start_month_ingest(
        feed, target, month_partition, interval="100 milliseconds"
    )
    try:
        for day, tags, mtime in ((1, None, time.time()), (2, [], 0)):
            staging_path = Path(feed.root, f"year=2026/month=1/day={day}/a.draft")
            write_rows(staging_path, "social_posts", [{"tags": tags}])
            os.utime(staging_path, (mtime, mtime))
            staging_path.rename(staging_path.with_suffix(".parquet"))
            deadline = time.monotonic() + 120
            while (
                target.table(feed.table).count() < day and time.monotonic() < deadline
            ):
                query.processAllAvailable()
    finally:
        query.stop()
    rows = target.table(feed.table).orderBy("landed_day").collect()
    assert [row.tags for row in rows] == [None, []]
    assert all(
        row.raw_uri.endswith(f"day={row.landed_day.day}/a.parquet") for row in rows
    )
