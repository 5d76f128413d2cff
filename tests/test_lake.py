"""Tests for ingesting data lake files and quarantining invalid posts."""

import re
from datetime import date, datetime

import pytest

from tarnworks.lake import load, publishing, uploads
from tarnworks.lake.feeds import build_lake_sources
from tarnworks.lake.lookups import load_closure_file
from tarnworks.operators.constants import constant_table
from tarnworks.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows
from tests.files import (
    SimulatedCrash,
    make_empty_lake,
    make_crashing_namespace,
    write_rows,
    write_text,
)

DAY_PARTITION = "year=2026/month=01/day=05"


@pytest.fixture
def lake(spark, tmp_path):
    """Create a lake with a few synthetic rows in some feeds, leaving the others empty."""
    root = tmp_path / "lake"
    make_empty_lake(root)
    feeds = {
        ("feedback", "climbers"): [{"id": 1}, {"id": 1}],
        ("social_posts", "careers"): [{"id": 1}, {}],
        ("social_posts", "photos"): [{}],
        ("field_readings", "telemetry_guides"): [
            {"gps": {}, "pulse": [60, None]},
            {"pulse": []},
        ],
    }
    for (source, feed), rows in feeds.items():
        write_rows(
            root / source / f"feed={feed}/{DAY_PARTITION}/a.parquet", source, rows
        )
    write_text(
        root / f"store_feedback_files/store_id=007/{DAY_PARTITION}/a.csv",
        "h\n1,,c,5,ok\n1,2\n",
    )
    closures_csv = "Route ID,Start date,End date,Reason\nA-1,2026-2-20,soon,Ice\n"
    write_text(root / "lookup_files/route_closures.csv", closures_csv)
    return str(root)


def test_lake_load_resumes_unfinished_sources_after_crash(lake, open_namespace):
    crashing_target = open_namespace(
        kind=make_crashing_namespace("read_feedback_stores")
    )
    with pytest.raises(SimulatedCrash):
        load.load_lake(build_lake_sources(lake), crashing_target, "night")
    rows_before_retry = crashing_target.table("read_feedback_climbers").collect()

    retry_target = open_namespace()
    report = load.load_lake(build_lake_sources(lake), retry_target, "night").collect()
    counts = {(row.source, row.feed): row.row_count for row in report}
    assert len(counts) == 19
    assert {feed_key: count for feed_key, count in counts.items() if count} == {
        ("feedback", "climbers"): 2,
        ("social_posts", "careers"): 2,
        ("social_posts", "photos"): 1,
        ("field_readings", "telemetry_guides"): 2,
        ("store_feedback_files", "all"): 1,
        ("lookup_files", "route_closures.csv"): 1,
    }
    assert retry_target.table("read_feedback_climbers").collect() == rows_before_retry
    assert [
        row.line
        for row in retry_target.table("read_feedback_stores_rejected").collect()
    ] == ["1,2"]


def test_climber_feedback_has_lineage_columns(lake, target):
    first_row, second_row = load.load_feed(
        lake, target, "feedback", "climbers"
    ).collect()
    assert first_row.raw_uri.endswith(
        f"{lake}/feedback/feed=climbers/{DAY_PARTITION}/a.parquet"
    )
    assert (
        first_row.ingested_at is not None
        and first_row.ingested_at == second_row.ingested_at
    )


def test_day_filter_prunes_raw_table_partitions(spark, lake, target, capsys):
    load.load_feed(lake, target, "feedback", "climbers")
    spark.sql(
        f"SELECT * FROM {target.name}.read_feedback_climbers WHERE day = 5"
    ).explain()
    assert re.search(r"PartitionFilters: \[[^\]]*= 5", capsys.readouterr().out)


def test_only_validated_social_feeds_report_pass_or_fail(lake, target):
    expected = [
        ("careers", 2, 1, 2, False),
        ("friends", 0, 0, 0, True),
        ("microblog", 0, 0, 0, True),
        ("photos", 1, 1, 1, None),
    ]
    assert_same_rows(load.load_social_posts(lake, target).collect(), expected)


def test_load_preserves_nested_values(lake, target):
    expected = [("telemetry_guides", date(2026, 1, 5), 2, 1, 0, 2, 0, 2, None, None)]
    assert_same_rows(load.load_readings(lake, target).collect(), expected)


def test_closures_are_cast_without_repairing_invalid_values(lake, target):
    closures_df = load_closure_file(f"{lake}/lookup_files", target)
    assert_same_rows(closures_df.collect(), [("A-1", date(2026, 2, 20), None, "Ice")])
    assert load_closure_file(f"{lake}/lookup_files", target, "absent.json").isEmpty()


def test_records_rejected_lines_with_source_path(spark, target):
    path = f"store_id=007/{DAY_PARTITION}/a.csv"
    upload = (path, 'h\n1,,c,5,ok\n\n1,2\n1,,c,5,"open\n', datetime(2026, 1, 5))
    files_df = constant_table(spark, [upload], SCHEMAS["store_feedback_files"])
    assert (
        uploads.load_store_feedback(
            spark, {"store_feedback_files": files_df}, target
        ).count()
        == 1
    )
    expected = [
        (path, "1,2", "wrong number of fields"),
        (path, '1,,c,5,"open', "wrongly quoted"),
    ]
    assert_same_rows(target.table(uploads.REJECTS_TABLE).collect(), expected)


def test_union_of_valid_and_quarantined_posts_equals_input(spark, odd_dir, target):
    posts_df = read_table(spark, odd_dir, "social_posts")
    publishing.quarantine_posts(posts_df, target)
    quarantined_df = target.table(publishing.QUARANTINE_TABLE).drop("failed_columns")
    valid_df = target.table(publishing.GOOD_TABLE)
    assert_same_rows(valid_df.union(quarantined_df).collect(), posts_df.collect())


def test_day_moves_between_published_and_held_when_validation_result_changes(
    spark, target
):
    def publish_and_count(last_post_id):
        day1 = datetime(2026, 1, 1)
        day2 = datetime(2026, 1, 2)
        rows = [
            (post_id, day, "careers", day)
            for post_id, day in ((1, day1), (2, day2), (last_post_id, day2))
        ]
        schema = (
            "id long, timestamp timestamp_ntz, feed string, landed_at timestamp_ntz"
        )
        report_df = publishing.publish_deliveries(
            constant_table(spark, rows, schema), target
        )
        assert all(
            row.published_rows == row.published * row.row_count
            for row in report_df.collect()
        )
        tables = (publishing.PUBLISHED_TABLE, publishing.HELD_TABLE)
        return [
            spark.sql(f"SELECT * FROM {target.qualified(table)}").count()
            for table in tables
        ]

    assert list(map(publish_and_count, (3, None, None, 3))) == [
        [3, 0],
        [1, 2],
        [1, 2],
        [3, 0],
    ]
