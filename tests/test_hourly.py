"""Tests for hourly incremental ingestion, the downstream pipeline and file compaction."""

import bz2
import gzip
import zlib
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from tarnworks.lake.feeds import (
    SALES_SOURCES,
    SINGLE_FEED,
    UPLOADS_SOURCE,
    build_feed_source,
    build_lake_sources,
)
from tarnworks.lake.hourly import (
    compact_raw_sales,
    get_append_log,
    load_new_files,
    count_rows_per_run,
)
from tarnworks.lake.uploads import REJECTS_TABLE
from tarnworks.plans.flow import read_test_results
from tarnworks.sales import flow
from tarnworks.sales.hourly import Slicing, run_hourly_chain
from tarnworks.sources import listing
from tarnworks.sources.files import read_listed_files, read_source
from tarnworks.sources.namespace import Namespace
from tests.compare import assert_same_rows
from tests.files import SimulatedCrash, make_empty_lake, write_rows, write_text


class CrashBeforeMoveNamespace(Namespace):
    def adopt_files(self, table, folder):
        if any(Path(folder.removeprefix("file:")).rglob("*.parquet")):
            raise SimulatedCrash


@pytest.fixture
def land(tmp_path):
    """Return a helper that writes (id, day of January) sales to a January landing partition."""

    def write_sales_file(table, day, filename, *sales):
        rows = [
            {"id": sale_id, "timestamp": sale_day and datetime(2026, 1, sale_day)}
            for sale_id, sale_day in sales
        ]
        path = tmp_path / f"a lake/{table}/year=2026/month=1/day={day}/{filename}"
        write_rows(
            path, table, [row | {"landed_at": datetime(2026, 1, day)} for row in rows]
        )

    return write_sales_file


@pytest.fixture
def feed(spark, tmp_path):
    return build_feed_source(str(tmp_path / "a lake"), "sales_stores")


@pytest.fixture
def uploads(tmp_path):
    return build_lake_sources(str(tmp_path / "a lake"))[UPLOADS_SOURCE, SINGLE_FEED]


def test_loads_files_exactly_once_including_old_partitions_and_after_crash(
    feed, land, open_namespace
):
    for ignored_path in (
        "a.tmp",
        "old/a.parquet",
        "_a.parquet",
        "../a.parquet",
        "../../a.parquet",
    ):
        land("sales_stores", 5, ignored_path, (0, 5))
    for run_number, days in enumerate([[5], [5, 6, 7], []], start=1):
        for day in days:
            land("sales_stores", day, f"file [{run_number}].parquet", (1, 5), (1, 5))
        if run_number == 2:
            with pytest.raises(SimulatedCrash):
                load_new_files(
                    feed, open_namespace(kind=CrashBeforeMoveNamespace), 2, max_files=1
                )
        totals = load_new_files(
            feed, target := open_namespace(), run_number, max_files=1
        )
    expected = [(1, 5, 0), (2, 5, 0), (2, 6, 2), (2, 7, 2)]
    assert_same_rows(
        count_rows_per_run(target.table(feed.table)).collect(),
        [
            (run_number, date(2026, 1, day), 2, late_count)
            for run_number, day, late_count in expected
        ],
    )
    assert totals == {"row_count": 8}


def test_quarantines_malformed_lines_exactly_once_after_crash(tmp_path, open_namespace):
    class CrashBeforeRejectsNamespace(Namespace):
        def ensure_table(self, table, *args):
            if table == REJECTS_TABLE:
                raise SimulatedCrash
            super().ensure_table(table, *args)

    def write_upload(day, bad_line):
        partition_dir = Path(
            source.root, f"store_id=007/year=2026/month=01/day={day:02}"
        )
        write_text(partition_dir / "a.csv", f"header\n{day},,,,\n{bad_line}\n")

    make_empty_lake(tmp_path / "a lake")
    source = build_lake_sources(str(tmp_path / "a lake"))[UPLOADS_SOURCE, SINGLE_FEED]
    load_new_files(source, open_namespace(), 1)
    # Both lines are deliberately malformed.
    write_upload(5, "1,2")
    with pytest.raises(SimulatedCrash):
        load_new_files(source, open_namespace(kind=CrashBeforeRejectsNamespace), 2)
    write_upload(6, '"open')
    for run_number in (2, 3):
        totals = load_new_files(source, target := open_namespace(), run_number)
    assert totals == {"row_count": 2}
    assert_same_rows(
        target.table(REJECTS_TABLE)
        .selectExpr("day(landed_day)", "line", "reason")
        .collect(),
        [(5, "1,2", "wrong number of fields"), (6, '"open', "wrongly quoted")],
    )


def test_small_uploads_use_fewer_tasks_than_files(spark, uploads, target):
    sc = spark.sparkContext
    store_count = 50 * sc.defaultParallelism
    for store_id in range(store_count):
        path = Path(
            uploads.root, f"store_id={store_id}/year=2026/month=01/day=05/a.csv"
        )
        # The last line is deliberately malformed.
        write_text(path, f"header\n{store_id},,,,\n1,2\n")

    sc.setLocalProperty("spark.jobGroup.id", target.name)
    try:
        assert load_new_files(uploads, target, 1) == {"row_count": store_count}
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert target.table(REJECTS_TABLE).count() == store_count

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(target.name))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert 0 < sum(stage.numCompletedTasks for stage in stages if stage) < store_count


def test_loads_upload_backlog_in_date_order(uploads, target):
    for store_id in (1, 2):
        for day in (5, 6):
            partition_dir = Path(
                uploads.root, f"store_id={store_id}/year=2026/month=01/day={day:02}"
            )
            write_text(partition_dir / "a.csv", f"header\n{store_id}{day},,,,\n")
    load_new_files(uploads, target, 1, max_files=2)

    append_log = get_append_log(target, uploads.table)
    batch_partitions = [
        append_log.note(batch_id)["slices"] for batch_id in range(len(append_log))
    ]
    assert batch_partitions == [["2026-01-05"], ["2026-01-06"]]
    assert sorted(row.id for row in target.table(uploads.table).collect()) == [
        15,
        16,
        25,
        26,
    ]


@pytest.mark.parametrize(
    ("suffix", "pack"),
    [
        ("", bytes),
        (".gz", gzip.compress),
        (".bz2", bz2.compress),
        (".deflate", zlib.compress),
    ],
)
def test_reading_listed_uploads_matches_full_load(
    spark, uploads, monkeypatch, suffix, pack
):
    monkeypatch.setattr(listing, "BYTES_PER_HANDOVER", 16)
    source = replace(uploads, pattern=uploads.pattern + suffix, format="csv")
    # Synthetic edge cases: special characters in names, an empty file, a BOM and invalid UTF-8.
    file_contents = {
        "a [1] +%20": b"h\n1,,,,",
        "empty": b"",
        "marked": b"\xef\xbb\xbfh\r\n2,,,,caf\xc3\xa9\r\n",
        "latin": b"header\n3,,,,caf\xe9\n",
    }
    paths = [
        f"store_id=0 7/year=2026/month=01/day=05/{name}.csv{suffix}"
        for name in file_contents
    ]
    Path(source.root, paths[0]).parent.mkdir(parents=True)
    for path, content in zip(paths, file_contents.values(), strict=True):
        Path(source.root, path).write_bytes(pack(content))

    listed_rows, full_load_rows = (
        df.selectExpr("id", "store_id", "day", "hex(remark)").collect()
        for df in (read_listed_files(spark, source, paths), read_source(spark, source))
    )
    assert len(listed_rows) == 3
    assert_same_rows(listed_rows, full_load_rows)


def test_hourly_chain_updates_only_affected_partitions_and_matches_rebuild(
    tmp_path, land, open_namespace
):
    make_empty_lake(tmp_path / "a lake")
    sources = {
        (source_name, feed_name): source
        for (source_name, feed_name), source in build_lake_sources(
            str(tmp_path / "a lake")
        ).items()
        if source_name in SALES_SOURCES or feed_name == "careers"
    }

    def run(run_number, namespace_cls=Namespace, **kwargs):
        raw_namespace = open_namespace("raw", namespace_cls)
        target = open_namespace("sales")
        report_df = run_hourly_chain(
            sources, raw_namespace, target, run_number, expected_sales=5, **kwargs
        )
        return report_df.filter("feed = 'united'").first()[3:]

    def get_partition_by_file():
        files = open_namespace("sales").table(flow.ALL_CHANNELS_TABLE).inputFiles()
        return {path: path.split("/")[-2] for path in files}

    land("sales_stores", 5, "a.parquet", (1, 4), (1, 4), (2, 5))
    land("sales_website", 5, "a.parquet", (1, None))
    assert run(1) == (3, 3)
    files_before = get_partition_by_file()

    land("sales_stores", 6, "a.parquet", (1, 4), (3, 5))
    with pytest.raises(SimulatedCrash):
        run(2, CrashBeforeMoveNamespace)
    assert get_partition_by_file() == files_before
    land("sales_vendors", 6, "a.parquet", (3, 5))
    assert run(3) == run(3) == (5, 1)
    assert {
        partition
        for _, partition in get_partition_by_file().items() ^ files_before.items()
    } == {"sale_day=2026-01-05"}

    rebuilt = flow.run_sales_transform(
        open_namespace("raw"), open_namespace("rebuilt")
    ).target
    for table in (*flow.CHANNEL_TABLES, flow.ALL_CHANNELS_TABLE):
        incremental_df = (
            open_namespace("sales").table(table).select(rebuilt.table(table).columns)
        )
        assert_same_rows(incremental_df.collect(), rebuilt.table(table).collect())
    test_results = (
        read_test_results(open_namespace("sales"))
        .filter("run_id LIKE '%3.%'")
        .collect()
    )
    expected_results = {
        "sales_stores": True,
        "sales_website": False,
        flow.ALL_CHANNELS_TABLE: True,
    }
    assert {row.component: row.passed for row in test_results} == expected_results
    assert read_test_results(open_namespace("raw")).count() == 3 * 2
    with pytest.raises(ValueError, match="is sliced by"):
        run(4, slicing=Slicing(granularity="month"))


def test_compaction_recovers_from_crash_and_skips_compacted_partitions(
    feed, land, open_namespace
):
    class CrashMidCommitNamespace(Namespace):
        def replace_slices(self, table, df, *args, **kwargs):
            super().replace_slices(table, df.filter("id = 0"), *args, **kwargs)
            raise SimulatedCrash

    land("sales_stores", 6, "a.parquet", (100, 6))
    land("sales_stores", 7, "a.parquet", *[(200, 7)] * 5)
    for hour in range(4):
        land("sales_stores", 5, f"{hour}.parquet", (hour, 5), (hour, 5))
        if hour == 3:
            with pytest.raises(SimulatedCrash):
                compact_raw_sales(
                    open_namespace(kind=CrashMidCommitNamespace), feed.table, 3
                )
        load_new_files(feed, target := open_namespace(), hour)
    untouched_files = {
        path
        for path in target.table(feed.table).inputFiles()
        if "=2026-01-05" not in path
    }

    report_df = compact_raw_sales(target, feed.table, rows_per_file=4).orderBy(
        "landed_day"
    )
    assert report_df.select("files_before", "files_after").collect() == [
        (3, 2),
        (1, 1),
        (2, 2),
    ]
    load_new_files(feed, target, 9)
    compacted_df = target.table(feed.table)
    assert untouched_files < set(compacted_df.inputFiles())
    assert Counter(row.id for row in compacted_df.collect()) == {
        0: 2,
        1: 2,
        2: 2,
        3: 2,
        100: 1,
        200: 5,
    }
