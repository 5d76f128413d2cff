"""Tests for incremental table updates: idempotency, crash recovery and minimal file rewrites."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tarnworks.operators.batches import split_by_time
from tarnworks.operators.constants import constant_table
from tarnworks.runs import history
from tarnworks.runs.duckdb_sql import RUN_HISTORY_UPSERT
from tarnworks.sales import duckdb_sql, upkeep
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.files import SimulatedCrash, make_crashing_namespace


def test_refresh_rewrites_only_affected_partitions(spark, target):
    def refresh(*sales):
        rows = [(sale_id, day and datetime(2026, 1, day)) for sale_id, day in sales]
        batch_df = constant_table(spark, rows, "ID long, timestamp timestamp_ntz")
        upkeep.refresh_website_days(batch_df, target)
        stored_rows = (
            target.table("sales_website").select("id", "_metadata.file_path").collect()
        )
        assert len(stored_rows) == len(dict(stored_rows))
        return dict(stored_rows)

    before = refresh((1, 1), (2, 2), (3, None))
    after = refresh((2, 2), (4, None), (5, 3))
    assert sorted(after) == [1, 2, 3, 4, 5]
    assert [sale_id for sale_id in before if before[sale_id] == after[sale_id]] == [1]
    assert sorted(refresh((2, 2), (4, None), (5, 3))) == sorted(after)


def test_refresh_retry_restores_partition_after_crash(spark, open_namespace):
    class CrashDuringCommit(Namespace):
        def replace_slices(self, table, df, slice_by):
            super().replace_slices(table, df.filter("id = 2"), slice_by)
            raise SimulatedCrash

    def refresh(sale_id, target):
        rows = [(sale_id, datetime(2026, 1, 1))]
        schema = "id long, timestamp timestamp_ntz"
        upkeep.refresh_website_days(constant_table(spark, rows, schema), target)
        return sorted(row.id for row in target.table("sales_website").collect())

    assert refresh(1, open_namespace()) == [1]
    with pytest.raises(SimulatedCrash):
        refresh(2, open_namespace(kind=CrashDuringCommit))
    assert refresh(2, open_namespace()) == [1, 2]


def test_incremental_refresh_matches_full_rebuild(spark, odd_dir, target):
    upkeep.website_day_refresh(spark, odd_dir, target)
    assert_matches_sql(
        target.table("sales_website"), duckdb_sql.CLEAN_SALES_WEBSITE, odd_dir
    )


def test_failed_or_repeated_merge_leaves_table_unchanged(spark, odd_dir, target):
    df = read_table(spark, odd_dir, "sales_stores")
    upkeep.sales_incremental_merge(spark, odd_dir, target)
    assert upkeep.merge_store_sales(df, target) == 0
    failing_df = df.withColumn(
        "quantity", F.when(df.id == 7, F.raise_error("lost")).otherwise(99)
    )
    with pytest.raises(Exception, match="lost"):
        upkeep.merge_store_sales(failing_df, target)
    merged_df = target.table(upkeep.MERGED_STORE_SALES).drop("sale_day")
    assert_matches_sql(merged_df, duckdb_sql.CLEAN_SALES_STORES, odd_dir)


def test_small_upsert_appends_without_rewriting_history(spark, data_dirs, target):
    events_df = read_table(spark, data_dirs["sf0.01"], "run_events")
    history.upsert_runs(events_df, target)
    before_df = target.table(history.SUMMARIES_TABLE)
    files = set(before_df.inputFiles())
    num_rows = before_df.count()
    history.upsert_runs(events_df.filter("type = 'FlowRunError'").limit(10), target)
    after_df = target.table(history.SUMMARIES_TABLE)
    assert (
        files < set(after_df.inputFiles())
        and 1000 < num_rows < after_df.count() <= num_rows + 10
    )


def test_run_history_handles_crashes_replays_and_out_of_order_batches(
    spark, odd_dir, open_namespace, monkeypatch
):
    monkeypatch.setattr("tarnworks.sources.incremental.APPENDS_PER_FOLD", 1)
    early_df, late_df = split_by_time(
        read_table(spark, odd_dir, "run_events"), "received_at", 2
    )
    history.upsert_runs(late_df, open_namespace())
    rows_before_crash = open_namespace().table(history.HISTORY_TABLE).collect()
    crashing_target = open_namespace(
        kind=make_crashing_namespace(history.SUMMARIES_TABLE)
    )
    with pytest.raises(SimulatedCrash):
        history.upsert_runs(early_df, crashing_target)

    target = open_namespace()
    assert_same_rows(target.table(history.HISTORY_TABLE).collect(), rows_before_crash)
    for batch_df in (early_df, late_df):
        history.upsert_runs(batch_df, target)
    columns = (*history.RUN_KEY, "flow", "started_at", "ended_at", "status")
    runs_df = target.table(history.HISTORY_TABLE).select(*columns)
    assert_matches_sql(runs_df, RUN_HISTORY_UPSERT, odd_dir)
