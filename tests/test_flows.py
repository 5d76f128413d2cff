"""Test flows and chains: data tests, strict mode, crash recovery and reruns."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tarnworks.films.flow import run_film_transform
from tarnworks.operators.expectations import count_equal, not_null
from tarnworks.plans.chain import read_logged_events, run_chain
from tarnworks.plans.flow import (
    Component,
    DataTestFailure,
    read_test_results,
    as_load_namespace,
    run_flow,
)
from tarnworks.runs.events import ERROR, LOAD_FLOW, SALES_FLOW, START, SUCCESS
from tarnworks.runs.triggers import run_trigger_chains
from tarnworks.sales import duckdb_sql, flow
from tarnworks.sales.channels import compute_outlet_totals
from tests.compare import assert_matches_sql, assert_same_rows
from tests.files import SimulatedCrash, make_crashing_namespace, write_rows


def make_numbers_flow(spark, row_count):
    return [
        Component(
            "numbers",
            lambda: spark.range(row_count),
            tests=(not_null("id"), count_equal(3)),
        ),
        Component(
            "doubled", lambda numbers: numbers.union(numbers), inputs=("numbers",)
        ),
    ]


def test_failed_data_test_is_recorded_without_aborting_flow(spark, target):
    run = run_flow(make_numbers_flow(spark, 4), target)
    expected = [
        ("numbers", "not_null", "id", 4, 0, True),
        ("numbers", "count_equal", "*", 4, None, False),
    ]
    assert_same_rows(run.test_results().collect(), expected)
    assert_same_rows(run.components().collect(), [("numbers", 1, 4), ("doubled", 1, 8)])


def test_rerun_overwrites_tables(spark, target):
    for row_count in (4, 3):
        run_flow(make_numbers_flow(spark, row_count), target)
    assert target.table("doubled").count() == 6


def test_strict_run_does_not_publish_tables_that_fail_data_tests(spark, target):
    run_flow(make_numbers_flow(spark, 3), target, strict=True)
    with pytest.raises(DataTestFailure, match="numbers failed count_equal"):
        run_flow(make_numbers_flow(spark, 4), target, run_id="second", strict=True)
    assert (target.table("numbers").count(), target.table("doubled").count()) == (3, 6)
    assert read_test_results(target).filter("NOT passed").first().run_id == "second"
    resumed_run = run_flow(
        make_numbers_flow(spark, 3), target, run_id="second", strict=True
    )
    assert [row.passed for row in resumed_run.test_results().collect()] == [True, True]


def test_multiple_components_can_read_same_table_in_new_session(spark, open_namespace):
    open_namespace("loaded").replace("numbers", spark.range(3))
    components = [
        Component(f"copy{index}", lambda df: df, ("numbers",)) for index in range(12)
    ]
    run = run_flow(
        components, open_namespace("copies"), upstream=open_namespace("loaded")
    )
    assert [row.row_count for row in run.components().collect()] == [3] * 12


def test_only_skewed_partition_is_written_by_multiple_tasks(spark, target, settings):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    day = F.when(F.col("id") % 100 == 0, 2).otherwise(1)
    df = spark.range(400_000, numPartitions=8).withColumn("day", day)
    run_flow([Component("days", lambda: df, slice_by=("day",))], target)
    file_counts = Counter(
        path.split("/")[-2] for path in target.table("days").inputFiles()
    )
    assert file_counts["day=1"] >= 4 and file_counts["day=2"] == 1


def test_components_must_be_listed_in_dependency_order(spark, target):
    with pytest.raises(ValueError, match="doubled must be listed after numbers"):
        run_flow(make_numbers_flow(spark, 3)[::-1], target)


def test_resumed_sales_flow_reuses_completed_tables(spark, odd_dir, open_namespace):
    upstream = as_load_namespace(spark, odd_dir, flow.CHANNEL_TABLES)
    crashing_target = open_namespace(kind=make_crashing_namespace("sales_website"))
    with pytest.raises(SimulatedCrash):
        flow.run_sales_transform(upstream, crashing_target, "night")
    committed_files = crashing_target.table("sales_stores").inputFiles()

    target = open_namespace()
    assert not target.has_table("sales_website") and not target.has_table(
        flow.ALL_CHANNELS_TABLE
    )
    totals = flow.compute_control_totals(
        flow.run_sales_transform(upstream, target, "night")
    ).collect()
    assert {row.component: row.built_in_attempt for row in totals} == {
        "sales_stores": 1,
        "sales_vendors": 1,
        "sales_website": 2,
        flow.ALL_CHANNELS_TABLE: 2,
    }
    assert target.table("sales_stores").inputFiles() == committed_files
    assert_matches_sql(
        target.table(flow.ALL_CHANNELS_TABLE), duckdb_sql.SALES_ALL_CHANNELS, odd_dir
    )


def test_film_flow_resumes_and_records_all_data_test_results(
    spark, odd_dir, open_namespace
):
    upstream = as_load_namespace(spark, odd_dir, ("films", "genres", "languages"))
    with pytest.raises(
        DataTestFailure, match=r"map_genres failed not_empty\(original_title\)"
    ):
        run_film_transform(upstream, open_namespace(), "night", strict=True)
    assert not open_namespace().has_table("genres_by_decade")
    with pytest.raises(SimulatedCrash):
        crashing_target = open_namespace(
            kind=make_crashing_namespace("genres_by_decade")
        )
        run_film_transform(upstream, crashing_target, "night")

    run = run_film_transform(upstream, open_namespace(), "night")
    attempts = {row.component: row.attempt for row in run.components().collect()}
    assert attempts.items() >= {
        ("release_trends", 1),
        ("map_genres", 2),
        ("genres_by_decade", 3),
    }
    row_count_test = "count_greater_than:*"
    declared_tests = {
        "map_genres": (
            f"not_null:overview not_null:release_date not_empty:original_title {row_count_test}"
        ),
        "genres_by_decade": f"not_null:decade not_null:genre_name {row_count_test}",
        "top_genre_by_decade": (
            f"not_null:decade not_null:genre_rank less_than_or_equal:genre_rank {row_count_test}"
        ),
        "release_trends": row_count_test,
        "top_popular_films": f"not_null:title less_than_or_equal:film_rank {row_count_test}",
        "themes_by_decade": "not_null:decade not_null:decade_themes_summary",
        "theme_evolution_summary": "not_null:overall_theme_evolution_summary",
    }
    assert_same_rows(
        run.test_results().select("component", "test", "column_name").collect(),
        [
            (name, *test.split(":"))
            for name, tests in declared_tests.items()
            for test in tests.split()
        ],
    )


def test_vendor_sales_are_registered_as_view(spark, odd_dir):
    flow.clean_sales_vendors(spark, odd_dir, view="resold")
    assert_matches_sql(
        spark.sql("SELECT * FROM resold"), duckdb_sql.CLEAN_SALES_VENDORS, odd_dir
    )


def test_successful_run_triggers_downstream_flow_once(spark, target):
    started_runs = []
    flows = dict.fromkeys([LOAD_FLOW, SALES_FLOW, "unrequested"], started_runs.append)
    for run_id in ("one", "one", "two"):
        run_chain(flows, LOAD_FLOW, target, run_id)
    assert started_runs == ["one", f"one.{SALES_FLOW}", "two", f"two.{SALES_FLOW}"]
    chains = run_trigger_chains(spark, {"run_events": read_logged_events(target)})
    expected = [(run, depth) for run in ("one", "two") for depth in (0, 1)]
    assert_same_rows(chains.select("root_run", "depth").collect(), expected)


def test_failed_load_blocks_transform_until_resumed(tmp_path, open_namespace):
    def write_sale(table, **values):
        path = tmp_path / f"lake/{table}/year=2026/month=1/day=5/a.parquet"
        sale = {"id": 1, "amount_cents": 500, **values}
        duplicate_rows = [
            sale | {"landed_at": datetime(2026, 1, 5, hour)} for hour in (1, 2)
        ]
        write_rows(path, table, duplicate_rows)

    upstream = open_namespace("loaded")
    target = open_namespace("transformed")
    write_sale("sales_stores", store_id="0", climber_id="c1")
    write_sale("sales_website", climber_id="c1")
    with pytest.raises(FileNotFoundError):
        flow.run_sales_chain(str(tmp_path / "lake"), upstream, target, "night")
    assert not target.has_table("sales_stores")

    write_sale("sales_vendors", vendor_id="v1")
    flow.run_sales_chain(str(tmp_path / "lake"), upstream, target, "night")
    event_types = [
        row.type for row in read_logged_events(upstream).orderBy("timestamp").collect()
    ]
    assert event_types == [START, ERROR, START, SUCCESS, START, SUCCESS]
    totals = compute_outlet_totals(target.table(flow.ALL_CHANNELS_TABLE))
    assert_same_rows(
        totals.collect(), [("0", None, 2, 1, 1000), ("0", "v1", 1, 0, 500)]
    )
