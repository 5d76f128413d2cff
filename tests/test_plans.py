"""Tests for the query plan properties that jobs rely on at scale."""

import re

import pytest

from tarnworks.films import catalogue, dashboard
from tarnworks.films import reports as film_reports
from tarnworks.lake import audits
from tarnworks.lake import reports as lake_reports
from tarnworks.operators.batches import split_by_time
from tarnworks.operators.constants import constant_table
from tarnworks.runs import status, triggers
from tarnworks.sales import reports as sales_reports
from tarnworks.sources.incremental import compute_batch_scope
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import read_table
from tarnworks.themes import summaries, words


@pytest.fixture
def plan_of(capsys, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [re.findall(r"(\w+):", schema) for schema in schemas]


@pytest.mark.parametrize(
    "job",
    [
        film_reports.top_films_per_language_year,
        lake_reports.social_top_tags,
        sales_reports.climber_route_history,
        sales_reports.top_routes_by_store,
        summaries.decade_theme_prompts,
        summaries.sample_films_per_decade,
        dashboard.dashboard_popular_films,
        words.decade_theme_shifts,
        words.decade_top_terms,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job(spark, odd_dir)))


@pytest.mark.parametrize(
    "job",
    [
        *dashboard.FIGURES,
        sales_reports.sales_during_closures,
        sales_reports.store_sales_ranking,
        status.flow_incidents,
        triggers.unanswered_triggers,
        words.overview_key_sentences,
    ],
)
def test_plan_has_only_equi_joins_and_no_python_udfs(spark, odd_dir, plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython", plan_of(job(spark, odd_dir))
    )


def test_scans_prune_unused_columns(spark, odd_dir, plan_of):
    films_df = read_table(spark, odd_dir, "films")
    assert get_scanned_columns(plan_of(catalogue.count_releases(films_df))) == [
        ["release_date"]
    ]
    assert get_scanned_columns(
        plan_of(catalogue.most_popular_by_century(films_df))
    ) == [["id", "title", "overview", "release_date", "popularity"]]


def test_genre_mapping_avoids_shuffle(spark, odd_dir, plan_of):
    assert "Exchange" not in plan_of(catalogue.read_films_with_genres(spark, odd_dir))


def test_film_test_suite_uses_single_scan(spark, odd_dir, plan_of):
    assert plan_of(film_reports.film_test_suite(spark, odd_dir)).count("FileScan") == 1


def test_sales_repeat_audit_scans_each_table_once(spark, odd_dir, plan_of):
    assert plan_of(audits.sales_repeat_audit(spark, odd_dir)).count("FileScan") == 3


def test_dashboard_scans_films_five_times(spark, odd_dir, open_namespace):
    class ScanCountingNamespace(Namespace):
        def stage(self, table, df, slice_by=()):
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            scans.extend(re.findall(r"Relation \[id#\w+,title#", plan))
            return super().stage(table, df, slice_by)

    scans = []
    dashboard.run_dashboard(odd_dir, open_namespace(kind=ScanCountingNamespace))
    assert len(scans) == 5


def test_event_filters_are_pushed_down_and_json_is_parsed_once(spark, odd_dir, plan_of):
    batch_df = split_by_time(
        read_table(spark, odd_dir, "run_events"), "received_at", 2
    )[0]
    plan = plan_of(triggers.get_requested_runs(batch_df))
    pushed_filters = re.search(r"PushedFilters: (.*), ReadSchema", plan)[1]
    assert (
        "EqualTo(type,FlowRunSuccess)" in pushed_filters
        and "LessThan(received_at" in pushed_filters
    )
    assert plan.count("from_json") == 1


def test_batch_scope_prunes_table_partitions(spark, target, plan_of):
    df = constant_table(
        spark, [(1, "2026-01-01"), (2, "2026-01-02")], "id int, day date"
    )
    target.replace("days", df, ["day"])
    plan = plan_of(
        target.table("days").filter(
            compute_batch_scope(df.filter("id = 2"), "day").slices
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*= 2026-01-02", plan)
