"""Compare every job that has a SQL equivalent with DuckDB on sample, edge-case and empty tables."""

import pytest

from tarnworks.films import dashboard
from tarnworks.films import duckdb_sql as film_sql
from tarnworks.films import flow as film_flow
from tarnworks.films import reports as film_reports
from tarnworks.lake import audits, lookups, publishing, uploads
from tarnworks.lake import duckdb_sql as lake_sql
from tarnworks.lake import reports as lake_reports
from tarnworks.runs import duckdb_sql as run_sql
from tarnworks.runs import health, history, status, triggers
from tarnworks.sales import duckdb_sql as sales_sql
from tarnworks.sales import flow as sales_flow
from tarnworks.sales import reports as sales_reports
from tarnworks.sales import upkeep
from tarnworks.themes import duckdb_sql as theme_sql
from tarnworks.themes import examples, summaries, words
from tests.compare import assert_job_matches_sql

JOBS = {
    film_flow.map_genres: film_sql.MAP_GENRES,
    film_flow.genres_by_decade: film_sql.GENRES_BY_DECADE,
    film_flow.top_genre_by_decade: film_sql.TOP_GENRE_BY_DECADE,
    film_flow.films_by_language: film_sql.FILMS_BY_LANGUAGE,
    film_flow.release_trends: film_sql.RELEASE_TRENDS,
    film_flow.top_popular_films: film_sql.TOP_POPULAR_FILMS,
    film_flow.film_transform_flow: film_sql.FILM_TRANSFORM_FLOW,
    dashboard.dashboard_headline_cards: film_sql.DASHBOARD_HEADLINE_CARDS,
    dashboard.dashboard_popular_films: film_sql.DASHBOARD_POPULAR_FILMS,
    dashboard.yearly_film_series: film_sql.YEARLY_FILM_SERIES,
    dashboard.decade_growth: film_sql.DECADE_GROWTH,
    dashboard.historical_phases: film_sql.HISTORICAL_PHASES,
    dashboard.release_seasonality: film_sql.RELEASE_SEASONALITY,
    dashboard.genre_all_time_ranking: film_sql.GENRE_ALL_TIME_RANKING,
    dashboard.genre_decade_matrix: film_sql.GENRE_DECADE_MATRIX,
    dashboard.genre_growth: film_sql.GENRE_GROWTH,
    dashboard.language_shares: film_sql.LANGUAGE_SHARES,
    dashboard.film_dashboard_flow: film_sql.FILM_DASHBOARD_FLOW,
    film_reports.top_films_per_language_year: film_sql.TOP_FILMS_PER_LANGUAGE_YEAR,
    film_reports.film_genre_pairs: film_sql.FILM_GENRE_PAIRS,
    film_reports.unmatched_lookup_keys: film_sql.UNMATCHED_LOOKUP_KEYS,
    film_reports.conform_to_schema: film_sql.CONFORM_TO_SCHEMA,
    film_reports.film_test_suite: film_sql.FILM_TEST_SUITE,
    words.decade_top_terms: theme_sql.DECADE_TOP_TERMS,
    words.theme_evolution_digest: theme_sql.THEME_EVOLUTION_DIGEST,
    words.decade_theme_shifts: theme_sql.DECADE_THEME_SHIFTS,
    words.overview_key_sentences: theme_sql.OVERVIEW_KEY_SENTENCES,
    words.theme_keyword_rank: theme_sql.THEME_KEYWORD_RANK,
    examples.decade_summaries_with_films: theme_sql.DECADE_SUMMARIES_WITH_FILMS,
    summaries.decade_theme_prompts: theme_sql.DECADE_THEME_PROMPTS,
    uploads.load_store_feedback: lake_sql.LOAD_STORE_FEEDBACK,
    uploads.store_feedback_file_audit: lake_sql.STORE_FEEDBACK_FILE_AUDIT,
    uploads.feedback_all_channels: lake_sql.FEEDBACK_ALL_CHANNELS,
    lookups.load_lookup_files: lake_sql.LOAD_LOOKUP_FILES,
    publishing.social_quarantine: lake_sql.SOCIAL_QUARANTINE,
    publishing.gated_daily_publish: lake_sql.GATED_DAILY_PUBLISH,
    audits.normalize_column_names: lake_sql.NORMALIZE_COLUMN_NAMES,
    audits.sales_repeat_audit: lake_sql.SALES_REPEAT_AUDIT,
    audits.late_arrival_audit: lake_sql.LATE_ARRIVAL_AUDIT,
    lake_reports.social_top_tags: lake_sql.SOCIAL_TOP_TAGS,
    lake_reports.route_day_conditions: lake_sql.ROUTE_DAY_CONDITIONS,
    sales_flow.clean_sales_stores: sales_sql.CLEAN_SALES_STORES,
    sales_flow.clean_sales_website: sales_sql.CLEAN_SALES_WEBSITE,
    sales_flow.clean_sales_vendors: sales_sql.CLEAN_SALES_VENDORS,
    sales_flow.sales_all_channels: sales_sql.SALES_ALL_CHANNELS,
    sales_flow.sales_transform_flow: sales_sql.SALES_TRANSFORM_FLOW,
    upkeep.website_day_refresh: sales_sql.WEBSITE_DAY_REFRESH,
    upkeep.sales_incremental_merge: sales_sql.SALES_INCREMENTAL_MERGE,
    sales_reports.sales_period_totals: sales_sql.SALES_PERIOD_TOTALS,
    sales_reports.store_sales_ranking: sales_sql.STORE_SALES_RANKING,
    sales_reports.top_routes_by_store: sales_sql.TOP_ROUTES_BY_STORE,
    sales_reports.sales_during_closures: sales_sql.SALES_DURING_CLOSURES,
    sales_reports.climber_route_history: sales_sql.CLIMBER_ROUTE_HISTORY,
    sales_reports.map_ids_large_lookup: sales_sql.MAP_IDS_LARGE_LOOKUP,
    triggers.downstream_triggers: run_sql.DOWNSTREAM_TRIGGERS,
    triggers.unanswered_triggers: run_sql.UNANSWERED_TRIGGERS,
    triggers.run_trigger_chains: run_sql.RUN_TRIGGER_CHAINS,
    triggers.missed_hourly_runs: run_sql.MISSED_HOURLY_RUNS,
    status.run_status_notifications: run_sql.RUN_STATUS_NOTIFICATIONS,
    status.flow_incidents: run_sql.FLOW_INCIDENTS,
    health.flow_run_health: run_sql.FLOW_RUN_HEALTH,
    history.run_history_upsert: run_sql.RUN_HISTORY_UPSERT,
}


@pytest.mark.filterwarnings("ignore::tarnworks.operators.schema.SchemaWarning")
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dirs, job):
    assert_job_matches_sql(spark, job, JOBS[job], data_dirs)
