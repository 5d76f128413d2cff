"""The flow that builds, validates and writes all film tables, plus standalone per-table jobs.

Each job writes its table to `target`, or to a new namespace in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tarnworks.films import catalogue
from tarnworks.films.dashboard import run_dashboard
from tarnworks.films.load import read_catalogue_tables, run_film_load
from tarnworks.operators.expectations import (
    count_greater_than,
    less_than_or_equal,
    not_empty,
    not_null,
)
from tarnworks.plans.chain import run_chain
from tarnworks.plans.flow import (
    Component,
    FlowRun,
    as_load_namespace,
    build_standalone,
    run_flow,
)
from tarnworks.runs.events import FILM_FLOW, LOAD_FLOW, METRICS_FLOW
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table
from tarnworks.themes.summaries import Summariser, build_theme_components

HAS_ROWS = count_greater_than(0)

MAP_GENRES = Component(
    "map_genres",
    catalogue.with_genre_lists,
    inputs=("read_films", "read_genres"),
    tests=(
        not_null("overview"),
        not_null("release_date"),
        not_empty("original_title"),
        HAS_ROWS,
    ),
)
# Pass-through copy that verifies the array columns of map_genres can be read back and written.
TEST_LOAD = Component("test_load", lambda df: df, inputs=("map_genres",))
GENRES_BY_DECADE = Component(
    "genres_by_decade",
    catalogue.rank_genres_by_decade,
    inputs=("map_genres",),
    tests=(not_null("decade"), not_null("genre_name"), HAS_ROWS),
)
TOP_GENRE_BY_DECADE = Component(
    "top_genre_by_decade",
    catalogue.leading_genres,
    inputs=("genres_by_decade",),
    tests=(
        not_null("decade"),
        not_null("genre_rank"),
        less_than_or_equal("genre_rank", 1),
        HAS_ROWS,
    ),
)
FILMS_BY_LANGUAGE = Component(
    "films_by_language",
    catalogue.count_by_language,
    inputs=("read_films", "read_languages"),
)
RELEASE_TRENDS = Component(
    "release_trends",
    catalogue.count_releases,
    inputs=("read_films",),
    tests=(HAS_ROWS,),
)
TOP_POPULAR_FILMS = Component(
    "top_popular_films",
    catalogue.most_popular_by_century,
    inputs=("read_films",),
    tests=(
        not_null("title"),
        less_than_or_equal("film_rank", catalogue.FILMS_PER_CENTURY),
        HAS_ROWS,
    ),
)


def run_film_transform(
    load_namespace: Namespace,
    target: Namespace,
    run_id: str | None = None,
    strict: bool = False,
    summariser: Summariser | None = None,
) -> FlowRun:
    """Build all nine film tables from the load flow's output tables."""
    components = [
        MAP_GENRES,
        TEST_LOAD,
        GENRES_BY_DECADE,
        TOP_GENRE_BY_DECADE,
        FILMS_BY_LANGUAGE,
        RELEASE_TRENDS,
        TOP_POPULAR_FILMS,
        *build_theme_components(summariser),
    ]
    return run_flow(components, target, load_namespace, run_id, strict)


def run_film_chain(
    root: str,
    load_namespace: Namespace,
    target: Namespace,
    run_id: str | None = None,
    strict: bool = False,
) -> None:
    """Run the CSV load, transform and dashboard metrics flows in order, stopping on failure."""
    flows = {
        LOAD_FLOW: lambda flow_run_id: run_film_load(
            root, load_namespace, flow_run_id, strict
        ),
        FILM_FLOW: lambda flow_run_id: run_film_transform(
            load_namespace, target, flow_run_id, strict
        ),
        METRICS_FLOW: lambda flow_run_id: run_dashboard(
            read_catalogue_tables(load_namespace), target, flow_run_id, True
        ),
    }
    run_chain(flows, LOAD_FLOW, load_namespace, run_id)


def film_transform_flow(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Run the film transform flow and return the row count of each output table."""
    load_namespace = as_load_namespace(
        spark, data_dir, ("films", "genres", "languages")
    )
    run = run_film_transform(
        load_namespace, target or Namespace.scratch(spark, "film_transform")
    )
    return run.components().select("component", "row_count")


def map_genres(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Write films that have a release date and overview, with arrays of genre ids and names."""
    films_df = read_table(spark, tables, "films")
    genres_df = read_table(spark, tables, "genres")
    return build_standalone(MAP_GENRES, films_df, genres_df, target=target)


def genres_by_decade(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Write each decade's genres, ranked by their count of distinct original titles."""
    return build_standalone(
        GENRES_BY_DECADE, catalogue.read_films_with_genres(spark, tables), target=target
    )


def top_genre_by_decade(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Write the top-ranked genre of each decade."""
    ranked_df = catalogue.rank_genres_by_decade(
        catalogue.read_films_with_genres(spark, tables)
    )
    return build_standalone(TOP_GENRE_BY_DECADE, ranked_df, target=target)


def films_by_language(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Write the number of distinct films per language name."""
    films_df = read_table(spark, tables, "films")
    languages_df = read_table(spark, tables, "languages")
    return build_standalone(FILMS_BY_LANGUAGE, films_df, languages_df, target=target)


def release_trends(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Write the number of releases per year, per decade and per month of the year."""
    return build_standalone(
        RELEASE_TRENDS, read_table(spark, tables, "films"), target=target
    )


def top_popular_films(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Write the ten most popular films of each century."""
    return build_standalone(
        TOP_POPULAR_FILMS, read_table(spark, tables, "films"), target=target
    )
