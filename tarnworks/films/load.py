"""The flow that loads the film, genre and language CSV files into tables."""

from pyspark.sql import DataFrame

from tarnworks.functions.dates import strict_date
from tarnworks.operators.expectations import count_greater_than, not_null
from tarnworks.plans.flow import Component, FlowRun, build_standalone, run_flow
from tarnworks.sources.files import Source, read_source
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import table_schema

REQUIRED_COLUMNS = {
    "films": ("original_title",),
    "genres": ("id", "name"),
    "languages": ("english",),
}


def catalogue_source(root: str, name: str) -> Source:
    """films.csv, genres.csv or languages.csv below the root.

    Quoted fields may span lines, so a file is read by one task. A large catalogue comes as a
    folder of that name with many files.
    """
    tests = (count_greater_than(0), *map(not_null, REQUIRED_COLUMNS[name]))
    schema = table_schema(name)
    return Source(
        f"read_{name}", root, f"{name}.csv", schema, "csv", required=True, tests=tests
    )


def parse_release_date(films_df: DataFrame) -> DataFrame:
    """Strictly parse a string release_date column as a date. Invalid values become null."""
    if dict(films_df.dtypes).get("release_date") != "string":
        return films_df
    return films_df.withColumn("release_date", strict_date("release_date"))


def load_film_table(root: str, target: Namespace) -> DataFrame:
    """Load, validate and return only the read_films table, preserving free-text fields."""
    return build_standalone(_build_load_component(root, "films", target), target=target)


def run_film_load(
    root: str, target: Namespace, run_id: str | None = None, strict: bool = False
) -> FlowRun:
    """Load and validate read_films, read_genres and read_languages. No rows are dropped."""
    components = [
        _build_load_component(root, name, target) for name in REQUIRED_COLUMNS
    ]
    return run_flow(components, target, run_id=run_id, strict=strict)


def read_catalogue_tables(load_namespace: Namespace) -> dict[str, DataFrame]:
    """Return the load flow's tables, keyed by the input names that film and theme jobs expect."""
    return {name: load_namespace.table(f"read_{name}") for name in REQUIRED_COLUMNS}


def _build_load_component(root: str, name: str, target: Namespace) -> Component:
    source = catalogue_source(root, name)

    def read() -> DataFrame:
        return parse_release_date(read_source(target.spark, source))

    return Component(source.table, read, tests=source.tests)
