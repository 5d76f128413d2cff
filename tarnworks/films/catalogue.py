"""DataFrame transformations that build the film catalogue's analytical tables.

release_date may be a raw string or a date; a string is valid only if it parses strictly as a date.
Titles and names are compared exactly, and every ranking has explicit tie-breakers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.films.load import parse_release_date
from tarnworks.functions.dates import decade_of
from tarnworks.functions.lists import parse_id_list
from tarnworks.operators.aggregates import count_by_period
from tarnworks.operators.id_lists import map_ids
from tarnworks.operators.joins import lookup_join
from tarnworks.operators.ranking import rank_within_groups, top_n_per_group
from tarnworks.sources.tables import Tables, read_table

# Inclusive range of release years for each century.
CENTURIES = {"20th": (1900, 1999), "21st": (2000, 2025)}
FILMS_PER_CENTURY = 10


def filter_films_with_overview(films: DataFrame) -> DataFrame:
    """Return films with a valid release date and a non-null overview.

    Empty overviews and duplicate rows are kept.
    """
    return parse_release_date(films).filter(
        F.isnotnull("release_date") & F.isnotnull("overview")
    )


def with_genre_lists(films: DataFrame, genres: DataFrame) -> DataFrame:
    """Apply `filter_films_with_overview`, parse genre_ids to an array and map the ids to names."""
    parsed = filter_films_with_overview(films).select(
        "overview",
        "release_date",
        "original_title",
        parse_id_list("genre_ids").alias("genre_ids"),
    )
    return map_ids(parsed, "genre_ids", genres, "id", "name", "genre_name")


def read_films_with_genres(spark: SparkSession, tables: Tables) -> DataFrame:
    """Apply `with_genre_lists` to the input tables, for jobs without the materialized table."""
    films = read_table(spark, tables, "films")
    genres = read_table(spark, tables, "genres")
    return with_genre_lists(films, genres)


def explode_genres(films_with_genres: DataFrame) -> DataFrame:
    """Explode `with_genre_lists` output to (decade, genre_name, original_title) rows.

    Null genre names are dropped.
    """
    # With plain explode, Spark infers a non-empty filter that evaluates the array two more times.
    return films_with_genres.select(
        decade_of("release_date").alias("decade"),
        F.explode_outer("genre_name").alias("genre_name"),
        "original_title",
    ).filter(F.isnotnull("genre_name"))


def count_titles_by_decade_and_genre(films_with_genres: DataFrame) -> DataFrame:
    """Count distinct original titles per decade and genre, as film_count."""
    return (
        explode_genres(films_with_genres)
        .groupBy("decade", "genre_name")
        .agg(F.count_distinct("original_title").alias("film_count"))
    )


def rank_genres_by_decade(films_with_genres: DataFrame) -> DataFrame:
    """Rank genres within each decade by distinct title count."""
    order_by = [F.desc("film_count"), "genre_name"]
    return rank_within_groups(
        count_titles_by_decade_and_genre(films_with_genres),
        ["decade"],
        order_by,
        "genre_rank",
    )


def leading_genres(ranked_genres: DataFrame) -> DataFrame:
    """Return the top genre per decade from the output of `rank_genres_by_decade`."""
    return ranked_genres.filter(F.col("genre_rank") == 1)


def count_by_language(films: DataFrame, languages: DataFrame) -> DataFrame:
    """Count distinct films per language name.

    Codes that share a name are grouped together, and unmatched codes are dropped.
    """
    language_lookup = languages.select(
        F.col("alpha2").alias("original_language"), F.col("english").alias("language")
    )
    return (
        lookup_join(
            films.select("original_language", "id"),
            language_lookup,
            ["original_language"],
        )
        .groupBy("language")
        .agg(F.count_distinct("id").alias("film_count"))
    )


def count_releases(films: DataFrame) -> DataFrame:
    """Count films with a valid release date by year, decade and month of year, in one table."""
    return count_by_period(parse_release_date(films), "release_date")


def most_popular_by_century(films: DataFrame, n: int = FILMS_PER_CENTURY) -> DataFrame:
    """Return the `n` most popular films of each century.

    Null popularity sorts first, matching descending order in warehouse SQL.
    """
    years = [year for bounds in CENTURIES.values() for year in bounds]
    century = F.coalesce(
        *(
            F.when(F.year("release_date").between(*bounds), name)
            for name, bounds in CENTURIES.items()
        )
    )
    candidates = (
        parse_release_date(films)
        .filter(
            F.col("release_date").between(
                date(min(years), 1, 1), date(max(years), 12, 31)
            )
        )
        .withColumn("century", century)
    )
    order_by = [
        F.desc_nulls_first("popularity"),
        *map(F.asc_nulls_last, ("id", "title", "overview")),
    ]
    ranked = top_n_per_group(candidates, ["century"], order_by, n, "film_rank")
    return ranked.select("title", "overview", "century", "film_rank")
