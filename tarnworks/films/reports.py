"""Additional catalogue reports: rankings, the genre bridge table and lookup integrity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnworks.films.catalogue import explode_genres, read_films_with_genres
from tarnworks.films.load import parse_release_date
from tarnworks.functions.dates import format_decade
from tarnworks.functions.lists import parse_id_list
from tarnworks.operators.expectations import (
    count_equal,
    count_greater_than,
    less_than_or_equal,
    not_empty,
    not_null,
    run_expectations,
)
from tarnworks.operators.joins import lookup_join
from tarnworks.operators.ranking import rank_within_groups
from tarnworks.operators.schema import conform, union_with_label
from tarnworks.operators.sketches import distinct_sketch, estimate_distinct_by_period
from tarnworks.sources.tables import Tables, read_table

FILMS_PER_LANGUAGE_AND_YEAR = 5

LISTING_SCHEMA = "OVERVIEW string, ORIGINAL_TITLE string, ID bigint, GENRE_NAME array<string>, TAGLINE string"

RAW_FILM_TESTS = (
    not_null("title"),
    not_null("original_title"),
    not_null("overview"),
    not_null("release_date"),
    not_empty("original_title"),
    less_than_or_equal("popularity", 10),
    count_greater_than(0),
    count_equal(45),
)


def top_films_per_language_year(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the top five films by popularity per language code and year, with nulls last.

    Duplicate rows for a film count once, using the highest popularity.
    """
    films_df = (
        parse_release_date(read_table(spark, tables, "films"))
        .filter(
            F.isnotnull("id")
            & F.isnotnull("original_language")
            & F.isnotnull("release_date")
        )
        .groupBy("original_language", F.year("release_date").alias("year"), "id")
        .agg(F.max("popularity").alias("popularity"))
    )
    group_keys = ["original_language", "year"]
    order_by = [F.desc_nulls_last("popularity"), "id"]
    ranked_df = rank_within_groups(
        films_df, group_keys, order_by, "film_rank", FILMS_PER_LANGUAGE_AND_YEAR
    )
    return ranked_df.select(*group_keys, "film_rank", "id", "popularity")


def film_genre_pairs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the bridge table: one row per film, genre id and position, keeping unmatched ids."""
    exploded_df = read_table(spark, tables, "films").select(
        F.col("id").alias("film_id"),
        F.posexplode(parse_id_list("genre_ids")).alias("offset", "genre_id"),
    )
    genres_df = read_table(spark, tables, "genres").toDF("genre_id", "genre_name")
    return lookup_join(exploded_df, genres_df, ["genre_id"], "left").select(
        "film_id", (F.col("offset") + 1).alias("position"), "genre_id", "genre_name"
    )


def unmatched_lookup_keys(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return genre ids and language codes missing from the lookup tables, with film row counts."""
    films_df = read_table(spark, tables, "films")

    def find_unmatched_keys(
        keys_df: DataFrame, lookup_table: str, key_column: str
    ) -> DataFrame:
        lookup_df = read_table(spark, tables, lookup_table).select(
            F.col(key_column).alias("key")
        )
        counts_df = (
            keys_df.toDF("key")
            .dropna()
            .groupBy("key")
            .agg(F.count("*").alias("film_rows"))
        )
        unmatched_df = counts_df.join(lookup_df, "key", "left_anti")
        return unmatched_df.select(
            F.col("key").cast("string").alias("key_text"), "film_rows"
        )

    genre_ids_df = films_df.select(
        F.explode(F.array_distinct(parse_id_list("genre_ids")))
    )
    unmatched_by_kind = {
        "genre": find_unmatched_keys(genre_ids_df, "genres", "id"),
        "language": find_unmatched_keys(
            films_df.select("original_language"), "languages", "alpha2"
        ),
    }
    return union_with_label(unmatched_by_kind, "kind")


def conform_to_schema(spark: SparkSession, tables: Tables) -> DataFrame:
    """Conform the films to the listing schema, filling missing columns with typed defaults."""
    return conform(
        read_table(spark, tables, "films"), StructType.fromDDL(LISTING_SCHEMA)
    )


def film_test_suite(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run all five expectation types on the raw films in a single scan and return the results."""
    return run_expectations(read_table(spark, tables, "films"), RAW_FILM_TESTS)


def approx_genres_by_decade(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate distinct titles per genre, by decade and overall, without shuffling the titles."""
    sketches_df = (
        explode_genres(read_films_with_genres(spark, tables))
        .groupBy("genre_name", "decade")
        .agg(distinct_sketch("original_title").alias("titles"))
    )
    period = format_decade("decade")
    return estimate_distinct_by_period(
        sketches_df, "genre_name", period, "titles", "film_estimate"
    )
