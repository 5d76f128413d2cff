"""Build the document corpus for the theme jobs and compute document frequencies.

A document is a film with a release date and an overview; duplicate rows count separately. A term
is a sequence of four or more letters in the lower-cased overview.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnworks.films.catalogue import filter_films_with_overview
from tarnworks.functions.dates import decade_of
from tarnworks.functions.text import terms
from tarnworks.operators.aggregates import grand_total
from tarnworks.sources.tables import Tables, read_table

# A term found in more than 1/N of the documents is a stopword: too common to indicate a theme.
STOPWORD_FREQUENCY_DIVISOR = 10


def build_documents(films: DataFrame) -> DataFrame:
    """Return the id, title, decade, overview and terms of each document."""
    return filter_films_with_overview(films).select(
        "id",
        "title",
        decade_of("release_date").alias("decade"),
        "overview",
        terms("overview").alias("terms"),
    )


def read_documents(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read the films table and convert it to documents."""
    return build_documents(read_table(spark, tables, "films"))


def count_terms(documents: DataFrame) -> DataFrame:
    """Count the documents containing each term per decade, as film_count."""
    return (
        documents.select("decade", F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("decade", "term")
        .agg(F.count("*").alias("film_count"))
    )


def count_theme_terms(documents: DataFrame) -> DataFrame:
    """Return `count_terms` without stopwords. Each term's window has only one row per decade."""
    document_frequency = F.sum("film_count").over(Window.partitionBy("term"))
    return (
        count_terms(documents)
        .withColumn("in_all_decades", document_frequency)
        .filter(
            F.col("in_all_decades") * STOPWORD_FREQUENCY_DIVISOR
            <= grand_total(documents, F.count("*"))
        )
        .drop("in_all_decades")
    )
