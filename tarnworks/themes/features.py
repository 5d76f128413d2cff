"""Feature extraction for the trained models: the distinct terms of one overview per film."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.text import terms


def deduplicate_overviews(films: DataFrame) -> DataFrame:
    """Return one overview per id, keeping the first in code point order."""
    valid_films = films.filter(F.isnotnull("id") & F.isnotnull("overview"))
    return valid_films.groupBy("id").agg(F.min("overview").alias("overview"))


def with_terms(films: DataFrame) -> DataFrame:
    """Add a terms column holding the distinct terms of the full overview."""
    return films.withColumn(
        "terms", F.array_distinct(terms(F.coalesce("overview", F.lit(""))))
    )
