"""Summarise each decade's most common themes in prose, citing example films."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.functions.dates import format_decade
from tarnworks.functions.lists import collect_sorted_list
from tarnworks.operators.expectations import not_null
from tarnworks.operators.ranking import rank_within_groups
from tarnworks.plans.flow import Component, build_standalone
from tarnworks.session import checkpoint
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table
from tarnworks.themes.documents import build_documents, count_theme_terms

THEMES_PER_DECADE = 7
THEMES_WITH_EXAMPLES = 4

# Templates for the two sentences of a summary.
LEADING_THEMES_TEMPLATE = "The %s saw a range of movie themes, including %s."
OTHER_THEMES_TEMPLATE = "Other themes included %s."


def summarise_with_films(films: DataFrame) -> DataFrame:
    """Return the themes, summary and cited titles for each decade that has documents.

    Themes are the top terms by document frequency, excluding stopwords, with ties broken in code
    point order. Each of the top four cites up to two distinct titles, selected by hash. A decade
    with no themes gets an empty summary.
    """
    documents = build_documents(films)
    join_keys = ["decade", "term"]
    counts = count_theme_terms(documents)
    order = [F.desc("film_count"), "term"]
    themes = checkpoint(
        rank_within_groups(counts, ["decade"], order, "place", THEMES_PER_DECADE)
    )
    # Safe to broadcast: years have four digits, so this has at most 3,600 rows.
    leading_themes = F.broadcast(themes.filter(F.col("place") <= THEMES_WITH_EXAMPLES))
    sample_key = F.struct(F.md5(F.concat("term", "title")), "title")
    examples = (
        documents.filter(F.col("title") != "")
        .select("decade", "title", F.explode("terms").alias("term"))
        .join(leading_themes, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(
            F.array_distinct(
                F.array(F.min(sample_key).title, F.max(sample_key).title)
            ).alias("titles")
        )
    )
    citation = F.concat(F.lit(' ("'), F.array_join("titles", '" and "'), F.lit('")'))
    phrase = F.concat("term", F.coalesce(citation, F.lit("")))

    def collect_by_rank(value: Column) -> Column:
        return F.array_compact(collect_sorted_list(value, ["place"]))

    decades = (
        documents.select("decade")
        .distinct()
        .join(themes.join(examples, join_keys, "left"), "decade", "left")
        .groupBy("decade")
        .agg(
            collect_by_rank(F.col("term")).alias("themes"),
            collect_by_rank(phrase).alias("phrases"),
            F.flatten(collect_by_rank(F.col("titles"))).alias("cited_titles"),
        )
    )
    leading_phrases = F.slice("phrases", 1, THEMES_WITH_EXAMPLES)
    other_phrases = F.slice("phrases", THEMES_WITH_EXAMPLES + 1, THEMES_PER_DECADE)
    opening = F.format_string(
        LEADING_THEMES_TEMPLATE, format_decade("decade"), _format_list(leading_phrases)
    )
    closing = F.format_string(OTHER_THEMES_TEMPLATE, _format_list(other_phrases))
    sentences = F.when(F.size(leading_phrases) > 0, opening), F.when(
        F.size(other_phrases) > 0, closing
    )
    summary = F.concat_ws(" ", *sentences)
    return decades.select("decade", "themes", summary.alias("summary"), "cited_titles")


SUMMARIES_WITH_FILMS = Component(
    "decade_summaries_with_films",
    summarise_with_films,
    inputs=("read_films",),
    tests=(not_null("decade"), not_null("summary")),
)


def decade_summaries_with_films(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Write and validate each decade's summary with its example films."""
    return build_standalone(
        SUMMARIES_WITH_FILMS, read_table(spark, tables, "films"), target=target
    )


def _format_list(items: Column) -> Column:
    """Format an array as 'a', 'a and b', or 'a, b, and c'."""
    all_but_last = F.array_join(
        F.slice(items, 1, F.greatest(F.size(items) - 1, F.lit(0))), ", "
    )
    comma_separated = F.concat(
        all_but_last, F.lit(", and "), F.try_element_at(items, F.lit(-1))
    )
    return F.when(F.size(items) > 2, comma_separated).otherwise(
        F.array_join(items, " and ")
    )
