"""Summarise themes in three stages: per sampled film, per decade, and across all decades.

A summariser is any function that maps an instruction and a text column to a text column, such as a
Pandas UDF that calls a language model. The default extracts keywords and calls no external service.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnworks.functions.dates import format_decade
from tarnworks.functions.lists import collect_sorted_list, find_duplicate_elements
from tarnworks.functions.text import TERM_PATTERN, extract_keywords, terms
from tarnworks.operators.aggregates import grand_total
from tarnworks.operators.expectations import not_null
from tarnworks.operators.ranking import sample_per_group, top_n_per_group
from tarnworks.plans.flow import Component, build_standalone
from tarnworks.session import checkpoint
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table
from tarnworks.themes.documents import build_documents, read_documents

Summariser = Callable[[Column, Column], Column]

# Limits on the summariser's input per decade: sample size and length in characters.
FILMS_PER_DECADE = 100
MAX_DIGEST_LENGTH = 9000
DEFAULT_SEED = 42

# The default summariser treats terms in more than 1/N of the sampled overviews as stopwords.
KEYWORDS_PER_SUMMARY = 8
SAMPLE_STOPWORD_FREQUENCY_DIVISOR = 30

# The instruction prepended to the text at each stage.
FILM_INSTRUCTION = "State the main themes of the film with this overview: "
DECADE_INSTRUCTION = (
    "Given the following list of movie themes from the %s, "
    "summarize the most common themes of this decade: "
)
EVOLUTION_INSTRUCTION = "Tell how film themes changed over these decades, with the main shifts and what recurs: "


def make_keyword_summariser(stopwords: Column | None = None) -> Summariser:
    """Create a summariser that returns the text's most frequent terms, avoiding stopwords."""

    def summarise(_instruction: Column, text: Column) -> Column:
        keywords = F.array_join(
            extract_keywords(text, KEYWORDS_PER_SUMMARY, stopwords), ", "
        )
        # Fall back to the raw text: lower-casing splits some words, e.g. with a dotted capital I.
        return F.coalesce(
            F.nullif(keywords, F.lit("")), F.regexp_extract(text, TERM_PATTERN, 0)
        )

    return summarise


def build_decade_digests(sample: DataFrame, text_column: str) -> DataFrame:
    """Return each decade's num_films and its texts, concatenated in title order and truncated."""
    concatenated = F.array_join(collect_sorted_list(text_column, ["title"]), "; ")
    return sample.groupBy("decade").agg(
        F.count("*").alias("num_films"),
        F.left(concatenated, F.lit(MAX_DIGEST_LENGTH)).alias("digest"),
    )


def summarise_decades(
    films: DataFrame, summariser: Summariser | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Summarise each decade from the summaries of a random sample of its films.

    Sampling happens first, so the summariser's workload does not grow with the catalogue. The
    sample depends only on the films and the seed, not on row order or partitioning.
    """
    sample = checkpoint(_sample_documents(build_documents(films).drop("terms"), seed))
    summarise = summariser or make_keyword_summariser(F.col("filler"))
    stopwords = grand_total(_find_stopwords(sample), F.collect_list("term"))
    themes = summarise(F.lit(FILM_INSTRUCTION), F.col("overview"))
    film_summaries = sample.withColumn("filler", stopwords).withColumn("themes", themes)
    summary = summarise(_format_decade_instruction(), F.col("digest"))
    return (
        build_decade_digests(film_summaries, "themes")
        .withColumn("filler", stopwords)
        .select(
            "decade",
            F.left(summary, F.lit(MAX_DIGEST_LENGTH)).alias("decade_themes_summary"),
            "num_films",
        )
    )


def summarise_evolution(
    decades: DataFrame, summariser: Summariser | None = None
) -> DataFrame:
    """Reduce the per-decade rows of `summarise_decades` to one summary of how themes changed."""
    if summariser is None:
        return _describe_theme_evolution(decades).toDF(
            "overall_theme_evolution_summary"
        )
    entry = F.concat(format_decade("decade"), F.lit(": "), "decade_themes_summary")
    timeline = decades.agg(
        F.array_join(collect_sorted_list(entry, ["decade"]), " ").alias("timeline")
    )
    summary = summariser(F.lit(EVOLUTION_INSTRUCTION), F.col("timeline"))
    return timeline.select(summary.alias("overall_theme_evolution_summary"))


def build_theme_components(
    summariser: Summariser | None = None,
) -> tuple[Component, Component]:
    """Build the flow components for the decade summaries and the downstream evolution summary."""
    return (
        Component(
            "themes_by_decade",
            partial(summarise_decades, summariser=summariser),
            inputs=("read_films",),
            tests=(not_null("decade"), not_null("decade_themes_summary")),
        ),
        Component(
            "theme_evolution_summary",
            partial(summarise_evolution, summariser=summariser),
            inputs=("themes_by_decade",),
            tests=(not_null("overall_theme_evolution_summary"),),
        ),
    )


def themes_by_decade(
    spark: SparkSession,
    tables: Tables,
    target: Namespace | None = None,
    summariser: Summariser | None = None,
) -> DataFrame:
    """Write a summary of each decade's themes."""
    decade_component, _ = build_theme_components(summariser)
    return build_standalone(
        decade_component, read_table(spark, tables, "films"), target=target
    )


def theme_evolution_summary(
    spark: SparkSession,
    tables: Tables,
    target: Namespace | None = None,
    summariser: Summariser | None = None,
) -> DataFrame:
    """Write a single summary of how film themes changed over the decades."""
    decade_component, evolution_component = build_theme_components(summariser)
    decades = decade_component.build(read_table(spark, tables, "films"))
    return build_standalone(evolution_component, decades, target=target)


def sample_films_per_decade(
    spark: SparkSession,
    tables: Tables,
    size: int = FILMS_PER_DECADE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each decade's documents uniformly. Deterministic for the same documents and seed."""
    candidates = read_documents(spark, tables).select("decade", "id", "title")
    sample = sample_per_group(candidates, ["decade"], size, seed, "sample_rank")
    return sample.select("decade", "sample_rank", "id", "title")


def decade_theme_prompts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build each decade's summariser prompt from a sample that any SQL engine can reproduce."""
    film_id = F.coalesce(F.col("id").cast("string"), F.lit(""))
    sample_key = F.md5(F.concat(film_id, F.lit(":"), "overview")).alias("draw")
    candidates = read_documents(spark, tables).select(
        "decade", "title", "overview", sample_key
    )
    order = ["draw", F.asc_nulls_last("title")]
    sample = top_n_per_group(candidates, ["decade"], order, FILMS_PER_DECADE, "place")
    prompt = F.concat(_format_decade_instruction(), "digest")
    return build_decade_digests(sample, "overview").select(
        "decade", "num_films", prompt.alias("prompt")
    )


def _format_decade_instruction() -> Column:
    return F.format_string(DECADE_INSTRUCTION, format_decade("decade"))


def _sample_documents(documents: DataFrame, seed: int) -> DataFrame:
    """Sample row hashes and join back to the documents to avoid shuffling unsampled overviews."""
    keyed = documents.withColumn("digest", F.xxhash64(*documents.columns))
    row_hashes = keyed.select("decade", "digest")
    sampled_hashes = sample_per_group(
        row_hashes, ["decade"], FILMS_PER_DECADE, seed, "place"
    )
    # Safe to broadcast: years have four digits, so the sample has at most 90,000 rows.
    matched = keyed.join(F.broadcast(sampled_hashes), ["decade", "digest"])
    return matched.dropDuplicates(["decade", "place"]).drop("digest")


def _find_stopwords(sample: DataFrame) -> DataFrame:
    return (
        sample.select(F.explode(F.array_distinct(terms("overview"))).alias("term"))
        .groupBy("term")
        .count()
        .where(
            F.col("count") * SAMPLE_STOPWORD_FREQUENCY_DIVISOR
            > grand_total(sample, F.count("*"))
        )
    )


def _describe_theme_evolution(decades: DataFrame) -> DataFrame:
    """Describe the keywords added and removed in each decade, and those that recur."""

    def format_clause(template: str, words: Column) -> Column:
        return F.when(
            F.size(words) > 0, F.format_string(template, F.array_join(words, ", "))
        )

    previous_themes = F.coalesce(
        F.lag("themes").over(Window.orderBy("decade")), F.array()
    )
    decade_themes = decades.select(
        "decade", F.array_distinct(terms("decade_themes_summary")).alias("themes")
    ).withColumn("before", previous_themes)
    changes = F.concat_ws(
        " and ",
        format_clause("bring %s", F.array_except("themes", "before")),
        format_clause("leave behind %s", F.array_except("before", "themes")),
    )
    sentence = F.when(
        changes != "", F.format_string("The %s %s.", format_decade("decade"), changes)
    )
    summary = F.concat_ws(
        " ",
        collect_sorted_list(sentence, ["decade"]),
        format_clause(
            "Recurring motifs: %s.",
            find_duplicate_elements(F.flatten(F.collect_list("themes"))),
        ),
    )
    return decade_themes.agg(
        F.coalesce(F.nullif(summary, F.lit("")), F.lit("No themes were found."))
    )
