"""Characteristic terms of each decade, extracted from the full text of all overviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.functions.dates import format_decade
from tarnworks.functions.lists import collect_sorted_list, find_duplicate_elements
from tarnworks.functions.text import sentences, terms
from tarnworks.operators.graph import compute_pagerank
from tarnworks.operators.joins import lookup_join
from tarnworks.operators.ranking import rank_within_groups
from tarnworks.operators.sketches import frequent_items
from tarnworks.session import checkpoint
from tarnworks.sources.tables import Tables, read_table
from tarnworks.themes.documents import count_terms, count_theme_terms, read_documents

TOP_TERMS = 10
DIGEST_TERMS = 5
SHIFTS_PER_DIRECTION = 5

KEYWORD_RANK_ITERATIONS = 10
KEYWORD_RANK_DAMPING = 0.85

FREQUENT_TERM_SHARE = 0.005
FREQUENT_TERM_TOLERANCE = 0.001


def decade_top_terms(
    spark: SparkSession, tables: Tables, n: int = TOP_TERMS
) -> DataFrame:
    """Return the top `n` theme terms of each decade by document frequency."""
    counts = count_theme_terms(read_documents(spark, tables))
    ranked = rank_within_groups(
        counts, ["decade"], [F.desc("film_count"), "term"], "term_rank", n
    )
    return ranked.select("decade", "term_rank", "term", "film_count")


def theme_evolution_digest(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return one row with a timeline of each decade's top five themes and the recurring themes."""
    themes = (
        decade_top_terms(spark, tables, DIGEST_TERMS)
        .groupBy("decade")
        .agg(collect_sorted_list("term", ["term_rank"]).alias("themes"))
    )
    entry = F.concat(
        format_decade("decade"), F.lit(": "), F.array_join("themes", ", "), F.lit(".")
    )
    recurring = find_duplicate_elements(F.flatten(F.collect_list("themes")))
    return themes.agg(
        F.count("*").cast("int").alias("decades"),
        F.array_join(collect_sorted_list(entry, ["decade"]), " ").alias("digest"),
        F.array_join(recurring, ", ").alias("recurring"),
    )


def decade_theme_shifts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the terms whose share of documents rose or fell most from the previous decade.

    Changes are compared as integer numerators over a common denominator, so ties are exact.
    """
    documents = read_documents(spark, tables)
    sizes = documents.groupBy("decade").agg(F.count("*").alias("size"))
    sizes = _with_previous_decade_count(sizes, [], "size").filter(
        "size > 0 AND size_before > 0"
    )
    counts = _with_previous_decade_count(count_terms(documents), ["term"], "film_count")

    def multiply(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18, 0)") * F.col(right).cast("decimal(18, 0)")

    gain = multiply("film_count", "size_before") - multiply("film_count_before", "size")
    # Safe to broadcast: four-digit years span at most 900 decades.
    changes = (
        counts.join(F.broadcast(sizes), "decade")
        .withColumn("gain", gain)
        .filter(F.col("gain") != 0)
        .withColumn(
            "direction", F.when(F.col("gain") > 0, "rising").otherwise("falling")
        )
    )
    keys = ["decade", "direction"]
    order_by = [F.abs("gain").desc(), "term"]
    change = F.col("gain").cast("double") / multiply("size", "size_before").cast(
        "double"
    )
    ranked = rank_within_groups(
        changes, keys, order_by, "shift_rank", SHIFTS_PER_DIRECTION
    )
    return ranked.select(*keys, "shift_rank", "term", change.alias("change"))


def overview_key_sentences(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the sentence of each document that best matches its decade's themes, with its score.

    A theme term's weight is its document frequency within the decade, and a sentence's score is
    the sum of the weights of its distinct terms. Scoring uses only numeric columns and terms; the
    text is joined back for the top-scoring sentence.
    """
    sentences_df = read_documents(spark, tables).select(
        "id", "decade", sentences("overview").alias("sentences")
    )
    # Generated IDs are only stable once materialized.
    documents = checkpoint(
        sentences_df.withColumns(
            {
                "document": F.monotonically_increasing_id(),
                "terms": F.transform(
                    "sentences", lambda text: F.array_distinct(terms(text))
                ),
            }
        )
    )
    weights = checkpoint(
        count_theme_terms(documents.withColumn("terms", F.flatten("terms")))
    )
    sentence_terms = documents.select(
        "document", "decade", F.posexplode("terms").alias("position", "in_sentence")
    ).select("document", "position", "decade", F.explode("in_sentence").alias("term"))
    scores = (
        lookup_join(sentence_terms, weights, ["decade", "term"])
        .groupBy("document", "position")
        .agg(F.sum("film_count").alias("score"))
    )
    best = rank_within_groups(
        scores, ["document"], [F.desc("score"), "position"], "place", limit=1
    )
    return (
        documents.filter(F.size("sentences") > 0)
        .join(best, "document", "left")
        .select(
            "id",
            "decade",
            F.get("sentences", F.zeroifnull("position")).alias("sentence"),
            F.zeroifnull("score").alias("score"),
        )
    )


def theme_keyword_rank(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each term's TextRank centrality in its decade's graph of adjacent terms."""
    n_pairs = F.greatest(F.size("terms") - 1, F.lit(0))
    bigrams = F.arrays_zip(
        F.slice("terms", 1, n_pairs).alias("term"),
        F.slice("terms", 2, n_pairs).alias("next_term"),
    )
    edges = read_documents(spark, tables).select("decade", F.inline(bigrams))
    scores = compute_pagerank(
        edges,
        ["decade"],
        "term",
        "next_term",
        KEYWORD_RANK_ITERATIONS,
        KEYWORD_RANK_DAMPING,
    )
    return scores.withColumnRenamed("node", "term")


def approx_frequent_terms(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate which terms make up at least 0.5% of all words, using bounded memory."""
    words = read_table(spark, tables, "films").select(
        F.explode(terms("overview")).alias("term")
    )
    return frequent_items(
        words, "term", FREQUENT_TERM_SHARE, FREQUENT_TERM_TOLERANCE, "count_estimate"
    )


def _with_previous_decade_count(
    counts: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    """Add the previous decade's count next to each count, filling a missing side with 0."""
    zero = F.lit(0).cast("bigint")
    prev_col = f"{count_col}_before"
    as_current = F.struct("decade", count_col, zero.alias(prev_col))
    as_previous = F.struct(
        (F.col("decade") + 10).alias("decade"),
        zero.alias(count_col),
        F.col(count_col).alias(prev_col),
    )
    return (
        counts.select(*keys, F.inline(F.array(as_current, as_previous)))
        .groupBy("decade", *keys)
        .agg(F.sum(count_col).alias(count_col), F.sum(prev_col).alias(prev_col))
    )
