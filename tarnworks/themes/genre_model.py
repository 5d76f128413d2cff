"""Train a classifier on overviews to suggest a genre for films with empty or unknown genres.

The model is naive Bayes over all terms, with no minimum frequency. It is stored in two tables
rather than in memory: one with a row per genre, and one with a row per term holding its weight for
each genre in which it occurs.
"""

from math import log

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tarnworks.functions.lists import parse_id_list
from tarnworks.operators.aggregates import grand_total
from tarnworks.operators.joins import lookup_join
from tarnworks.session import checkpoint
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table
from tarnworks.themes.features import deduplicate_overviews, with_terms

GENRES_TABLE = "genre_model_genres"
TERMS_TABLE = "genre_model_terms"
REPORT_TABLE = "genre_model_report"

HOLDOUT_MODULUS = 5

# Pseudocount added to each term, split across genres in proportion to their total term counts.
SMOOTHING = 10.0


def train_genre_model(films: DataFrame, target: Namespace) -> None:
    """Train and save a model from films with terms and genres, one example per film and genre."""
    examples = films.select("terms", F.explode("genres").alias("genre"))
    count_aggs = F.count("*").alias("film_count"), F.sum(F.size("terms")).alias(
        "term_count"
    )
    genre_counts = checkpoint(examples.groupBy("genre").agg(*count_aggs))
    grouped_terms = examples.select("genre", F.explode("terms").alias("term")).groupBy(
        "term", "genre"
    )
    # With this smoothing a term is equally likely in all genres that lack it, so those need no row.
    pseudocount = (
        SMOOTHING * F.col("term_count") / grand_total(genre_counts, F.sum("term_count"))
    )
    term_weights = lookup_join(grouped_terms.count(), genre_counts, ["genre"]).select(
        "term", F.struct("genre", F.log1p(F.col("count") / pseudocount)).alias("entry")
    )
    evidence = F.map_from_entries(F.collect_list("entry")).alias("evidence")
    target.replace(TERMS_TABLE, term_weights.groupBy("term").agg(evidence))
    target.replace(GENRES_TABLE, genre_counts)


def suggest_genres(films: DataFrame, namespace: Namespace) -> DataFrame:
    """Add predicted_genre using the saved model. Each film needs a unique id and an overview."""
    return films.join(_predict_genres(with_terms(films), namespace), "id", "left")


def predict_film_genre(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Train on 80% of the labelled films and predict a genre for every film.

    Saves the model and the genre_model_report table, which compares its hit rate on the 20%
    holdout set with a baseline that always predicts the most common genre.
    """
    films = read_table(spark, tables, "films")
    films = checkpoint(_with_labels(films, read_table(spark, tables, "genres")))
    training_set = films.filter(F.col("labelled") & ~F.col("held_out"))
    if training_set.isEmpty():
        predictions = films.withColumn("predicted_genre", F.lit(None).cast("string"))
    else:
        target = target or Namespace.scratch(spark, "genre_model")
        train_genre_model(training_set, target)
        predictions = checkpoint(
            films.drop("terms").join(_predict_genres(films, target), "id")
        )
        baseline_genre = _load_model_genres(target)[0].genre
        target.replace(
            REPORT_TABLE,
            _compute_hit_rates(predictions.filter("held_out"), baseline_genre),
        )
    return predictions.select("id", "labelled", "held_out", "predicted_genre")


def _load_model_genres(namespace: Namespace) -> list[Row]:
    """Collect the model's genres, most common first. The genre list is small and fixed."""
    return (
        namespace.table(GENRES_TABLE).orderBy(F.desc("film_count"), "genre").collect()
    )


def _predict_genres(films: DataFrame, namespace: Namespace) -> DataFrame:
    """Predict the most probable genre per id from its terms. Ties go to the last in sort order."""
    scores = (
        F.struct(
            (log(film_count) + F.zeroifnull(F.sum(F.col("evidence")[genre]))).alias(
                "score"
            ),
            F.lit(genre).alias("genre"),
        )
        for genre, film_count, _ in _load_model_genres(namespace)
    )
    terms = films.select("id", F.explode_outer("terms").alias("term"))
    return (
        lookup_join(terms, namespace.table(TERMS_TABLE), ["term"], "left")
        .groupBy("id")
        .agg(F.array_max(F.array(*scores)).genre.alias("predicted_genre"))
    )


def _with_labels(films: DataFrame, genres: DataFrame) -> DataFrame:
    film_genres = films.select(
        "id", F.explode(parse_id_list("genre_ids")).alias("genre_id")
    ).dropna()
    genre_names = genres.select(F.col("id").alias("genre_id"), "name").dropna()
    labels = (
        lookup_join(film_genres, genre_names, ["genre_id"])
        .groupBy("id")
        .agg(F.collect_set("name").alias("genres"))
    )
    is_labelled = F.isnotnull("genres")
    is_held_out = is_labelled & (F.pmod(F.xxhash64("id"), F.lit(HOLDOUT_MODULUS)) == 0)
    return with_terms(deduplicate_overviews(films).join(labels, "id", "left")).select(
        "id",
        "terms",
        "genres",
        is_labelled.alias("labelled"),
        is_held_out.alias("held_out"),
    )


def _compute_hit_rates(holdout_set: DataFrame, baseline_genre: str) -> DataFrame:
    return holdout_set.agg(
        F.count("*").alias("held_out_films"),
        F.avg(F.array_contains("genres", F.col("predicted_genre")).cast("int")).alias(
            "hit_rate"
        ),
        F.lit(baseline_genre).alias("commonest_genre"),
        F.avg(F.array_contains("genres", baseline_genre).cast("int")).alias(
            "commonest_genre_hit_rate"
        ),
    )
