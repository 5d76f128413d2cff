"""Cluster films into themes using only their overviews, assigning one theme per film."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnworks.functions.lists import collect_sorted_list
from tarnworks.operators.mixture import Mixture, fit_mixture
from tarnworks.operators.ranking import rank_within_groups
from tarnworks.session import checkpoint
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table
from tarnworks.themes.features import deduplicate_overviews, with_terms

# One row per theme: its ID, top terms, log_prior, and log_weights aligned with the term buckets.
MODEL_TABLE = "theme_model"

NUM_THEMES = 12
TERMS_PER_THEME = 5
TRAINING_ITERATIONS = 10
SEED = 42


def film_theme_clusters(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Fit up to twelve themes on all overviews, save the model and assign each film a theme."""
    target = target or Namespace.scratch(spark, "film_themes")
    films = with_terms(deduplicate_overviews(read_table(spark, tables, "films")))
    films = checkpoint(films.drop("overview")).filter(F.size("terms") > 0)
    mixture = fit_mixture(films, "terms", NUM_THEMES, TRAINING_ITERATIONS, SEED)
    assignments = checkpoint(films.withColumn("theme", mixture.cluster_of("terms")))
    model = _mixture_to_dataframe(spark, mixture).join(
        _get_top_theme_terms(assignments), "theme", "left"
    )
    target.replace(MODEL_TABLE, model)
    return _with_theme_terms(assignments, target)


def assign_themes(films: DataFrame, namespace: Namespace) -> DataFrame:
    """Assign themes to new films (rows of id and overview) using the saved model."""
    themes = namespace.table(MODEL_TABLE).orderBy("theme").take(NUM_THEMES)
    mixture = Mixture(
        np.array(themes[0].buckets),
        np.array([theme.log_weights for theme in themes]).T,
        np.array([theme.log_prior for theme in themes]),
    )
    assignments = with_terms(films).withColumn("theme", mixture.cluster_of("terms"))
    return _with_theme_terms(assignments, namespace)


def _mixture_to_dataframe(spark: SparkSession, mixture: Mixture) -> DataFrame:
    columns = {
        "theme": pa.array(range(NUM_THEMES), pa.int32()),
        "log_prior": mixture.log_priors,
        "buckets": pa.array([mixture.buckets] * NUM_THEMES, pa.list_(pa.int32())),
        "log_weights": pa.array(list(mixture.log_weights.T), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def _get_top_theme_terms(assignments: DataFrame) -> DataFrame:
    """Return each theme's most distinctive terms: frequent in its films and rare in the others."""
    theme_share = F.col("count") / F.sum("count").over(Window.partitionBy("term"))
    scored = (
        assignments.select("theme", F.explode("terms").alias("term"))
        .groupBy("theme", "term")
        .count()
        .withColumn("score", F.col("count") * theme_share * theme_share)
    )
    top_terms = rank_within_groups(
        scored, ["theme"], [F.desc("score"), "term"], "place", TERMS_PER_THEME
    )
    return top_terms.groupBy("theme").agg(
        collect_sorted_list("term", ["place"]).alias("theme_terms")
    )


def _with_theme_terms(assignments: DataFrame, namespace: Namespace) -> DataFrame:
    theme_terms = namespace.table(MODEL_TABLE).select("theme", "theme_terms")
    return assignments.join(theme_terms, "theme").select("id", "theme", "theme_terms")
