"""Tests for invariants of sampling, summaries and ML models, whose exact output is unspecified."""

import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tarnworks.films.duckdb_sql import FILM_GENRE_PAIRS
from tarnworks.operators.constants import constant_table
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import SCHEMAS, read_table, table_schema
from tarnworks.themes import clusters, genre_model, summaries
from tarnworks.themes.duckdb_sql import DOCUMENTS_CTE
from tarnworks.themes.features import deduplicate_overviews
from tarnworks.themes.model_calls import (
    THEMES_TABLE,
    CallPolicy,
    ModelUnavailableError,
    answer_prompts,
    film_theme_summaries,
)
from tests.compare import query_duckdb, assert_same_rows
from tests.files import SimulatedCrash

FIRST_OVERVIEWS_SQL = """
SELECT id, min(overview) FROM films WHERE id IS NOT NULL AND overview IS NOT NULL GROUP BY id"""
GENRE_NAMES_SQL = f"""
SELECT film_id, list(genre_name) FROM ({FILM_GENRE_PAIRS}) WHERE genre_name IS NOT NULL
GROUP BY film_id"""


def query_by_film(sql, data_dir):
    return dict(query_duckdb(sql, data_dir).fetchall())


def tokenize(text):
    return re.findall(r"[^\W\d_]{4,}", text.lower())


def load_documents_by_decade(data_dir):
    by_decade = defaultdict(list)
    result = query_duckdb(
        f"{DOCUMENTS_CTE} SELECT decade, id, title, overview FROM docs", data_dir
    )
    for decade, *document in result.fetchall():
        by_decade[decade].append(tuple(document))
    return by_decade


def count_matching_pairs(values):
    return sum(count * (count - 1) for count in Counter(values).values())


def test_sample_is_drawn_without_replacement(spark, data_dir):
    sample = summaries.sample_films_per_decade(spark, data_dir).collect()
    by_decade = load_documents_by_decade(data_dir)
    assert {row.decade for row in sample} == by_decade.keys()
    for decade, documents in by_decade.items():
        rows = [row for row in sample if row.decade == decade]
        assert sorted(row.sample_rank - 1 for row in rows) == [
            *range(min(100, len(documents)))
        ]
        assert Counter(row[2:] for row in rows) <= Counter(
            document[:2] for document in documents
        )


def test_decade_summary_uses_only_terms_from_its_overviews(spark, data_dir):
    rows = summaries.themes_by_decade(spark, data_dir).collect()
    by_decade = load_documents_by_decade(data_dir)
    assert sorted(row.decade for row in rows) == sorted(by_decade)
    for decade, summary, num_films in rows:
        vocabulary = {
            word for *_, overview in by_decade[decade] for word in tokenize(overview)
        }
        assert num_films == min(100, len(by_decade[decade]))
        assert set(tokenize(summary)) <= vocabulary and bool(summary) == bool(
            vocabulary
        )


def test_summaries_do_not_depend_on_partitioning(spark, data_dirs):
    films_df = read_table(spark, data_dirs["sf0.01"], "films")
    df1, df2 = (
        summaries.summarise_decades(df) for df in (films_df, films_df.repartition(7))
    )
    assert_same_rows(df1.collect(), df2.collect())


def test_summary_excludes_any_number_of_common_terms(spark):
    names = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    common_text = " ".join(f"filler{name}" for name in names[:600])
    films = [
        (film_id, name, name, "en", f"{common_text} own{name}", "1994-1-1", "[]", 1.0)
        for film_id, name in enumerate(names[:40])
    ]
    summary = summaries.summarise_decades(
        constant_table(spark, films, SCHEMAS["films"])
    ).first()[1]
    assert [word[:3] for word in tokenize(summary)] == [
        "own"
    ] * summaries.KEYWORDS_PER_SUMMARY


def test_summariser_input_is_sorted_by_title_and_truncated(spark):
    films = [
        (film_id, title, title, "en", overview, "1994-1-1", "[]", 1.0)
        for film_id, (title, overview) in enumerate(
            [(None, "z" * 10_000), ("B", "b"), ("A", "a")]
        )
    ]
    tables = {"films": constant_table(spark, films, SCHEMAS["films"])}

    def echo(instruction, text):
        preview = F.concat_ws("|", instruction, F.left(text, F.lit(8)), F.length(text))
        return F.when(
            instruction == summaries.FILM_INSTRUCTION, F.upper(text)
        ).otherwise(preview)

    summary = summaries.themes_by_decade(spark, tables, summariser=echo).first()[1]
    assert summary == summaries.DECADE_INSTRUCTION % "1990s" + "|A; B; ZZ|9000"
    evolution_summary = summaries.theme_evolution_summary(
        spark, tables, summariser=echo
    ).first()[0]
    assert evolution_summary.startswith(f"{summaries.EVOLUTION_INSTRUCTION}|1990s: G|")


def test_evolution_summary_reports_changed_and_recurring_themes(spark):
    decades = [(2000, "blog, rave"), (1990, "pager, rave"), (2010, "rave, blog")]
    decades_df = constant_table(
        spark, decades, "decade int, decade_themes_summary string"
    )
    assert summaries.summarise_evolution(decades_df).first()[0] == (
        "The 1990s bring pager, rave. The 2000s bring blog and leave behind pager. "
        "Recurring motifs: blog, rave."
    )


def test_evolution_summary_returns_one_non_empty_row(spark, data_dir):
    [(summary,)] = summaries.theme_evolution_summary(spark, data_dir).collect()
    assert summary


def test_every_film_gets_themes_from_its_overview(spark, data_dir):
    vocabulary_by_film = defaultdict(set)
    for decade, documents in load_documents_by_decade(data_dir).items():
        for film_id, title, overview in documents:
            vocabulary_by_film[film_id, title, decade].update(tokenize(overview))
    rows = film_theme_summaries(spark, data_dir).collect()
    assert {row[:3] for row in rows} == vocabulary_by_film.keys()
    assert all(
        set(tokenize(row.film_themes)) <= vocabulary_by_film[row[:3]] for row in rows
    )


def test_failed_calls_are_retried_and_responses_are_cached(spark, open_namespace):
    prompts_df = constant_table(
        spark, [(text,) for text in "abcdefgh!a"], "prompt string"
    )
    prompts_df = prompts_df.withColumn("text", F.col("prompt"))
    policy = CallPolicy(batch_size=3, first_pause=0, wave_size=5, parallel_calls=1)
    calls = []

    def flaky_model(batch):
        calls.append(batch)
        if len(calls) == 1 or "!" in batch:
            raise TimeoutError("no answer")
        return ["first"] * len(batch)

    def healthy_model(batch):
        return ["second"] * len(batch)

    class CrashAfterFirstAppend(Namespace):
        def append(self, table, df):
            super().append(table, df)
            raise SimulatedCrash

    def run_model(model, target):
        return answer_prompts(
            prompts_df, model, target, "answers", policy, model_id="one service"
        )

    with pytest.raises(SimulatedCrash):
        run_model(flaky_model, open_namespace(kind=CrashAfterFirstAppend))
    target = open_namespace()
    assert 0 < target.table("answers").count() < 9

    ok_rows = [(text, "first", None) for text in "abcdefgha"]
    error_row = ("!", None, "TimeoutError: no answer")
    assert_same_rows(run_model(flaky_model, target).collect(), [*ok_rows, error_row])
    assert_same_rows(
        run_model(healthy_model, target).collect(), [*ok_rows, ("!", "second", None)]
    )


def test_cache_is_per_model_and_unavailable_model_publishes_nothing(
    spark, odd_dir, target
):
    call_count = spark.sparkContext.accumulator(0)

    def unavailable_model(_batch):
        call_count.add(1)
        raise ConnectionError("refused")

    film_theme_summaries(spark, odd_dir, target)
    film_theme_summaries(spark, odd_dir, target, lambda batch: ["new"] * len(batch))
    policy = CallPolicy(batch_size=2, first_pause=0, parallel_calls=1)
    with pytest.raises(ModelUnavailableError, match="refused"):
        film_theme_summaries(spark, odd_dir, target, unavailable_model, policy)
    assert call_count.value == policy.attempts + 1
    assert {row.film_themes for row in target.table(THEMES_TABLE).collect()} == {"new"}


def test_genre_and_cluster_models_learn_from_large_sparse_vocabulary(spark, target):
    # Synthetic overviews: eight genres with 8,000 words each, so a word occurs in about 12 films.
    words_expr = """transform(sequence(1, 12), place -> translate(
        format_string('w%d%04d', id % 8, pmod(xxhash64(id, place), 8000)),
        '0123456789', 'abcdefghij'
    ))"""
    films_df = spark.range(64_000).selectExpr(
        "id",
        f"array_join({words_expr}, ' ') AS overview",
        "string(id % 8) AS genre_ids",
    )
    genres_df = spark.range(8).selectExpr("id", "concat('genre ', id) AS name")
    tables = {"films": films_df.to(table_schema("films")), "genres": genres_df}
    genre_model.predict_film_genre(spark, tables, target)
    assert target.table(genre_model.REPORT_TABLE).first().hit_rate > 0.99

    rows = (
        clusters.film_theme_clusters(spark, tables)
        .select("theme", F.col("id") % 8)
        .collect()
    )
    assert len({theme for theme, _ in rows}) >= 4
    assert (
        count_matching_pairs(rows) / count_matching_pairs(theme for theme, _ in rows)
        > 4 / 8
    )


def test_cluster_terms_come_from_member_overviews(spark, data_dir):
    overviews = query_by_film(FIRST_OVERVIEWS_SQL, data_dir)
    rows = clusters.film_theme_clusters(spark, data_dir).collect()
    assert sorted(row.id for row in rows) == sorted(
        f for f in overviews if tokenize(overviews[f])
    )
    for theme in {row.theme for row in rows}:
        members = [row for row in rows if row.theme == theme]
        [terms] = {tuple(row.theme_terms) for row in members}
        assert theme in range(12) and 1 <= len(set(terms)) == len(terms) <= 5
        assert set(terms) <= {
            word for row in members for word in tokenize(overviews[row.id])
        }


def test_clusters_align_with_genres_and_saved_model_reproduces_them(
    spark, data_dirs, target
):
    data_dir = data_dirs["sf0.01"]
    rows = clusters.film_theme_clusters(spark, data_dir, target).collect()
    genres = query_by_film("SELECT id, min(genre_ids) FROM films GROUP BY id", data_dir)
    matching_pairs = count_matching_pairs((row.theme, genres[row.id]) for row in rows)
    pairwise_precision = matching_pairs / count_matching_pairs(
        row.theme for row in rows
    )
    baseline = count_matching_pairs(genres[row.id] for row in rows) / (
        len(rows) * (len(rows) - 1)
    )
    assert len({row.theme for row in rows}) >= 4
    assert pairwise_precision > 2 * baseline
    uppercase_df = deduplicate_overviews(read_table(spark, data_dir, "films")).select(
        "id", F.upper("overview").alias("overview")
    )
    assignments = {
        row.id: row for row in clusters.assign_themes(uppercase_df, target).collect()
    }
    assert all(assignments[row.id] == row for row in rows)


def test_predicted_genres_come_from_training_labels(spark, data_dir):
    genres = query_by_film(GENRE_NAMES_SQL, data_dir)
    rows = genre_model.predict_film_genre(spark, data_dir).collect()
    assert sorted(row.id for row in rows) == sorted(
        query_by_film(FIRST_OVERVIEWS_SQL, data_dir)
    )
    training_labels = {
        name for row in rows if not row.held_out for name in genres.get(row.id, [])
    }
    for row in rows:
        assert row.labelled == (row.id in genres) and (row.labelled or not row.held_out)
        assert row.predicted_genre in training_labels


def test_predictions_are_null_without_labels(spark, data_dirs):
    tables = {
        "films": read_table(spark, data_dirs["odd_rows"], "films"),
        "genres": read_table(spark, data_dirs["no_rows"], "genres"),
    }
    predictions_df = genre_model.predict_film_genre(spark, tables).drop("id").distinct()
    assert_same_rows(predictions_df.collect(), [(False, False, None)])


def test_predictions_beat_majority_class_baseline_on_holdout_set(
    spark, data_dirs, target
):
    data_dir = data_dirs["sf0.01"]
    genres = query_by_film(GENRE_NAMES_SQL, data_dir)
    rows = genre_model.predict_film_genre(spark, data_dir, target).collect()
    hits = [row.predicted_genre in genres[row.id] for row in rows if row.held_out]
    report = target.table(genre_model.REPORT_TABLE).first()
    assert 0.15 < len(hits) / sum(row.labelled for row in rows) < 0.25
    assert report.hit_rate == pytest.approx(sum(hits) / len(hits))
    assert report.hit_rate > report.commonest_genre_hit_rate + 0.1
    films_df = deduplicate_overviews(read_table(spark, data_dir, "films"))
    predictions_df = genre_model.suggest_genres(films_df, target).select(
        "id", "predicted_genre"
    )
    assert_same_rows(
        predictions_df.collect(), [(row.id, row.predicted_genre) for row in rows]
    )
