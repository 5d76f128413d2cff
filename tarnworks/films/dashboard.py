"""KPI cards, time series and breakdowns for the film dashboard.

Figures are derived from a few shared catalogue aggregates, which the dashboard flow computes once.
These have one row per period, genre or language, so the unpartitioned windows stay small.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnworks.films import catalogue
from tarnworks.films.load import parse_release_date
from tarnworks.functions.dates import format_decade, month_name
from tarnworks.functions.numbers import percentage, rounded_ratio, sum_or_zero
from tarnworks.operators.aggregates import (
    fill_missing_periods,
    grand_total,
    peak_period,
    count_by_period,
    previous_period_value,
    sum_in_ranges,
)
from tarnworks.operators.constants import constant_table
from tarnworks.operators.ranking import rank_within_groups, top_n_overall
from tarnworks.plans.flow import Component, FlowRun, run_flow
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import Tables, read_table

SERIES_YEARS = (1960, 2022)
MATRIX_DECADES = range(1960, 2030, 10)
MATRIX_GENRE_LIMIT = 5
GROWTH_DECADES = (2000, 2010)
TOP_LANGUAGES_LIMIT = 12
TOP_FILMS_LIMIT = 5

# Historical phases as (name, first year, last year).
PHASES = (
    ("Early Era", 1882, 1960),
    ("Civil Rights Era", 1961, 1980),
    ("AIDS Crisis Era", 1981, 1995),
    ("Modern Era", 1996, 2010),
    ("Digital Era", 2011, 2021),
)


def dashboard_headline_cards(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return one row of KPIs: release count, peak year and month, growth and language count."""
    films = read_table(spark, tables, "films")
    language_codes = films.select(F.col("original_language").alias("alpha2")).distinct()
    film_languages = read_table(spark, tables, "languages").join(
        language_codes, "alpha2", "left_semi"
    )
    return _cards(
        catalogue.count_releases(films),
        film_languages.withColumnRenamed("english", "language"),
    )


def yearly_film_series(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count releases per year from 1960 to 2022, filling missing years with 0."""
    return _series(_read_release_counts(spark, tables, "year"))


def decade_growth(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count releases per decade, with chart labels and growth over the previous calendar decade."""
    return _decade_growth(_read_release_counts(spark, tables, "decade"))


def historical_phases(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count releases in each of the five historical phases."""
    return _phases(_read_release_counts(spark, tables, "year"))


def release_seasonality(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank the twelve months by release count across all years."""
    return _seasonality(_read_release_counts(spark, tables, "month"))


def genre_all_time_ranking(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank genres by all-time distinct title count and include each genre's peak decade."""
    return _genre_ranking(
        _count_genre_titles(catalogue.read_films_with_genres(spark, tables))
    )


def genre_decade_matrix(spark: SparkSession, tables: Tables) -> DataFrame:
    """Pivot title counts by decade (1960s to 2020s) for the top five genres of all time."""
    return _genre_matrix(
        _count_genre_titles(catalogue.read_films_with_genres(spark, tables))
    )


def genre_growth(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each genre's distinct title counts for the 2000s and 2010s, and the growth ratio."""
    films_with_genres = catalogue.read_films_with_genres(spark, tables)
    return _genre_growth(catalogue.count_titles_by_decade_and_genre(films_with_genres))


def language_shares(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the top 12 languages with their percentage of all films and of the top-12 total."""
    films = read_table(spark, tables, "films")
    languages = read_table(spark, tables, "languages")
    return _language_shares(
        catalogue.count_by_language(films, languages), _count_films(films)
    )


def dashboard_popular_films(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the five most popular films per century (20th and 21st), with one row per rank."""
    films = read_table(spark, tables, "films")
    return _popular_films(catalogue.most_popular_by_century(films, TOP_FILMS_LIMIT))


FIGURES = (
    dashboard_headline_cards,
    yearly_film_series,
    decade_growth,
    historical_phases,
    release_seasonality,
    genre_all_time_ranking,
    genre_decade_matrix,
    genre_growth,
    language_shares,
    dashboard_popular_films,
)


def run_dashboard(
    tables: Tables,
    target: Namespace,
    run_id: str | None = None,
    transformed: bool = False,
) -> FlowRun:
    """Materialize five shared aggregates, then derive one table per figure, named after it.

    If the film transform has just written to `target`, set `transformed` to reuse its tables.
    """
    spark = target.spark
    films = read_table(spark, tables, "films")
    languages = read_table(spark, tables, "languages")
    trends = "release_trends"
    language_counts = "films_by_language"
    top_films = "top_popular_films"
    titles, total = "genre_title_counts", "film_total"
    if transformed:
        aggregates = [Component(titles, _count_genre_titles, ("map_genres",))]
    else:
        films_with_genres = catalogue.read_films_with_genres(spark, tables)
        aggregates = [
            Component(titles, lambda: _count_genre_titles(films_with_genres)),
            Component(trends, lambda: catalogue.count_releases(films)),
            Component(
                language_counts, lambda: catalogue.count_by_language(films, languages)
            ),
            Component(top_films, lambda: catalogue.most_popular_by_century(films)),
        ]
    components = [
        *aggregates,
        Component(total, lambda: _count_films(films)),
        Component("dashboard_headline_cards", _cards, (trends, language_counts)),
        Component("yearly_film_series", _series, (trends,)),
        Component("decade_growth", _decade_growth, (trends,)),
        Component("historical_phases", _phases, (trends,)),
        Component("release_seasonality", _seasonality, (trends,)),
        Component("genre_all_time_ranking", _genre_ranking, (titles,)),
        Component("genre_decade_matrix", _genre_matrix, (titles,)),
        Component("genre_growth", _genre_growth, (titles,)),
        Component("language_shares", _language_shares, (language_counts, total)),
        Component("dashboard_popular_films", _popular_films, (top_films,)),
    ]
    return run_flow(components, target, run_id=run_id)


def film_dashboard_flow(
    spark: SparkSession, tables: Tables, target: Namespace | None = None
) -> DataFrame:
    """Materialize all dashboard figures and return the row count of each."""
    run = run_dashboard(tables, target or Namespace.scratch(spark, "film_dashboard"))
    is_figure = F.col("component").isin([figure.__name__ for figure in FIGURES])
    return run.components().filter(is_figure).select("component", "row_count")


def _read_release_counts(
    spark: SparkSession, tables: Tables, period_type: str
) -> DataFrame:
    films = parse_release_date(read_table(spark, tables, "films"))
    return count_by_period(films, "release_date", [period_type])


def _count_films(films: DataFrame) -> DataFrame:
    return films.agg(F.count_distinct("id").alias("film_count"))


def _count_genre_titles(films_with_genres: DataFrame) -> DataFrame:
    """Count distinct titles per genre and decade, plus an all-time total with a null decade.

    A title that appears in several decades counts once overall, so decade counts are not additive.
    """
    return (
        catalogue.explode_genres(films_with_genres)
        .groupingSets(
            [["genre_name", "decade"], ["genre_name"]], "genre_name", "decade"
        )
        .agg(F.count_distinct("original_title").alias("film_count"))
    )


def _cards(releases: DataFrame, film_languages: DataFrame) -> DataFrame:
    def period_count(period_type: str) -> Column:
        return F.when(F.col("type") == period_type, F.col("count"))

    earlier_count, later_count = (
        sum_or_zero(F.when(F.col("period") == decade, period_count("decade")))
        for decade in GROWTH_DECADES
    )
    cards = releases.agg(
        sum_or_zero(period_count("year")).alias("dated_films"),
        peak_period("period", period_count("year")).alias("peak_year"),
        F.max(period_count("year")).alias("peak_year_films"),
        month_name(peak_period("period", period_count("month"))).alias("peak_month"),
        F.max(period_count("month")).alias("peak_month_films"),
        rounded_ratio(later_count, earlier_count).alias("growth"),
    )
    return cards.withColumn(
        "language_count", grand_total(film_languages, F.count_distinct("language"))
    )


def _series(releases: DataFrame) -> DataFrame:
    return fill_missing_periods(
        _select_period_counts(releases, "year"), "year", "film_count", *SERIES_YEARS
    )


def _decade_growth(releases: DataFrame) -> DataFrame:
    previous_count = previous_period_value(
        "film_count", "decade", lambda decade: decade - 10
    )
    return _select_period_counts(releases, "decade").select(
        "decade",
        format_decade("decade").alias("label"),
        "film_count",
        F.format_number("film_count", 0).alias("count_label"),
        rounded_ratio("film_count", previous_count).alias("growth"),
    )


def _phases(releases: DataFrame) -> DataFrame:
    schema = "phase string, first_year int, last_year int"
    phases = constant_table(releases.sparkSession, PHASES, schema)
    yearly_counts = _select_period_counts(releases, "year")
    return sum_in_ranges(
        yearly_counts, "year", "film_count", phases, "first_year", "last_year"
    )


def _seasonality(releases: DataFrame) -> DataFrame:
    monthly_counts = fill_missing_periods(
        _select_period_counts(releases, "month"), "month", "film_count", 1, 12
    )
    labelled = monthly_counts.select(
        "month", month_name("month", short=True).alias("label"), "film_count"
    )
    return top_n_overall(labelled, [F.desc("film_count"), "month"], 12, "month_rank")


def _genre_ranking(titles: DataFrame) -> DataFrame:
    decade_film_count = F.when(F.isnotnull("decade"), F.col("film_count"))
    genre_stats = titles.groupBy("genre_name").agg(
        _sum_titles_in_decade(None).alias("film_count"),
        peak_period("decade", decade_film_count).alias("peak_decade"),
        F.max(decade_film_count).alias("peak_films"),
    )
    ranked = rank_within_groups(
        genre_stats, [], [F.desc("film_count"), "genre_name"], "genre_rank"
    )
    return ranked.select(
        "genre_name", "film_count", "genre_rank", "peak_decade", "peak_films"
    )


def _genre_matrix(titles: DataFrame) -> DataFrame:
    decade_cols = (
        _sum_titles_in_decade(decade).alias(f"films_{decade}s")
        for decade in MATRIX_DECADES
    )
    return (
        titles.groupBy("genre_name")
        .agg(_sum_titles_in_decade(None).alias("overall"), *decade_cols)
        .orderBy(F.desc("overall"), "genre_name")
        .limit(MATRIX_GENRE_LIMIT)
        .drop("overall")
    )


def _genre_growth(titles: DataFrame) -> DataFrame:
    earlier_decade, later_decade = GROWTH_DECADES
    return (
        titles.filter(F.col("decade").isin(earlier_decade, later_decade))
        .groupBy("genre_name")
        .agg(
            *(
                _sum_titles_in_decade(decade).alias(f"films_{decade}s")
                for decade in GROWTH_DECADES
            )
        )
        .withColumn(
            "growth",
            rounded_ratio(f"films_{later_decade}s", f"films_{earlier_decade}s"),
        )
    )


def _language_shares(language_counts: DataFrame, total: DataFrame) -> DataFrame:
    named_languages = language_counts.filter(F.isnotnull("language"))
    order_by = [F.desc("film_count"), "language"]
    return top_n_overall(
        named_languages, order_by, TOP_LANGUAGES_LIMIT, "language_rank"
    ).withColumns(
        {
            "pct_of_all": percentage("film_count", total.scalar()),
            "pct_of_top": percentage(
                "film_count", F.sum("film_count").over(Window.partitionBy())
            ),
        }
    )


def _popular_films(ranked_films: DataFrame) -> DataFrame:
    title_cols = (
        F.max(F.when(F.col("century") == century, F.col("title"))).alias(
            f"title_{century}"
        )
        for century in catalogue.CENTURIES
    )
    return (
        ranked_films.filter(F.col("film_rank") <= TOP_FILMS_LIMIT)
        .groupBy("film_rank")
        .agg(*title_cols)
    )


def _select_period_counts(releases: DataFrame, period_type: str) -> DataFrame:
    counts = releases.filter(F.col("type") == period_type)
    return counts.select(
        F.col("period").alias(period_type), F.col("count").alias("film_count")
    )


def _sum_titles_in_decade(decade: int | None) -> Column:
    return sum_or_zero(F.when(F.col("decade").eqNullSafe(decade), F.col("film_count")))
