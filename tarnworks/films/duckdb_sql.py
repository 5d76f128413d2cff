"""Independent DuckDB reference queries over the input tables, used to test the film jobs."""

from tarnworks.functions.duckdb_sql import (
    parse_id_list,
    rounded_ratio,
    parse_strict_date,
)

DATED_FILMS_CTE = f"""
WITH dated AS (
    SELECT *, year(released)::INT AS year, month(released)::INT AS month,
        (year(released) // 10 * 10)::INT AS decade
    FROM (SELECT *, {parse_strict_date("release_date")} AS released FROM films)
    WHERE released IS NOT NULL
)"""

_GENRE_CTES = f"""{DATED_FILMS_CTE},
mentions AS (
    SELECT decade, original_title, genres.name AS genre_name
    FROM dated JOIN genres ON list_contains({parse_id_list("genre_ids")}, genres.id)
    WHERE overview IS NOT NULL AND genres.name IS NOT NULL
),
by_decade AS (
    SELECT decade, genre_name, count(DISTINCT original_title) AS film_count,
        row_number() OVER (PARTITION BY decade ORDER BY film_count DESC, genre_name)::INT
            AS genre_rank
    FROM mentions GROUP BY decade, genre_name
),
overall AS (
    SELECT genre_name, count(DISTINCT original_title) AS film_count,
        row_number() OVER (ORDER BY film_count DESC, genre_name)::INT AS genre_rank
    FROM mentions GROUP BY genre_name
)"""

MAP_GENRES = f"""{DATED_FILMS_CTE},
described AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, overview, released, original_title,
        {parse_id_list("genre_ids")} AS ids
    FROM dated WHERE overview IS NOT NULL
),
named AS (
    SELECT row_id, list(name ORDER BY position, name NULLS LAST) AS names
    FROM (SELECT row_id, generate_subscripts(ids, 1) AS position, unnest(ids) AS id FROM described)
    LEFT JOIN genres USING (id) GROUP BY row_id
)
SELECT overview, released AS release_date, original_title, ids AS genre_ids,
    coalesce(names, []) AS genre_name
FROM described LEFT JOIN named USING (row_id)"""

GENRES_BY_DECADE = f"{_GENRE_CTES} SELECT * FROM by_decade"

TOP_GENRE_BY_DECADE = f"{GENRES_BY_DECADE} WHERE genre_rank = 1"

EXACT_TITLES_BY_PERIOD = f"""{_GENRE_CTES}
SELECT genre_name, decade || 's' AS period, film_count FROM by_decade
UNION ALL SELECT genre_name, 'all', film_count FROM overall"""

FILMS_BY_LANGUAGE = """
SELECT english AS language, count(DISTINCT id) AS film_count
FROM films JOIN languages ON original_language = alpha2 GROUP BY english"""

RELEASE_TRENDS = f"""{DATED_FILMS_CTE}
SELECT year AS period, count(*) AS count, 'year' AS type FROM dated GROUP BY year
UNION ALL SELECT decade, count(*), 'decade' FROM dated GROUP BY decade
UNION ALL SELECT month, count(*), 'month' FROM dated GROUP BY month"""

TOP_POPULAR_FILMS = f"""{DATED_FILMS_CTE}
SELECT title, overview, CASE WHEN year < 2000 THEN '20th' ELSE '21st' END AS century,
    row_number() OVER (
        PARTITION BY year < 2000 ORDER BY popularity DESC NULLS FIRST, id, title, overview
    )::INT AS film_rank
FROM dated WHERE year BETWEEN 1900 AND 2025 QUALIFY film_rank <= 10"""

FILM_TRANSFORM_FLOW = f"""
SELECT 'map_genres' AS component, count(*) AS row_count FROM ({MAP_GENRES})
UNION ALL SELECT 'test_load', count(*) FROM ({MAP_GENRES})
UNION ALL SELECT 'genres_by_decade', count(*) FROM ({GENRES_BY_DECADE})
UNION ALL SELECT 'top_genre_by_decade', count(*) FROM ({TOP_GENRE_BY_DECADE})
UNION ALL SELECT 'themes_by_decade', count(DISTINCT year(release_date) // 10) FROM ({MAP_GENRES})
UNION ALL SELECT 'theme_evolution_summary', 1
UNION ALL SELECT 'films_by_language', count(*) FROM ({FILMS_BY_LANGUAGE})
UNION ALL SELECT 'release_trends', count(*) FROM ({RELEASE_TRENDS})
UNION ALL SELECT 'top_popular_films', count(*) FROM ({TOP_POPULAR_FILMS})"""

DASHBOARD_HEADLINE_CARDS = f"""{DATED_FILMS_CTE},
best_year AS (SELECT year, count(*) AS n FROM dated GROUP BY year ORDER BY n DESC, year LIMIT 1),
best_month AS (
    SELECT any_value(monthname(released)) AS name, count(*) AS n
    FROM dated GROUP BY month ORDER BY n DESC, month LIMIT 1
)
SELECT count(*) AS dated_films,
    (SELECT year FROM best_year) AS peak_year, (SELECT n FROM best_year) AS peak_year_films,
    (SELECT name FROM best_month) AS peak_month, (SELECT n FROM best_month) AS peak_month_films,
    {rounded_ratio("count(*) FILTER (decade = 2010)", "count(*) FILTER (decade = 2000)")} AS growth,
    (SELECT count(language) FROM ({FILMS_BY_LANGUAGE})) AS language_count
FROM dated"""

YEARLY_FILM_SERIES = f"""{DATED_FILMS_CTE}
SELECT y::INT AS year, count(released) AS film_count
FROM range(1960, 2023) AS years(y) LEFT JOIN dated ON year = y GROUP BY y"""

DECADE_GROWTH = f"""{DATED_FILMS_CTE}, counts AS (SELECT decade, count(*) AS n FROM dated GROUP BY decade)
SELECT this.decade, this.decade || 's' AS label, this.n AS film_count,
    format('{{:,}}', this.n) AS count_label, {rounded_ratio("this.n", "earlier.n")} AS growth
FROM counts AS this LEFT JOIN counts AS earlier ON earlier.decade = this.decade - 10"""

HISTORICAL_PHASES = f"""{DATED_FILMS_CTE}
SELECT phase, first_year, last_year, count(released) AS film_count
FROM (
    VALUES ('Early Era', 1882, 1960), ('Civil Rights Era', 1961, 1980),
        ('AIDS Crisis Era', 1981, 1995), ('Modern Era', 1996, 2010), ('Digital Era', 2011, 2021)
) AS phases(phase, first_year, last_year)
LEFT JOIN dated ON year BETWEEN first_year AND last_year GROUP BY ALL"""

RELEASE_SEASONALITY = f"""{DATED_FILMS_CTE}
SELECT m::INT AS month, strftime(make_date(2001, m, 1), '%b') AS label,
    count(released) AS film_count,
    row_number() OVER (ORDER BY film_count DESC, m)::INT AS month_rank
FROM range(1, 13) AS months(m) LEFT JOIN dated ON month = m GROUP BY m"""

GENRE_ALL_TIME_RANKING = f"""{_GENRE_CTES}
SELECT overall.*, decade AS peak_decade, by_decade.film_count AS peak_films
FROM overall JOIN by_decade USING (genre_name)
QUALIFY row_number() OVER (PARTITION BY genre_name ORDER BY peak_films DESC, decade) = 1"""

_DECADE_TITLE_COUNT_TEMPLATE = (
    "count(DISTINCT original_title) FILTER (decade = {0}) AS films_{0}s"
)

GENRE_DECADE_MATRIX = f"""{_GENRE_CTES}
SELECT genre_name, {", ".join(map(_DECADE_TITLE_COUNT_TEMPLATE.format, range(1960, 2030, 10)))}
FROM mentions JOIN overall USING (genre_name) WHERE genre_rank <= 5 GROUP BY genre_name"""

GENRE_GROWTH = f"""{_GENRE_CTES}
SELECT genre_name, {_DECADE_TITLE_COUNT_TEMPLATE.format(2000)}, {_DECADE_TITLE_COUNT_TEMPLATE.format(2010)},
    {rounded_ratio("films_2010s", "films_2000s")} AS growth
FROM mentions WHERE decade IN (2000, 2010) GROUP BY genre_name"""

LANGUAGE_SHARES = f"""
SELECT language, film_count,
    row_number() OVER (ORDER BY film_count DESC, language)::INT AS language_rank,
    {rounded_ratio("100 * film_count", "(SELECT count(DISTINCT id) FROM films)")} AS pct_of_all,
    {rounded_ratio("100 * film_count", "sum(film_count) OVER ()")} AS pct_of_top
FROM (
    SELECT * FROM ({FILMS_BY_LANGUAGE}) WHERE language IS NOT NULL
    ORDER BY film_count DESC, language LIMIT 12
)"""

TOP_FILMS_PER_LANGUAGE_YEAR = f"""{DATED_FILMS_CTE}
SELECT original_language, year,
    row_number() OVER (
        PARTITION BY original_language, year ORDER BY max(popularity) DESC NULLS LAST, id
    )::INT AS film_rank,
    id, max(popularity) AS popularity
FROM dated WHERE id IS NOT NULL AND original_language IS NOT NULL
GROUP BY original_language, year, id QUALIFY film_rank <= 5"""

FILM_GENRE_PAIRS = f"""
SELECT film_id, position::INT AS position, genre_id, name AS genre_name
FROM (
    SELECT id AS film_id, generate_subscripts(ids, 1) AS position, unnest(ids) AS genre_id
    FROM (SELECT id, {parse_id_list("genre_ids")} AS ids FROM films)
) LEFT JOIN genres ON genres.id = genre_id"""

UNMATCHED_LOOKUP_KEYS = f"""
SELECT 'genre' AS kind, used::VARCHAR AS key_text, count(*) AS film_rows
FROM (SELECT unnest(list_distinct({parse_id_list("genre_ids")})) AS used FROM films)
ANTI JOIN genres ON id = used GROUP BY used
UNION ALL
SELECT 'language', original_language, count(*)
FROM films ANTI JOIN languages ON alpha2 = original_language
WHERE original_language IS NOT NULL GROUP BY original_language"""

CONFORM_TO_SCHEMA = """
SELECT overview, original_title, id, []::VARCHAR[] AS genre_name, NULL::VARCHAR AS tagline
FROM films"""

FILM_TEST_SUITE = """
WITH failures(test, column_name, failed_rows) AS (
    SELECT 'not_null', 'title', count(*) FROM films WHERE title IS NULL
    UNION ALL SELECT 'not_null', 'original_title', count(*) FROM films WHERE original_title IS NULL
    UNION ALL SELECT 'not_null', 'overview', count(*) FROM films WHERE overview IS NULL
    UNION ALL SELECT 'not_null', 'release_date', count(*) FROM films WHERE release_date IS NULL
    UNION ALL SELECT 'not_empty', 'original_title', count(*)
        FROM films WHERE coalesce(original_title, '') = ''
    UNION ALL SELECT 'less_than_or_equal', 'popularity',
        count(*) FILTER (popularity > 10 OR isnan(popularity)) FROM films
)
SELECT test, column_name, (SELECT count(*) FROM films) AS row_count, failed_rows,
    failed_rows = 0 AS passed
FROM failures
UNION ALL SELECT 'count_greater_than', '*', count(*), NULL, count(*) > 0 FROM films
UNION ALL SELECT 'count_equal', '*', count(*), NULL, count(*) = 45 FROM films"""

DASHBOARD_POPULAR_FILMS = f"""
WITH best AS (SELECT * FROM ({TOP_POPULAR_FILMS}) WHERE film_rank <= 5)
SELECT film_rank, older.title AS title_20th, newer.title AS title_21st
FROM (FROM best WHERE century = '20th') AS older
FULL JOIN (FROM best WHERE century = '21st') AS newer USING (film_rank)"""

FILM_DASHBOARD_FLOW = f"""
SELECT 'dashboard_headline_cards' AS component, 1::BIGINT AS row_count
UNION ALL SELECT 'yearly_film_series', 63
UNION ALL SELECT 'decade_growth', count(*) FROM ({DECADE_GROWTH})
UNION ALL SELECT 'historical_phases', 5
UNION ALL SELECT 'release_seasonality', 12
UNION ALL SELECT 'genre_all_time_ranking', count(*) FROM ({GENRE_ALL_TIME_RANKING})
UNION ALL SELECT 'genre_decade_matrix', count(*) FROM ({GENRE_DECADE_MATRIX})
UNION ALL SELECT 'genre_growth', count(*) FROM ({GENRE_GROWTH})
UNION ALL SELECT 'language_shares', count(*) FROM ({LANGUAGE_SHARES})
UNION ALL SELECT 'dashboard_popular_films', count(*) FROM ({DASHBOARD_POPULAR_FILMS})"""
