"""Independent DuckDB reference queries over the input tables, used to test the theme jobs."""

from tarnworks.films.duckdb_sql import DATED_FILMS_CTE
from tarnworks.functions.duckdb_sql import terms

DOCUMENTS_CTE = f"""{DATED_FILMS_CTE},
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, id, title, decade, overview, {terms("overview")} AS terms
    FROM dated WHERE overview IS NOT NULL
),
counts AS (
    SELECT decade, term, count(DISTINCT doc) AS film_count
    FROM (SELECT doc, decade, unnest(terms) AS term FROM docs) GROUP BY decade, term
),
theme_counts AS (
    SELECT * FROM counts
    QUALIFY sum(film_count) OVER (PARTITION BY term) * 10 <= (SELECT count(*) FROM docs)
)"""

DECADE_TOP_TERMS = f"""{DOCUMENTS_CTE}
SELECT decade,
    row_number() OVER (PARTITION BY decade ORDER BY film_count DESC, term)::INT AS term_rank,
    term, film_count
FROM theme_counts QUALIFY term_rank <= 10"""

THEME_EVOLUTION_DIGEST = f"""
WITH themes AS (SELECT * FROM ({DECADE_TOP_TERMS}) WHERE term_rank <= 5),
entries AS (
    SELECT decade, decade || 's: ' || string_agg(term, ', ' ORDER BY term_rank) || '.' AS entry
    FROM themes GROUP BY decade
),
motifs AS (SELECT term FROM themes GROUP BY term HAVING count(*) > 1)
SELECT count(*)::INT AS decades, coalesce(string_agg(entry, ' ' ORDER BY decade), '') AS digest,
    (SELECT coalesce(string_agg(term, ', ' ORDER BY term), '') FROM motifs) AS recurring
FROM entries"""

DECADE_THEME_SHIFTS = f"""{DOCUMENTS_CTE},
sizes AS (SELECT decade, count(*) AS size FROM docs GROUP BY decade),
changes AS (
    SELECT both_counts.decade, term, this.size * earlier.size AS denominator,
        coalesce(film_count, 0) * earlier.size - coalesce(earlier_count, 0) * this.size AS numerator
    FROM (
        SELECT * FROM counts
        FULL JOIN (SELECT decade + 10 AS decade, term, film_count AS earlier_count FROM counts)
        USING (decade, term)
    ) AS both_counts
    JOIN sizes AS this ON this.decade = both_counts.decade
    JOIN sizes AS earlier ON earlier.decade = both_counts.decade - 10
)
SELECT decade, CASE WHEN numerator > 0 THEN 'rising' ELSE 'falling' END AS direction,
    row_number() OVER (PARTITION BY decade, numerator > 0 ORDER BY abs(numerator) DESC, term)::INT
        AS shift_rank,
    term, numerator / denominator AS change
FROM changes WHERE numerator <> 0 QUALIFY shift_rank <= 5"""

OVERVIEW_KEY_SENTENCES = rf"""{DOCUMENTS_CTE},
sentences AS (
    SELECT * FROM (
        SELECT doc, id, decade, generate_subscripts(pieces, 1) AS position,
            trim(unnest(pieces), ' ') AS sentence
        FROM (
            SELECT *,
                string_split(regexp_replace(overview, '([.!?]) ', '\1' || chr(10), 'g'), chr(10))
                    AS pieces
            FROM docs
        )
    ) WHERE sentence <> ''
),
scores AS (
    SELECT doc, position, sum(film_count) AS total
    FROM (SELECT *, unnest(list_distinct({terms("sentence")})) AS term FROM sentences)
    JOIN theme_counts USING (decade, term) GROUP BY doc, position
)
SELECT id, decade, sentence, coalesce(total, 0)::BIGINT AS score
FROM sentences LEFT JOIN scores USING (doc, position)
QUALIFY row_number() OVER (PARTITION BY doc ORDER BY score DESC, position) = 1"""

DECADE_THEME_PROMPTS = f"""{DOCUMENTS_CTE}
SELECT decade, count(*) AS num_films,
    'Given the following list of movie themes from the ' || decade
    || 's, summarize the most common themes of this decade: '
    || left(string_agg(overview, '; ' ORDER BY title NULLS LAST, overview), 9000) AS prompt
FROM (
    SELECT * FROM docs QUALIFY row_number() OVER (
        PARTITION BY decade
        ORDER BY md5(coalesce(id::VARCHAR, '') || ':' || overview), title NULLS LAST
    ) <= 100
) GROUP BY decade"""

_RANK_ITERATION_TEMPLATE = """,
scores{1} AS MATERIALIZED (
    SELECT links.decade, links.term, count(*) AS degree, 0.15 + 0.85 * sum(score / degree) AS score
    FROM links JOIN scores{0} AS linked ON linked.decade = links.decade AND linked.term = other
    GROUP BY links.decade, links.term
)"""

THEME_KEYWORD_RANK = f"""{DOCUMENTS_CTE},
steps AS (SELECT decade, unnest(terms) AS term, unnest(terms[2:]) AS other FROM docs),
links AS MATERIALIZED (
    SELECT decade, term, other FROM steps WHERE term <> other
    UNION SELECT decade, other, term FROM steps WHERE term <> other
),
scores0 AS (SELECT decade, term, count(*) AS degree, 1::DOUBLE AS score FROM links GROUP BY ALL)
{"".join(_RANK_ITERATION_TEMPLATE.format(step, step + 1) for step in range(10))}
SELECT * FROM scores10"""

EXACT_TERM_COUNTS = f"""
SELECT term, count(*) FROM (SELECT unnest({terms("overview")}) AS term FROM films) GROUP BY term"""

_FORMAT_LIST_TEMPLATE = """
CASE WHEN len({0}) > 2 THEN array_to_string({0}[:-2], ', ') || ', and ' || {0}[-1]
    ELSE array_to_string({0}, ' and ') END"""

DECADE_SUMMARIES_WITH_FILMS = f"""{DOCUMENTS_CTE},
ranked AS (SELECT * FROM ({DECADE_TOP_TERMS}) WHERE term_rank <= 7),
examples AS (
    SELECT decade, term, arg_min(title, md5(term || title)) AS one,
        arg_max(title, md5(term || title)) AS other,
        CASE WHEN one = other THEN [one] ELSE [one, other] END AS titles
    FROM ranked JOIN docs USING (decade)
    WHERE term_rank <= 4 AND title <> '' AND list_contains(terms, term) GROUP BY decade, term
),
listed AS (
    SELECT decade, list(term ORDER BY term_rank) AS themes,
        list(term || coalesce(' ("' || array_to_string(titles, '" and "') || '")', '')
            ORDER BY term_rank) FILTER (term_rank <= 4) AS cited,
        list(term ORDER BY term_rank) FILTER (term_rank > 4) AS rest,
        flatten(list(coalesce(titles, []) ORDER BY term_rank)) AS cited_titles
    FROM ranked LEFT JOIN examples USING (decade, term) GROUP BY decade
)
SELECT decade, coalesce(themes, []) AS themes,
    concat_ws(' ',
        'The ' || decade || 's saw a range of movie themes, including '
            || {_FORMAT_LIST_TEMPLATE.format("cited")} || '.',
        'Other themes included ' || {_FORMAT_LIST_TEMPLATE.format("rest")} || '.') AS summary,
    coalesce(cited_titles, []) AS cited_titles
FROM (SELECT DISTINCT decade FROM docs) LEFT JOIN listed USING (decade)"""
