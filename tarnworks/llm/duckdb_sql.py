"""DuckDB SQL reference implementations of the exact corpus jobs, used as test oracles."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWER_ASCII_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_WORDS_CTE = f"""
worded AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words
    FROM documents
)"""

_COMPONENT_CTES = """
reach(id, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT reach.id, links.b FROM reach JOIN links ON reach.other = links.a
),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_ASCII_TEMPLATE.format("coalesce(text, '')")}, {_WORD_PATTERN}) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, least(len(words), 1)) + 1),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])
    )) AS shingle
    FROM worded
),
ids AS (
    SELECT doc_id AS id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS size
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN ids x ON x.id = a JOIN ids y ON y.id = b
    WHERE 100 * shared.size >= 90 * (x.size + y.size - shared.size)
),{_COMPONENT_CTES}
SELECT id AS doc_id, size AS n_shingles, component_id FROM ids JOIN components USING (id)
"""

LINE_DEDUP_DIGESTS = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
),
keyed AS (
    SELECT *, regexp_replace(
        {_LOWER_ASCII_TEMPLATE.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'
    ) AS key
    FROM numbered
),
frequent AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN frequent USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

_WORD_POSITION_CTES = f"""{_WORDS_CTE},
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM worded
)"""

_WINDOWS_CTE_TEMPLATE = """
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {0} - 1 FOLLOWING
    ) AS content
    FROM placed QUALIFY place + {0} - 1 <= size
)"""

SUBSTRING_DEDUP_DIGESTS = f"""
WITH {_WORD_POSITION_CTES},{_WINDOWS_CTE_TEMPLATE.format(50)},
lost AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM lost),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(content, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

QUALITY_BASE_COUNTS = f"""
WITH {_WORD_POSITION_CTES},{_WINDOWS_CTE_TEMPLATE.format(8)},
twice AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS size
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM twice) GROUP BY doc_id
),
lined AS (
    SELECT *,
        list_filter(string_split(text, chr(10)), lambda x: regexp_matches(x, {_WORD_PATTERN})) AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(size, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""
