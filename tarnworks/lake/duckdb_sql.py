"""Independent DuckDB SQL reference implementations of the lake jobs, used by the tests."""

from tarnworks.functions.duckdb_sql import parse_csv_lines, parse_digits

IS_UPLOAD = r"regexp_full_match(file_path, 'store_id=[^/]*/year=[^/]*/month=[^/]*/day=[^/]*/[^/]*\.csv')"
IS_TESTED = "feed IN ('careers', 'friends', 'microblog')"

_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_UPLOAD_ROWS_QUERY = f"""
SELECT list_transform(fields, lambda field: nullif(field, '')) AS fields,
    list_transform(string_split(file_path, '/'), lambda name: name[instr(name, '=') + 1:]) AS keys
FROM ({parse_csv_lines("store_feedback_files")})
WHERE {IS_UPLOAD} AND line_number > 1 AND len(fields) = 5"""

LOAD_STORE_FEEDBACK = f"""
SELECT {parse_digits("fields[1]", 18, "BIGINT")} AS id,
    CASE WHEN regexp_full_match(fields[2], '{_TIMESTAMP_PATTERN}') AND fields[2] >= '0001'
        THEN try_cast(fields[2] AS TIMESTAMP) END AS timestamp,
    fields[3] AS climber_id, {parse_digits("fields[4]", 9, "INT")} AS rating, fields[5] AS remark,
    keys[1] AS store_id, {parse_digits("keys[2]", 9, "INT")} AS year,
    {parse_digits("keys[3]", 9, "INT")} AS month, {parse_digits("keys[4]", 9, "INT")} AS day
FROM ({_UPLOAD_ROWS_QUERY})"""

STORE_FEEDBACK_FILE_AUDIT = f"""
WITH lines AS ({parse_csv_lines(f"store_feedback_files WHERE {IS_UPLOAD} AND body <> ''")}),
findings AS (
    SELECT file_path,
        any_value(list_transform(fields, lambda name: replace(lower(trim(name, ' ')), ' ', '_')))
            FILTER (line_number = 1) AS names,
        count(*) FILTER (line_number > 1 AND len(fields) = 5) AS good_lines,
        count(*) FILTER (line_number > 1 AND len(fields) <> 5 AND line <> '') AS bad_lines
    FROM lines GROUP BY file_path
)
SELECT file_path,
    CASE WHEN NOT {IS_UPLOAD} THEN 'ignored' WHEN body = '' THEN 'empty' ELSE 'read' END AS status,
    5 - len(list_distinct(list_filter(
        names, lambda name: name IN ('id', 'timestamp', 'climber_id', 'rating', 'remark')
    )))::INT AS missing_columns,
    len(list_distinct(list_filter(names, lambda name, i: list_position(names, name) < i)))::INT
        AS duplicate_columns,
    good_lines, bad_lines
FROM store_feedback_files LEFT JOIN findings USING (file_path)"""

FEEDBACK_ALL_CHANNELS = f"""
SELECT source, rating, count(*) AS reviews,
    reviews / sum(reviews) OVER (PARTITION BY source) AS share
FROM (
    SELECT feed AS source, rating FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM feedback)
    UNION ALL
    SELECT 'stores', {parse_digits("fields[4]", 9, "INT")}
    FROM (SELECT DISTINCT keys[1], fields FROM ({_UPLOAD_ROWS_QUERY}))
) GROUP BY source, rating"""

LOAD_LOOKUP_FILES = f"""
WITH cells AS (
    SELECT file_path, line_number, len(fields) AS width,
        generate_subscripts(fields, 1)::INT AS position, nullif(unnest(fields), '') AS value
    FROM ({parse_csv_lines("lookup_files")})
    WHERE line <> '' AND file_path IN ('guides.csv', 'routes.csv', 'stores.csv', 'warehouses.csv')
)
SELECT file_path, position, header.value AS header_name, count(body.line_number) AS row_count,
    count(body.line_number) - count(body.value) AS null_count,
    count(DISTINCT body.value) AS distinct_count
FROM (FROM cells WHERE line_number = 1) AS header
LEFT JOIN (FROM cells WHERE line_number > 1) AS body USING (file_path, width, position)
GROUP BY ALL"""

_ALL_FILES = "(FROM lookup_files UNION ALL BY NAME FROM store_feedback_files)"

NORMALIZE_COLUMN_NAMES = rf"""
WITH names AS (
    SELECT DISTINCT line AS header, generate_subscripts(fields, 1)::INT AS position,
        unnest(fields) AS raw_name
    FROM ({parse_csv_lines(_ALL_FILES)})
    WHERE ends_with(file_path, '.csv') AND line_number = 1 AND line <> ''
),
renamed AS (
    SELECT * EXCLUDE (bare), lower(replace(
        CASE WHEN contains(bare, ' ') THEN regexp_replace(bare, ' +', '_', 'g')
        ELSE regexp_replace(
            regexp_replace(bare, '([A-Z])([A-Z][a-z])', '\1_\2', 'g'),
            '([a-z0-9])([A-Z])', '\1_\2', 'g'
        ) END, '-', '_')) AS snake_name
    FROM (SELECT *, trim(raw_name, ' ') AS bare FROM names)
)
SELECT *, upper(snake_name) AS caps_name,
    count(*) OVER (PARTITION BY header, snake_name) > 1 AS collides
FROM renamed"""

SOCIAL_QUARANTINE = f"""
SELECT feed, id, timestamp, climber_id, message, landed_at,
    CASE WHEN id IS NOT NULL THEN 'timestamp' WHEN timestamp IS NOT NULL THEN 'id'
        ELSE 'id,timestamp' END AS failed_columns
FROM social_posts WHERE {IS_TESTED} AND (id IS NULL OR timestamp IS NULL)"""

GATED_DAILY_PUBLISH = f"""
SELECT feed, landed_at::DATE AS landed_day, count(*) AS row_count,
    count(*) FILTER ({IS_TESTED} AND (id IS NULL OR timestamp IS NULL)) AS failed_rows,
    failed_rows = 0 AS published, CASE WHEN published THEN row_count ELSE 0 END AS published_rows
FROM social_posts GROUP BY feed, landed_day"""

_DUPLICATE_COUNTS_TEMPLATE = """
SELECT '{0}' AS channel, (SELECT count(*) FROM sales_{0}) AS raw_rows, count(*) AS clean_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_{0})) AS distinct_rows,
    count(DISTINCT id) FILTER (versions > 1) AS conflicting_ids
FROM (
    SELECT id, count(*) OVER (PARTITION BY id) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM sales_{0})
)"""

SALES_REPEAT_AUDIT = f"""
SELECT channel, raw_rows, clean_rows, raw_rows - distinct_rows AS exact_copies,
    distinct_rows - clean_rows AS resent_copies, conflicting_ids
FROM ({" UNION ALL ".join(map(_DUPLICATE_COUNTS_TEMPLATE.format, ("stores", "website", "vendors")))})"""

_ARRIVALS_TEMPLATE = (
    "SELECT '{0}' AS source, timestamp::DATE AS event_day, landed_at FROM {0}"
)
_FEED_TABLES = (
    "sales_stores",
    "sales_website",
    "sales_vendors",
    "feedback",
    "social_posts",
    "field_readings",
)

LATE_ARRIVAL_AUDIT = f"""
SELECT source, (landed_at::DATE - event_day)::INT AS days_late, count(*) AS row_count,
    count(DISTINCT event_day) AS event_days
FROM ({" UNION ALL ".join(map(_ARRIVALS_TEMPLATE.format, _FEED_TABLES))}) GROUP BY ALL"""

SOCIAL_TOP_TAGS = """
SELECT feed, week_start,
    row_number() OVER (PARTITION BY feed, week_start ORDER BY count(DISTINCT id) DESC, tag)::INT
        AS tag_rank,
    tag, count(DISTINCT id) AS posts
FROM (
    SELECT feed, id, date_trunc('week', timestamp)::DATE AS week_start,
        lower(trim(unnest(tags), ' ')) AS tag
    FROM social_posts WHERE id IS NOT NULL AND timestamp IS NOT NULL
) WHERE tag <> '' GROUP BY feed, week_start, tag QUALIFY tag_rank <= 5"""

ROUTE_DAY_CONDITIONS = """
SELECT route_id, timestamp::DATE AS reading_day,
    count(DISTINCT source_id) FILTER (feed = 'telemetry_climbers') AS climbers,
    count(DISTINCT source_id) FILTER (feed = 'telemetry_guides') AS guides,
    max(gps.altitude_m) AS max_altitude_m, max(list_max(pulse)) AS max_pulse,
    min(weather.temp_c) FILTER (NOT isnan(weather.temp_c)) AS min_temp_c,
    max(weather.wind_kmh) FILTER (NOT isnan(weather.wind_kmh)) AS max_wind_kmh
FROM field_readings WHERE route_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL"""
