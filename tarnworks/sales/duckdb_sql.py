"""Independent DuckDB SQL reference implementations of the sales jobs, used by the tests."""

from tarnworks.functions.duckdb_sql import parse_csv_lines, parse_strict_date

TOTALS = (
    "count(*) AS sale_count, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents"
)

CLEAN_SALES_STORES = "SELECT DISTINCT * EXCLUDE (landed_at) FROM sales_stores"

CLEAN_SALES_WEBSITE = """
SELECT DISTINCT * EXCLUDE (landed_at), timestamp::DATE AS sale_day FROM sales_website"""

CLEAN_SALES_VENDORS = "SELECT DISTINCT * EXCLUDE (landed_at) FROM sales_vendors"

SALES = f"""
WITH sales AS (
    SELECT 'stores' AS channel, * FROM ({CLEAN_SALES_STORES})
    UNION ALL BY NAME
    SELECT 'website' AS channel, '0' AS store_id, * EXCLUDE (sale_day) FROM ({CLEAN_SALES_WEBSITE})
    UNION ALL BY NAME
    SELECT 'vendors' AS channel, '0' AS store_id, * FROM ({CLEAN_SALES_VENDORS})
)"""

SALES_ALL_CHANNELS = f"{SALES} SELECT * EXCLUDE (channel) FROM sales"

SALES_TRANSFORM_FLOW = f"""{SALES}
SELECT 'sales_stores' AS component, count(*) AS row_count, 'not_null' AS test,
    count(*) - count(timestamp) AS failed_rows, count(*) = count(timestamp) AS passed
FROM sales WHERE channel = 'stores'
UNION ALL
SELECT 'sales_website', count(*), 'not_null', count(*) - count(timestamp),
    count(*) = count(timestamp)
FROM sales WHERE channel = 'website'
UNION ALL SELECT 'sales_vendors', count(*), NULL, NULL, NULL FROM sales WHERE channel = 'vendors'
UNION ALL SELECT 'sales_all_channels', count(*), 'count_equal', NULL, count(*) = 45 FROM sales"""

WEBSITE_DAY_REFRESH = """
SELECT timestamp::DATE AS sale_day, count(*) FILTER (first_landed < '2026-01-20') AS rows_before,
    count(*) AS rows_after, max(last_landed) >= '2026-01-20' AS rewritten
FROM (
    SELECT * EXCLUDE (landed_at), min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM sales_website GROUP BY ALL
) GROUP BY sale_day"""

SALES_INCREMENTAL_MERGE = """
SELECT date_trunc('month', landed_at)::DATE AS batch_month, count(*) AS batch_rows,
    count(*) FILTER (copy = 1) AS inserted_rows,
    sum(inserted_rows) OVER (ORDER BY batch_month)::BIGINT AS table_rows
FROM (
    SELECT landed_at, row_number() OVER (
        PARTITION BY id, timestamp, climber_id, store_id, route_id, quantity, amount_cents
        ORDER BY landed_at
    ) AS copy
    FROM sales_stores
) GROUP BY batch_month"""

SALES_PERIOD_TOTALS = f"""{SALES},
totals AS (
    SELECT channel, grain, date_trunc(grain, timestamp)::DATE AS period_start, {TOTALS},
        count(DISTINCT climber_id) AS climbers
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM sales)
    WHERE timestamp IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.sale_count / earlier.sale_count AS growth
FROM totals AS this LEFT JOIN totals AS earlier
ON (earlier.channel, earlier.grain) = (this.channel, this.grain)
    AND earlier.period_start = this.period_start - ('1 ' || this.grain)::INTERVAL"""

STORE_SALES_RANKING = f"""
WITH totals AS (
    SELECT store_id, {TOTALS} FROM ({CLEAN_SALES_STORES}) WHERE store_id IS NOT NULL GROUP BY ALL
),
names AS (
    SELECT nullif(fields[1], '') AS store_id, min(nullif(fields[2], '')) AS store_name
    FROM ({parse_csv_lines("lookup_files")})
    WHERE file_path = 'stores.csv' AND line_number > 1 AND len(fields) = 4 GROUP BY ALL
)
SELECT store_id, store_name, sale_count, amount_cents,
    amount_cents / nullif(sum(amount_cents) OVER (), 0) AS share,
    row_number() OVER (ORDER BY amount_cents DESC, store_id)::INT AS store_rank
FROM totals LEFT JOIN names USING (store_id)"""

TOP_ROUTES_BY_STORE = """
SELECT store_id, sale_month,
    row_number() OVER (PARTITION BY store_id, sale_month ORDER BY climbers DESC, route_id)::INT
        AS route_rank,
    route_id, climbers
FROM (
    SELECT store_id, date_trunc('month', timestamp)::DATE AS sale_month, route_id,
        count(DISTINCT climber_id) AS climbers
    FROM sales_stores
    WHERE COLUMNS(['store_id', 'route_id', 'climber_id', 'timestamp']) IS NOT NULL GROUP BY ALL
) QUALIFY route_rank <= 3"""

ROUTE_CLOSURES = f"""
SELECT nullif(fields[1], '') AS route_id, {parse_strict_date("fields[2]")} AS start_date,
    {parse_strict_date("fields[3]")} AS end_date, nullif(fields[4], '') AS reason
FROM ({parse_csv_lines("lookup_files")})
WHERE file_path = 'route_closures.csv' AND line_number > 1 AND len(fields) = 4"""

SALES_DURING_CLOSURES = f"""{SALES}, closures AS ({ROUTE_CLOSURES})
SELECT channel, route_id, {TOTALS} FROM sales
WHERE EXISTS (
    SELECT 1 FROM closures
    WHERE closures.route_id = sales.route_id AND timestamp::DATE BETWEEN start_date AND end_date
) GROUP BY ALL"""

CLIMBER_ROUTE_HISTORY = f"""{SALES}
SELECT climber_id, {TOTALS}, max(timestamp) AS last_sale_at,
    list(route_id ORDER BY timestamp DESC, route_id NULLS LAST)[:10] AS latest_routes
FROM sales WHERE climber_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY climber_id"""

EXACT_CLIMBER_REACH = f"""{SALES}
SELECT store_id, period, count(DISTINCT climber_id)
FROM (SELECT *, unnest([strftime(timestamp, '%Y-%m'), 'all']) AS period FROM sales)
WHERE COLUMNS(['store_id', 'climber_id', 'timestamp']) IS NOT NULL GROUP BY ALL"""

MAP_IDS_LARGE_LOOKUP = """
SELECT l_orderkey AS order_key,
    coalesce(list(l_partkey ORDER BY l_linenumber, l_partkey) FILTER (l_partkey IS NOT NULL), [])
        AS part_ids,
    coalesce(list(p_name ORDER BY l_linenumber, l_partkey) FILTER (l_partkey IS NOT NULL), [])
        AS part_names
FROM lineitem LEFT JOIN part ON p_partkey = l_partkey GROUP BY l_orderkey"""
