"""Independent DuckDB SQL reference implementations of the run-event jobs, used by the tests."""

EVENTS = """
WITH RECURSIVE deliveries AS (
    SELECT * EXCLUDE (event, body), body ->> '$.data.flow' AS flow, body ->> '$.data.run' AS run,
        body ->> '$.data.author' AS author, body ->> '$.data.triggered_by' AS triggered_by
    FROM (SELECT *, CASE WHEN json_valid(event) THEN event END AS body FROM run_events)
),
starts AS (SELECT DISTINCT * FROM deliveries WHERE type = 'FlowRunStart'),
ends AS (
    SELECT DISTINCT *, type = 'FlowRunSuccess' AS ok
    FROM deliveries WHERE type IN ('FlowRunSuccess', 'FlowRunError')
),
requests AS (
    SELECT * FROM ends JOIN (
        VALUES ('extract-load', 'transform'), ('extract-load', 'transform-demo'),
            ('transform', 'metrics'), ('transform', 'llm')
    ) AS rules(flow, target_flow) USING (flow)
    WHERE ok
)"""

TRANSITION = """
CASE WHEN ok AND ok_before THEN 'smooth' WHEN ok THEN 'fixed'
    WHEN ok_before THEN 'broke' ELSE 'still_failing' END"""

DOWNSTREAM_TRIGGERS = f"""{EVENTS}
SELECT event_id, workspace_id, timestamp, flow AS source_flow, target_flow FROM requests"""

UNANSWERED_TRIGGERS = f"""{EVENTS}
SELECT event_id, workspace_id, timestamp, run, target_flow FROM requests
WHERE NOT EXISTS (
    SELECT 1 FROM starts WHERE starts.workspace_id = requests.workspace_id
        AND starts.flow = target_flow AND starts.triggered_by = requests.run
)"""

RUN_STATUS_NOTIFICATIONS = f"""{EVENTS}
SELECT event_id, workspace_id, timestamp, run, {TRANSITION} AS transition,
    '/flows/transform-demo/' || run AS link
FROM (
    SELECT *,
        lag(ok, 1, true) OVER (PARTITION BY workspace_id ORDER BY timestamp, event_id) AS ok_before
    FROM ends WHERE flow = 'transform-demo'
)"""

FLOW_INCIDENTS = f"""{EVENTS},
numbered AS (
    SELECT *, count(*) FILTER (ok) OVER (
        PARTITION BY workspace_id, flow ORDER BY timestamp, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stretch
    FROM ends WHERE flow IS NOT NULL
)
SELECT workspace_id, flow, first(event_id ORDER BY timestamp, event_id) AS first_event_id,
    min(timestamp) AS broke_at, first(author ORDER BY timestamp, event_id) AS broken_by,
    count(*) FILTER (NOT ok) AS failures, max(timestamp) FILTER (ok) AS fixed_at,
    max(author) FILTER (ok) AS fixed_by
FROM numbered GROUP BY workspace_id, flow, stretch HAVING failures > 0"""

RUN_HISTORY_UPSERT = f"""{EVENTS}
SELECT workspace_id, run, last(flow ORDER BY timestamp, event_id) AS flow,
    min(timestamp) FILTER (ok IS NULL) AS started_at,
    max(timestamp) FILTER (ok IS NOT NULL) AS ended_at,
    CASE last(ok ORDER BY timestamp, event_id) FILTER (ok IS NOT NULL)
        WHEN true THEN 'success' WHEN false THEN 'error' ELSE 'running' END AS status
FROM (SELECT * FROM starts UNION ALL BY NAME SELECT * FROM ends)
WHERE run IS NOT NULL GROUP BY workspace_id, run"""

MISSED_HOURLY_RUNS = f"""{EVENTS}
SELECT workspace_id, served + INTERVAL 1 HOUR AS first_missed_hour,
    date_diff('hour', served, lead(served) OVER (PARTITION BY workspace_id ORDER BY served)) - 1
        AS missed_hours
FROM (
    SELECT DISTINCT workspace_id, date_trunc('hour', timestamp) AS served
    FROM starts WHERE flow = 'extract-load'
) QUALIFY missed_hours > 0"""

RUN_TRIGGER_CHAINS = f"""{EVENTS},
runs AS (
    SELECT workspace_id, run, flow, triggered_by FROM starts WHERE run IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workspace_id, run ORDER BY timestamp, event_id) = 1
),
descent AS (
    SELECT workspace_id, run, run AS root_run, 0 AS depth
    FROM runs ANTI JOIN runs AS parents
    ON parents.workspace_id = runs.workspace_id AND parents.run = runs.triggered_by
    UNION ALL
    SELECT runs.workspace_id, runs.run, root_run, depth + 1
    FROM descent JOIN runs
    ON runs.workspace_id = descent.workspace_id AND runs.triggered_by = descent.run
)
SELECT workspace_id, run, flow, root_run, depth
FROM runs LEFT JOIN descent USING (workspace_id, run)"""

FLOW_RUN_HEALTH = f"""{EVENTS},
last_ends AS (
    SELECT * FROM ends WHERE flow IS NOT NULL AND run IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY workspace_id, flow, run ORDER BY timestamp DESC, event_id DESC) = 1
),
timed AS (
    SELECT *,
        CASE WHEN began <= timestamp THEN (epoch_us(timestamp) - epoch_us(began)) / 1e6 END AS took
    FROM last_ends
    LEFT JOIN (SELECT workspace_id, flow, run, min(timestamp) AS began FROM starts GROUP BY ALL)
        USING (workspace_id, flow, run)
)
SELECT flow, timestamp::DATE AS run_day, count(*) AS runs, count(*) FILTER (NOT ok) AS failed_runs,
    list(took ORDER BY took NULLS LAST)[(count(took) * 50 + 99) // 100] AS median_seconds,
    list(took ORDER BY took NULLS LAST)[(count(took) * 95 + 99) // 100] AS p95_seconds
FROM timed GROUP BY flow, run_day"""
