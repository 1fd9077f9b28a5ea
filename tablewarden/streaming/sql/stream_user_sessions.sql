WITH events AS (
    SELECT DISTINCT event_id, event_ms, user_identity.email AS email, response.status_code AS status_code
    FROM audit_events
    WHERE user_identity.email IS NOT NULL
),
pauses AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY email ORDER BY event_ms) > 1800000 AS after_pause FROM events
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY email ORDER BY event_ms) AS session_no FROM pauses
)
SELECT
    email,
    min(event_ms) AS start_ms,
    max(event_ms) AS end_ms,
    count(*) AS events,
    count(*) FILTER (status_code = 403) AS denied
FROM numbered
GROUP BY email, session_no
