WITH versions AS (
    SELECT *
    FROM permission_feed
    WHERE analyst_email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY analyst_email, changed_at ORDER BY change_id DESC) = 1
),
starts AS (
    SELECT *
    FROM versions
    WINDOW history AS (PARTITION BY analyst_email ORDER BY changed_at)
    QUALIFY row_number() OVER history = 1
        OR country_filter IS DISTINCT FROM lag(country_filter) OVER history
        OR gdpr_filter IS DISTINCT FROM lag(gdpr_filter) OVER history
)
SELECT
    analyst_email,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY analyst_email ORDER BY changed_at) AS valid_to,
    country_filter,
    gdpr_filter
FROM starts
