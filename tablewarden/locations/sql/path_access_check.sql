WITH grants AS (
    SELECT * FROM (
        SELECT *, upper(trim(unnest(string_split(privilege_list, ',')), ' ')) AS privilege
        FROM grant_log
        WHERE verb = 'GRANT' AND principal IS NOT NULL
    )
    WHERE privilege <> ''
),
members AS (
    SELECT DISTINCT member_name, group_name
    FROM group_members
    WHERE group_scope = 'account' AND member_name IS NOT NULL AND group_name IS NOT NULL
),
holdings AS (
    SELECT principal AS holder, securable, privilege, issued_at FROM grants
    UNION ALL
    SELECT member_name, securable, privilege, issued_at FROM grants JOIN members ON group_name = principal
),
folders AS (
    SELECT securable, securable_type, storage_url || if(ends_with(storage_url, '/'), '', '/') AS folder
    FROM securables
    WHERE storage_url <> ''
),
requests AS (
    SELECT
        event_id,
        event_ms,
        user_identity.email AS email,
        request_params['url'] AS url,
        CASE request_params['operation']
            WHEN 'READ' THEN 'READ FILES' WHEN 'READ_WRITE' THEN 'WRITE FILES' END AS needed
    FROM audit_events
    WHERE action_name = 'openExternalPath'
),
located AS (
    SELECT requests.*, securable AS location_name
    FROM requests LEFT JOIN folders ON securable_type = 'EXTERNAL LOCATION' AND starts_with(url, folder)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY length(folder) DESC, securable) = 1
)
SELECT
    event_id,
    email,
    url,
    location_name,
    needed IS NOT NULL AND EXISTS (
        SELECT 1
        FROM holdings
        WHERE holder = email AND securable = location_name AND privilege IN (needed, 'ALL PRIVILEGES')
          AND issued_at <= make_timestamp_ms(event_ms)
    ) AS is_granted
FROM located
