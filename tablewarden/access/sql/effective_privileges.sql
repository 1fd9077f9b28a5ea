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
    SELECT principal AS holder, securable_type, securable, privilege, NULL AS via FROM grants
    UNION ALL
    SELECT member_name, securable_type, securable, privilege, group_name
    FROM grants JOIN members ON group_name = principal
)
SELECT holder, securable_type, securable, privilege,
    bool_or(via IS NULL) AS is_direct, count(DISTINCT via) AS via_groups
FROM holdings
GROUP BY ALL
