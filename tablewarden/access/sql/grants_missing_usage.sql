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
    SELECT principal AS email, securable, privilege FROM grants
    UNION
    SELECT member_name, securable, privilege FROM grants JOIN members ON group_name = principal
),
usages AS (
    SELECT DISTINCT email, securable FROM holdings WHERE privilege IN ('USAGE', 'ALL PRIVILEGES')
)
SELECT DISTINCT
    h.email,
    h.securable,
    on_database.email IS NOT NULL AS has_database_usage,
    on_catalog.email IS NOT NULL AS has_catalog_usage
FROM holdings h
JOIN securables t ON t.securable = h.securable AND t.securable_type IN ('TABLE', 'VIEW')
LEFT JOIN securables d ON d.securable = t.parent_name
LEFT JOIN usages on_database ON on_database.email = h.email AND on_database.securable = t.parent_name
LEFT JOIN usages on_catalog ON on_catalog.email = h.email AND on_catalog.securable = d.parent_name
WHERE contains(h.email, '@') AND NOT (has_database_usage AND has_catalog_usage)
