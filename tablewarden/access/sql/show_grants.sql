WITH grants AS (
    SELECT * FROM (
        SELECT *, upper(trim(unnest(string_split(privilege_list, ',')), ' ')) AS privilege
        FROM grant_log
        WHERE verb = 'GRANT' AND principal IS NOT NULL
    )
    WHERE privilege <> ''
)
SELECT DISTINCT principal, privilege
FROM grants
WHERE securable_type = 'TABLE' AND securable = 'core.acl.customers'
