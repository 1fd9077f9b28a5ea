WITH RECURSIVE grants AS (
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
holders(securable, privilege, holder, links) AS (
    SELECT securable, privilege, principal, 0 FROM grants
    UNION
    SELECT securable, privilege, member_name, least(links + 1, 2) FROM holders JOIN members ON group_name = holder
)
SELECT
    securable,
    count(DISTINCT holder) FILTER (privilege IN ('SELECT', 'ALL PRIVILEGES')) AS readers,
    count(DISTINCT holder) FILTER (privilege IN ('MODIFY', 'ALL PRIVILEGES')) AS writers,
    readers - count(DISTINCT holder) FILTER (privilege IN ('SELECT', 'ALL PRIVILEGES') AND links < 2)
        AS indirect_readers
FROM securables LEFT JOIN (SELECT * FROM holders WHERE contains(holder, '@')) USING (securable)
WHERE securable_type IN ('TABLE', 'VIEW')
GROUP BY securable
