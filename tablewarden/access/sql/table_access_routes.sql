WITH RECURSIVE grants AS (
    SELECT DISTINCT principal, upper(trim(entry, ' ')) AS privilege
    FROM grant_log, unnest(string_split(privilege_list, ',')) AS entries(entry)
    WHERE verb = 'GRANT' AND securable_type = 'TABLE' AND securable = 'core.acl.customers'
      AND principal IS NOT NULL AND trim(entry, ' ') <> ''
), inside(principal, name, depth) USING KEY (principal, name) AS (
    SELECT DISTINCT principal, principal, 0 FROM grants
    UNION ALL
    SELECT DISTINCT i.principal, m.member_name, i.depth + 1
    FROM inside i
    JOIN group_members m ON m.group_name = i.name AND m.group_scope = 'account' AND m.member_name IS NOT NULL
    WHERE NOT EXISTS (FROM recurring.inside seen WHERE seen.principal = i.principal AND seen.name = m.member_name)
)
SELECT name AS email, privilege, first(principal ORDER BY depth, principal) AS granted_to, min(depth) AS depth,
       count(*) AS routes
FROM inside JOIN grants USING (principal)
WHERE contains(name, '@')
GROUP BY name, privilege
