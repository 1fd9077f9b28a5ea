WITH RECURSIVE staffed(name) AS (
    SELECT member_name FROM group_members
    WHERE group_name = 'account users' AND group_scope = 'account' AND contains(member_name, '@')
    UNION
    SELECT group_name FROM staffed JOIN group_members ON member_name = name AND group_scope = 'account'
), changes AS (
    SELECT securable, first(principal ORDER BY issued_at DESC, statement_id DESC) AS principal
    FROM grant_log WHERE verb = 'OWNER' AND principal IS NOT NULL
    GROUP BY securable
), owners AS (
    SELECT securable, securable_type, coalesce(principal, first_owner) AS owner_name
    FROM securables LEFT JOIN changes USING (securable)
)
SELECT securable, securable_type, owner_name,
       CASE WHEN coalesce(owner_name, '') = '' THEN 'no owner'
            WHEN contains(owner_name, '@') THEN 'owner not on the staff'
            ELSE 'group without staff' END AS reason
FROM owners
WHERE coalesce(owner_name, '') = '' OR NOT EXISTS (FROM staffed WHERE name = owner_name)
