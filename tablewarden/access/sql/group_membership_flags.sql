WITH own AS (
    SELECT * FROM group_members WHERE member_name = 'lead.analyst@corp.example'
)
SELECT
    id,
    c.group_name,
    EXISTS (SELECT 1 FROM own WHERE own.group_name = c.group_name AND group_scope = 'workspace') AS in_workspace_group,
    EXISTS (SELECT 1 FROM own WHERE own.group_name = c.group_name AND group_scope = 'account') AS in_account_group
FROM (SELECT id, 'ANALYST_' || country AS group_name FROM customers) c
