WITH own AS (
    SELECT group_name FROM group_members WHERE member_name = 'lead.analyst@corp.example' AND group_scope = 'account'
)
SELECT
    *,
    EXISTS (SELECT 1 FROM own WHERE group_name = 'account users') AS is_account_user,
    EXISTS (SELECT 1 FROM own WHERE group_name = 'ADMIN') AS is_admin
FROM analyst_permissions
WHERE analyst_email = 'lead.analyst@corp.example'
