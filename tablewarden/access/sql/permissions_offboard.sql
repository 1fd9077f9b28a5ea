SELECT *
FROM analyst_permissions
WHERE analyst_email IS NULL OR analyst_email IN (
    SELECT member_name FROM group_members WHERE group_name = 'account users' AND group_scope = 'account'
)
