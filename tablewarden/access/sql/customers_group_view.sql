SELECT *
FROM customers
WHERE 'ANALYST_' || country IN (
    SELECT group_name FROM group_members WHERE member_name = 'lead.analyst@corp.example' AND group_scope = 'account'
)
