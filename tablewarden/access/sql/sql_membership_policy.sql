WITH own AS (
    SELECT * FROM group_members WHERE member_name = 'lead.analyst@corp.example'
),
judged AS (
    SELECT
        *,
        NOT EXISTS (FROM own WHERE group_scope = 'account' AND group_name IN ('ADMIN', 'ANALYST_' || country))
            AS is_masked,
        EXISTS (FROM own WHERE group_scope = 'workspace' AND group_name = 'ANALYST_' || country) AS in_workspace
    FROM customers
)
SELECT
    id,
    country,
    is_masked,
    if(is_masked, sha1(customer_firstname), customer_firstname) AS customer_firstname,
    if(is_masked, sha1(customer_lastname), customer_lastname) AS customer_lastname,
    if(is_masked, sha1(customer_email), customer_email) AS customer_email
FROM judged
WHERE in_workspace OR NOT is_masked
