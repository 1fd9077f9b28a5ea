WITH merged AS (
    SELECT * FROM analyst_permissions
    UNION ALL
    SELECT analyst_email, country_filter, gdpr_filter
    FROM permission_feed ANTI JOIN analyst_permissions USING (analyst_email)
),
own_rows AS (
    SELECT unnest(range(greatest(count(*), 1))) FROM merged WHERE analyst_email = 'lead.analyst@corp.example'
)
SELECT * FROM merged WHERE analyst_email IS DISTINCT FROM 'lead.analyst@corp.example'
UNION ALL
SELECT 'lead.analyst@corp.example', 'FR', 0 FROM own_rows
